"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the dataset directory. All stages but the last
preserve the ``documents`` schema. Every stage accepts null and duplicate ids, duplicate rows, extra columns and empty
tables; see the underlying operator for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.exact_dedup import drop_exact_duplicates
from eventmart.llm.jaccard_join import drop_near_duplicates
from eventmart.llm.language_id import filter_by_language_score, train_language_model
from eventmart.llm.packing import pack_documents, explode_sequence_pieces
from eventmart.llm.substring_dedup import drop_repeated_passages
from eventmart.llm.tokenization import resolve_tokenizer_path
from eventmart.sources.datasets import find_table
from eventmart.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents with no letters or no language score above 0.5."""
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages from all but the first document containing them, and recompute ``n_chars``."""
    deduplicated = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return one row per piece with its position and token ids."""
    return explode_sequence_pieces(
        pack_documents(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table, materializing each result to shared scratch storage."""
    docs = spark.read.parquet(find_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
