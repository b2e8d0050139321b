"""Queries that run the LLM operators on a dataset's full ``documents``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    neighbours,
    packing,
    page_archives,
    sharding,
)
from eventmart.llm.documents import text_or_empty
from eventmart.llm.substring_dedup import remove_repeated_passages
from eventmart.llm.tokenization import encode_documents, resolve_tokenizer_path
from eventmart.sources.datasets import find_table
from eventmart.sources.scratch import scratch_path


def document_shards(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the documents as shards of bounded size, and return each document's shard assignment."""
    shards, directory = sharding.write_shards(
        _read_parquet_table(spark, dataset, "documents"), scratch_path(spark, "shards")
    )
    assignments = shards.select(
        "doc_id",
        "shard_id",
        "bucket",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )
    buckets = directory.select(
        "bucket", "depth", "prefix", F.col("n_bytes").alias("bucket_bytes")
    )
    return assignments.join(buckets, "bucket").drop("bucket")


def deduplicated_passages(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed from each document."""
    return remove_repeated_passages(_read_parquet_table(spark, dataset, "documents"))


def archived_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the pages as WARC archives with deduplicated payloads, and list the archived records."""
    archive_path = scratch_path(spark, "archives")
    page_archives.archive_pages(
        _read_parquet_table(spark, dataset, "pages"), archive_path
    )
    return page_archives.list_pages(spark, archive_path)


def document_languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = _read_parquet_table(spark, dataset, "documents")
    model = language_id.train_language_model(documents.filter(~_is_held_out()))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "byte_share"
    )


def exact_copies(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the newer and then the older documents into a new digest index, and report which exact duplicate is kept."""
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index"))
    loads = exact_dedup.split_by_id_descending(
        _read_parquet_table(spark, dataset, "documents"), loads=2
    )
    return exact_dedup.find_exact_duplicates(loads, index).drop("version")


def similar_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Group near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    documents = _read_parquet_table(spark, dataset, "documents")
    return jaccard_join.near_duplicate_groups(
        documents, shingle_words=4, similarity=0.85
    ).drop("version")


def nearest_vectors(spark: SparkSession, dataset: str) -> DataFrame:
    """Index all vectors and find the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = _read_parquet_table(spark, dataset, "embeddings")
    index = neighbours.PartitionIndex.build(embeddings)
    return neighbours.nearest_neighbours(
        index, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def token_round_trip(
    spark: SparkSession, dataset: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and of the decoded text."""
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizers)
    return encode_documents(
        _read_parquet_table(spark, dataset, "documents"), path, decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, dataset: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, and list the pieces with a checksum of their token ids."""
    path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    pieces = packing.explode_sequence_pieces(
        packing.pack_documents(_read_parquet_table(spark, dataset, "documents"), path)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def _read_parquet_table(spark: SparkSession, dataset: str, table: str) -> DataFrame:
    return spark.read.parquet(find_table(spark, dataset, table))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
