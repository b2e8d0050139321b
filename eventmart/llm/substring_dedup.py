"""Cross-document substring deduplication using content-defined chunking.

For each digest, chunks are kept in the document with the smallest ``doc_id`` and removed from all others. Removed
text is therefore part of a verbatim match of at least ``min_words`` words with an earlier document. At most
``chunk_words`` words at each end of a duplicate passage, plus 16 bytes, can remain, so the defaults detect every
50-word duplicate while preserving common phrases and single lines. Digests are 64 bits.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.chunking import chunk_digests
from eventmart.llm.documents import version, text_or_empty
from eventmart.llm.steps import stored_steps
from eventmart.llm.tasks import Batches, flatten_bytes, map_texts, lengths_to_offsets
from eventmart.operators.joins import find_hot_keys, salted_join
from eventmart.sources.scratch import Store, materialize

CHUNK_WORDS = 8
MIN_WORDS = 26

# Digests are compared in this many sequential hash splits, so only one split is shuffled at a time.
NUM_HASH_SPLITS = 2

_CHUNKS_SCHEMA = "version struct<doc_id:long,text_hash:long>, chunks array<struct<start:int,length:int,digest:long>>"
_SPANS_TYPE = "array<struct<start:int,end:int>>"


def repeated_spans(
    documents: DataFrame, chunk_words: int = CHUNK_WORDS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the sorted, disjoint byte ``spans`` that duplicate earlier documents, for each affected ``version``.

    Duplicates within a document or between rows with the same id are ignored. Rows with a null id are excluded
    from matching. Null, empty and short texts produce no digests.
    """
    if chunk_words < 1 or min_words < 1:
        raise ValueError("chunk_words and min_words must be positive")
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        version().alias("version"), text_or_empty().alias("text")
    )
    with stored_steps(documents.sparkSession) as store:
        chunked = store(
            map_texts(
                texts, partial(_chunk_texts, chunk_words, min_words), _CHUNKS_SCHEMA
            )
        )
        chunks = chunked.select("version.*", F.inline("chunks"))
        hash_splits = (
            chunks.filter(F.pmod("digest", F.lit(NUM_HASH_SPLITS)) == i)
            for i in range(NUM_HASH_SPLITS)
        )
        duplicates = [
            store(_find_duplicate_chunks(split, store)) for split in hash_splits
        ]
        return materialize(
            _merge_spans(reduce(DataFrame.union, duplicates)), "repeated-spans"
        )


def remove_repeated_passages(
    documents: DataFrame, chunk_words: int = CHUNK_WORDS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove :func:`repeated_spans` and return each row's ``doc_id``, ``text``, ``removed_bytes``, ``removed_spans``.

    Texts with no duplicate spans, including nulls, are returned unchanged. Duplicate rows get identical results.
    """
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return _with_deduplicated_text(
        documents.select("doc_id", "text"), chunk_words, min_words
    ).select(
        "row.doc_id",
        F.col("remainder").alias("text"),
        removed_bytes.alias("removed_bytes"),
        F.col("spans").alias("removed_spans"),
    )


def drop_repeated_passages(
    documents: DataFrame, chunk_words: int = CHUNK_WORDS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove :func:`repeated_spans`, keeping all columns. Drop a row if the removal leaves its text blank."""
    deduplicated = _with_deduplicated_text(documents, chunk_words, min_words)
    retained = deduplicated.filter(
        (F.size("spans") == 0) | F.col("remainder").rlike(r"\S")
    )
    return retained.select(
        F.col("row").withField("text", F.col("remainder")).alias("row")
    ).select("row.*")


def _chunk_texts(chunk_words: int, min_words: int, batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        chunks_by_text = [
            chunk_digests(text, chunk_words, min_words)
            for text in np.split(data, offsets[1:-1])
        ]
        starts, ends, digests = map(np.concatenate, zip(*chunks_by_text))
        fields = {
            "start": starts.astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "digest": digests,
        }
        chunk_offsets = lengths_to_offsets(
            [len(digests) for _, _, digests in chunks_by_text]
        )
        chunks = pa.ListArray.from_arrays(
            chunk_offsets, pa.record_batch(fields).to_struct_array()
        )
        yield pa.record_batch({"version": batch["version"], "chunks": chunks})


def _find_duplicate_chunks(chunks: DataFrame, store: Store) -> DataFrame:
    """Return chunks whose digest occurs in an earlier document. Partial aggregation and salting handle hot digests."""
    digest_stats = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("n_copies")
    )
    repeated_digests = store(digest_stats.filter(F.col("n_copies") > 1))
    hot_keys = find_hot_keys(repeated_digests, ["digest"], weight="n_copies")
    duplicates = salted_join(
        chunks, repeated_digests.drop("n_copies"), ["digest"], hot=hot_keys
    )
    return duplicates.filter(F.col("doc_id") != F.col("owner")).drop("digest", "owner")


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping chunks into spans. Group size is bounded by a single text."""
    start, end = F.col("start"), F.col("end")
    chunks = duplicates.select(
        "doc_id", "text_hash", "start", (start + F.col("length")).alias("end")
    ).distinct()
    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_boundaries = chunks.withColumn(
        "opens", F.when(start > F.lag(end, 1, -1).over(doc_window), start)
    )
    with_span_start = with_boundaries.withColumn(
        "start", F.max("opens").over(running_window)
    )
    spans = with_span_start.groupBy("doc_id", "text_hash", "start").agg(
        F.max(end).alias("end")
    )
    spans_by_doc = spans.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct(start, end))).alias("spans")
    )
    return spans_by_doc.select(
        F.struct("doc_id", "text_hash").alias("version"), "spans"
    )


def _with_deduplicated_text(
    documents: DataFrame, chunk_words: int, min_words: int
) -> DataFrame:
    """Return each input ``row`` as a struct, with its duplicate ``spans`` and deduplicated text (``remainder``)."""
    rows = documents.select(version().alias("version"), F.struct("*").alias("row"))
    with_spans = rows.join(
        repeated_spans(documents, chunk_words, min_words), "version", "left"
    )
    text, spans = F.col("row.text"), F.col("spans")
    return with_spans.select(
        "row",
        F.when(spans.isNull(), text)
        .otherwise(_remove_spans(text, spans))
        .alias("remainder"),
        F.coalesce(spans, F.array().cast(_SPANS_TYPE)).alias("spans"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(text)))
    data = text.cast("binary")
    fragments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(fragments, "")
