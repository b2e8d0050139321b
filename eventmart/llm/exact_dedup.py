"""Exact deduplication against a persistent index of digests.

The index is a Parquet table that is bucketed and sorted by digest. Each load is aggregated to one row per digest,
and a sort-merge anti-join with the index finds the new digests to append. The anti-join shuffles only the load,
regardless of the index size, and no step shuffles document text.

Texts are duplicates if they are identical after lowercasing A to Z. A null text is treated as empty.
All transformations use the DataFrame API.
"""

import hashlib
import string
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.documents import select_document_versions, version, text_or_empty
from eventmart.operators.joins import find_hot_keys, salted_join, get_shuffle_partitions
from eventmart.sources.locations import Location
from eventmart.sources.scratch import materialize, scratch_path


class DigestIndex:
    """Persistent index that maps each text digest seen so far to the ``keep_id`` of its canonical document.

    The bucket count is fixed when ``path`` is first used and defaults to the session's shuffle partition count.
    Only one job may write at a time. Appends are idempotent, so an interrupted load can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.root = Location(spark, path)
        layout_file = self.root / "layout.json"
        if not layout_file.exists():
            (self.root / "digests").make_folder()
            layout_file.write_json(
                {"buckets": buckets or get_shuffle_partitions(spark)}
            )
        self.buckets = layout_file.read_json()["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(f"the index at {path} has {self.buckets} buckets")

    def add(self, digests: DataFrame) -> DataFrame:
        """Append a load's :func:`text_digests` that are not yet indexed, each with its largest ``doc_id``.

        Returns one row per ``digest`` in the load, with its ``n_rows`` in the load and its ``keep_id`` in the index.
        """
        counts = digests.groupBy("digest").agg(
            F.max("version.doc_id").alias("keep_id"), F.count("*").alias("n_rows")
        )
        load = materialize(counts, "load").repartition(self.buckets, "digest")
        with self.attached() as table:
            self.unseen(load, table).select("digest", "keep_id").write.insertInto(table)
            return materialize(
                load.drop("keep_id").join(
                    self.spark.table(table).hint("merge"), "digest"
                ),
                "keepers",
            )

    def unseen(self, load: DataFrame, table: str) -> DataFrame:
        """Return the rows of ``load`` whose ``digest`` is not in the index table."""
        return load.join(self.spark.table(table).hint("merge"), "digest", "left_anti")

    @contextmanager
    def attached(self) -> Iterator[str]:
        """Register the index as an external table and yield its name. Spark only supports bucketing via its catalog."""
        index_dir = str(self.root / "digests")
        table = "digest_index_" + hashlib.sha256(index_dir.encode()).hexdigest()[:16]
        escaped_path = index_dir.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"OPTIONS (path '{escaped_path}') CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def text_digests(documents: DataFrame) -> DataFrame:
    """Materialise each row's ``version`` and the SHA-256 ``digest`` of its normalised text in shared storage."""
    digest = F.unhex(F.sha2(_lower_ascii(text_or_empty()), 256))
    return materialize(
        documents.select(version().alias("version"), digest.alias("digest")), "digests"
    )


def find_exact_duplicates(loads: Iterable[DataFrame], index: DigestIndex) -> DataFrame:
    """Add each load of documents to the index in order, and flag the rows to keep.

    For each text, the document with the largest id in the earliest load containing it is kept; null ids rank lowest.
    Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows with that text in these loads), ``kept``,
    ``text_sha256`` and ``version``. Identical rows are each counted and returned, with the same result.
    Empty loads add and return no rows.
    """
    digests = [text_digests(load) for load in loads]
    load_counts = reduce(DataFrame.union, [index.add(load) for load in digests])
    groups = materialize(
        load_counts.groupBy("digest", "keep_id").agg(
            F.sum("n_rows").alias("group_size")
        ),
        "copies",
    )
    hot_keys = find_hot_keys(groups, ["digest"], weight="group_size")
    return salted_join(
        reduce(DataFrame.union, digests), groups, ["digest"], hot=hot_keys
    ).select(
        "version.doc_id",
        "keep_id",
        "group_size",
        F.col("version.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "version",
    )


def drop_exact_duplicates(
    documents: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return one full row per text not already indexed under another document. ``index`` defaults to a new one."""
    index = index or DigestIndex(
        documents.sparkSession, scratch_path(documents.sparkSession, "digest-index")
    )
    return select_document_versions(
        documents, find_exact_duplicates([documents], index).filter("kept")
    )


def split_by_id_descending(documents: DataFrame, loads: int) -> list[DataFrame]:
    """Split the rows into up to ``loads`` equal-width id ranges in descending order, with null ids in the last.

    Indexing these loads incrementally gives the same result as indexing the whole corpus at once.
    """
    doc_id = F.col("doc_id")
    min_id, max_id = documents.agg(F.min(doc_id), F.max(doc_id)).first()
    if min_id is None:
        return [documents]
    width = (max_id - min_id) // loads + 1
    predicates = [
        doc_id.between(max(upper - width + 1, min_id), upper)
        for upper in range(max_id, min_id - 1, -width)
    ]
    predicates[-1] |= doc_id.isNull()
    return [documents.filter(predicate) for predicate in predicates]


def _lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. For ASCII text, ``lower`` is equivalent to ``translate`` and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
