"""Tests for the Arrow batch limits and cache eviction that bound Python worker memory."""

import pyarrow as pa
from pyspark.sql import functions as F

from eventmart.llm.tasks import (
    BATCH_BYTES,
    BATCH_LIMIT_SETTING,
    get_or_build_cached,
    limit_arrow_batch_size,
    task_memory,
)
from tests.support import settings


def test_limits_arrow_batch_size_without_losing_rows(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    limit_arrow_batch_size(spark)
    texts_df = spark.range(1000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    row_counts, batch_sizes = zip(
        *texts_df.mapInArrow(measure_batches, "rows long, size long").collect()
    )
    assert sum(row_counts) == 1000 and max(batch_sizes) <= BATCH_BYTES


def test_preserves_existing_session_batch_limit(spark):
    with settings(spark, {BATCH_LIMIT_SETTING: 12345}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_LIMIT_SETTING) == "12345"


def test_task_evicts_only_tables_cached_by_other_jobs():
    cached_tables = get_or_build_cached("one job", object)
    with task_memory(keeps="one job"):
        assert get_or_build_cached("one job", object) is cached_tables
    with task_memory():
        assert get_or_build_cached("one job", object) is not cached_tables
