"""Dashboard KPIs, updated incrementally as events arrive.

All of a user's events, past and future, are attributed to every platform they have used. The stream therefore stores
event counts per user and platform, and each micro-batch looks up only its own users to compute per-platform deltas.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.columns import total
from eventmart.functions.events import all_not_null, event_platform, event_region
from eventmart.operators.staging import union_batches
from eventmart.operators.star import union_tables
from eventmart.reports.kpis import compute_kpis
from eventmart.sources.scratch import cached
from eventmart.streaming.sinks import KeyedTable, for_each_batch


def stream_live_kpis(
    staged: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`live_kpis` without rereading events from earlier micro-batches."""
    spark = staged.sparkSession
    usage_table = _usage_table(spark, root)
    report_table = _report_table(spark, root)
    kpi_table = _kpi_table(spark, root)

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        with cached(
            _compute_usage_deltas(
                events_df.filter(all_not_null("user_id")), usage_table
            )
        ) as usage_deltas_df:
            deltas = {
                "by_type": events_df.groupBy("event_type").count(),
                "by_region": events_df.filter(all_not_null("user_id"))
                .groupBy("region")
                .count(),
                "by_platform": _compute_platform_deltas(usage_deltas_df),
            }
            # Commit the report deltas first, since they depend on the usage state from before this micro-batch.
            report_table.add(
                union_tables(
                    {name: df.toDF("label", "events") for name, df in deltas.items()},
                    "report",
                ),
                batch_id,
            )
            usage_table.upsert(
                usage_deltas_df.filter("gained > 0").withColumn(
                    "events", F.col("before") + F.col("gained")
                ),
                batch_id,
            )
        kpi_table.upsert(compute_kpis(report_table.read()), batch_id)

    return for_each_batch(
        staged.select("user_id", "event_type", event_region(), event_platform()),
        process_batch,
        root,
        every,
    )


def live_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Return the current KPIs as a single row, even if no events have arrived yet."""
    kpi_table = _kpi_table(spark, root)
    if kpi_table.has_batch(0):
        return kpi_table.read()
    return compute_kpis(_report_table(spark, root).read()).drop("total_events_label")


def _compute_usage_deltas(events_df: DataFrame, usage_table: KeyedTable) -> DataFrame:
    """Return previous (``before``) and new (``gained``) event counts per platform for each user in ``events_df``."""
    new_counts_df = events_df.groupBy("user_id", "platform").agg(
        F.count("*").alias("gained")
    )
    previous_counts_df = usage_table.read(
        matching=new_counts_df.select("user_id")
    ).withColumnRenamed("events", "before")
    return (
        union_batches(previous_counts_df, new_counts_df)
        .groupBy("user_id", "platform")
        .agg(*_totals("before", "gained"))
    )


def _compute_platform_deltas(usage_deltas_df: DataFrame) -> DataFrame:
    """Compute each platform's delta: its users' new events, plus the earlier events of users who are new to it."""
    user_totals_df = usage_deltas_df.groupBy("user_id").agg(
        *_totals("before", "gained")
    )
    platforms_df = usage_deltas_df.select(
        "user_id", "platform", (F.col("before") == 0).alias("is_new")
    )
    delta = F.col("gained") + F.when(F.col("is_new"), F.col("before")).otherwise(0)
    return (
        platforms_df.join(user_totals_df, "user_id")
        .groupBy("platform")
        .agg(F.sum(delta))
    )


def _totals(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]


def _usage_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "user_id string, platform string, events long"
    return KeyedTable(
        spark, f"{root}/usage", schema, ["user_id", "platform"], divided_by=["user_id"]
    )


def _report_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{root}/reports",
        "report string, label string, events long",
        ["report", "label"],
    )


def _kpi_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = (
        "total_events long, top_event string, active_regions long, top_platform string"
    )
    return KeyedTable(spark, f"{root}/table", schema, key=[])
