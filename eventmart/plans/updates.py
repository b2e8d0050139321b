"""Incremental warehouse loads: apply new batches to the tables and reports without a full rebuild."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.maintenance.merging import append_fact_days, merge_user_dimensions
from eventmart.maintenance.region_report import RegionReport
from eventmart.operators.star import fact_events
from eventmart.plans.ingest import validate_raw_events
from eventmart.plans.load import attach_warehouse
from eventmart.reports.dashboard import count_events_by_day, events_by_type
from eventmart.reports.kpis import build_chart_data
from eventmart.session import run_concurrently
from eventmart.sources.catalog import quote_identifier
from eventmart.sources.changes import append_idempotent, rebuild
from eventmart.sources.locations import CommitLog, Location
from eventmart.sources.parquet import read_staging, star_tables, write_star
from eventmart.sources.scratch import write_and_read
from eventmart.sources.tables import StoredTable


class IncrementalWarehouse:
    """A star schema stored under ``root`` and registered as catalog database ``db``, with its four chart reports."""

    def __init__(self, spark: SparkSession, root: str, db: str):
        self._spark = spark
        self._root = root
        self._db = db
        self._star = f"{root}/star"
        self._runs = CommitLog(Location(spark, f"{root}/runs"))
        counts_schema = StructType.fromDDL("report string, label string, events long")
        self._counts = StoredTable(
            spark, f"{root}/state/counts_per_load", counts_schema
        )
        self._regions = RegionReport(spark, f"{root}/state/regions")
        # Reuse RegionReport: events are attributed to platforms by user, the same way as to regions.
        self._platforms = RegionReport(spark, f"{root}/state/platforms")

    def start_from(self, star: Mapping[str, DataFrame]) -> None:
        """Initialize the warehouse by copying a star schema and computing its baseline counts.

        Must be called before the first run. Later runs only update the counts incrementally.
        """
        if self._runs.folder.exists():
            raise FileExistsError(f"{self._root} has been started already")
        fact = star["fact_events"]
        platforms = star["dim_user_platforms"].withColumn("region", F.col("platform"))
        steps = [
            lambda: write_star(star, self._star),
            lambda: rebuild((self._counts, _compute_additive_counts(fact))),
            lambda: self._regions.rebuild(
                fact, star["dim_users"].select("user_id", "region").distinct()
            ),
            lambda: self._platforms.rebuild(
                fact, platforms.select("user_id", "region").distinct()
            ),
        ]
        run_concurrently(lambda step: step(), steps)

    def load_new_deliveries(self, raw: DataFrame) -> DataFrame:
        """Validate and load unprocessed batches, identified by ``batch_time``, and write the updated reports.

        Returns the reports with the ``run`` number. The next call resumes an interrupted run with the batches
        it had already validated. All steps after validation are idempotent.
        """
        run = self._runs.latest() + 1
        staged = self._validate(raw, run)
        if not staged.isEmpty():
            self._extend_star(staged, f"run-{run}")
            self._count(staged, f"run-{run}")
        self._publish()
        dim_reports = {
            "by_region": self._regions.read(),
            "by_platform": self._platforms.read().toDF("platform", "events"),
        }
        counts = (
            self._counts.read()
            .unionByName(build_chart_data(dim_reports))
            .groupBy("report", "label")
        )
        reports = write_and_read(
            counts.agg(F.sum("events").alias("events")),
            f"{self._root}/reports/run={run}",
        )
        self._runs.commit(run)
        return reports.select(F.lit(run).alias("run"), "*")

    def _validate(self, raw: DataFrame, run: int) -> DataFrame:
        staging_path = f"{self._root}/staging-{run}"
        marker = self._runs.folder / f"validated-{run}"
        if not marker.exists():
            ledger_path = str(
                Location(self._spark, f"{self._root}/ledger").make_folder()
            )
            loaded_batches = self._spark.read.schema(
                "batch_time timestamp_ntz, run int"
            ).parquet(ledger_path)
            new_events = raw.join(
                loaded_batches.filter(F.col("run") < run), "batch_time", "left_anti"
            )
            validate_raw_events(
                new_events, staging_path, f"{self._root}/quarantine/run={run}"
            )
            new_events.select("batch_time").distinct().write.mode("overwrite").parquet(
                f"{ledger_path}/run={run}"
            )
            marker.write_json({"run": run})
        return read_staging(self._spark, staging_path)

    def _extend_star(self, staged: DataFrame, load_id: str) -> None:
        fact, *dimensions = star_tables(self._spark, self._star).values()
        append_fact_days(fact, staged, load_id)
        merge_user_dimensions(*dimensions, staged)

    def _count(self, staged: DataFrame, load_id: str) -> None:
        platform_events = staged.withColumn(
            "metadata", F.struct(F.col("metadata.device").alias("region"))
        )
        steps = [
            lambda: append_idempotent(
                self._counts, _compute_additive_counts(fact_events(staged)), load_id
            ),
            lambda: self._regions.update(staged, load_id),
            lambda: self._platforms.update(platform_events, load_id),
        ]
        run_concurrently(lambda step: step(), steps)

    def _publish(self) -> None:
        attach_warehouse(self._spark, self._db, self._star)
        for name, table in star_tables(self._spark, self._star).items():
            refresh = (
                self._spark.catalog.recoverPartitions
                if table.by_day
                else self._spark.catalog.refreshTable
            )
            refresh(quote_identifier(self._db, name))


def _compute_additive_counts(fact: DataFrame) -> DataFrame:
    """Count events by type and by day. Neither needs a dimension join, so the counts are additive across loads."""
    return build_chart_data(
        {"by_type": events_by_type(fact), "by_day": count_events_by_day(fact)}
    )
