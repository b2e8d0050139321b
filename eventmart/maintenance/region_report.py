"""Incrementally maintained regional activity report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.functions.events import all_not_null, event_region
from eventmart.operators.joins import null_safe_join
from eventmart.operators.staging import union_batches
from eventmart.operators.star import count_events_per_user
from eventmart.reports.dashboard import count_activity_by_region
from eventmart.sources.changes import changing, rebuild
from eventmart.sources.scratch import cached
from eventmart.sources.tables import StoredTable


class RegionReport:
    """The stored report and two per-user state tables that allow updates without rescanning historical events.

    When a user first appears in a region, all their earlier events count towards that region. An update therefore
    needs only the per-user event totals and the (user, region) pairs.
    """

    def __init__(self, spark: SparkSession, root: str):
        def make_table(name: str, schema_ddl: str) -> StoredTable:
            return StoredTable(spark, f"{root}/{name}", StructType.fromDDL(schema_ddl))

        self._report = make_table("report", "region string, activity long")
        self._totals = make_table("user_events_per_load", "user_id string, events long")
        self._pairs = make_table("user_regions", "user_id string, region string")

    def read(self) -> DataFrame:
        """Return the stored ``activity`` per ``region``."""
        return self._report.read()

    def rebuild(self, fact: DataFrame, dim_users: DataFrame) -> None:
        """Rebuild the report and its state tables from a fact table and its user dimension."""
        pairs = dim_users.filter(all_not_null("user_id"))
        with cached(count_events_per_user(fact)) as totals:
            rebuild(
                (self._report, count_activity_by_region(totals, pairs)),
                (self._totals, totals),
                (self._pairs, pairs),
            )

    def update(self, staged: DataFrame, load_id: str) -> bool:
        """Apply staged events to the report unless ``load_id`` was already applied. Returns True for a new load."""
        with changing(self._report) as change:
            if not change.claim_load(load_id):
                return False
            existing_pairs = self._pairs.read()
            staged_pairs = (
                staged.filter(all_not_null("user_id"))
                .select("user_id", event_region())
                .distinct()
            )
            unmatched_pairs = null_safe_join(
                staged_pairs, existing_pairs, staged_pairs.columns, "left_anti"
            )
            with cached(count_events_per_user(staged)) as load_totals, cached(
                unmatched_pairs
            ) as new_pairs:
                partial_counts = union_batches(
                    self.read(),
                    count_activity_by_region(
                        load_totals, existing_pairs.unionByName(new_pairs)
                    ),
                    count_activity_by_region(self._totals.read(), new_pairs),
                )
                change.replace(
                    partial_counts.groupBy("region").agg(
                        F.sum("activity").alias("activity")
                    )
                )
                change.add(load_totals, to=self._totals)
                change.add(new_pairs, to=self._pairs)
        return True
