"""Dashboard report and KPI queries over a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import ranking
from eventmart.operators.star import count_events_per_user, union_tables
from eventmart.plans.load import attach_scratch_database
from eventmart.reports import dashboard, kpis
from eventmart.sources.datasets import read_table


def events_by_type(spark: SparkSession, dataset: str) -> DataFrame:
    """Count events per type, most frequent first."""
    return dashboard.events_by_type(read_table(spark, dataset, "fact_events"))


def activity_by_region(spark: SparkSession, dataset: str) -> DataFrame:
    """Count all events of the users seen in each region, highest count first."""
    fact = read_table(spark, dataset, "fact_events")
    return dashboard.activity_by_region(fact, read_table(spark, dataset, "dim_users"))


def events_by_day(spark: SparkSession, dataset: str) -> DataFrame:
    """Count events per calendar day for the activity timeline."""
    return dashboard.count_events_by_day(read_table(spark, dataset, "fact_events"))


def events_by_platform(spark: SparkSession, dataset: str) -> DataFrame:
    """Count all events of the users seen on each platform, highest count first."""
    fact = read_table(spark, dataset, "fact_events")
    return dashboard.events_by_platform(
        fact, read_table(spark, dataset, "dim_user_platforms")
    )


def user_activity(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per user, region and platform, with the user's total event count."""
    fact = read_table(spark, dataset, "fact_events")
    return dashboard.user_activity(
        fact, read_table(spark, dataset, "dim_user_platforms")
    )


def ranked_user_activity(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the full user activity report ranked by event count, with each row's position."""
    order = ranking.ranking_order("events", ["user_id", "region", "platform"])
    return ranking.with_position(user_activity(spark, dataset), order).orderBy(
        "position"
    )


def top_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 20 rows of the user activity report by event count."""
    return dashboard.top_users(user_activity(spark, dataset))


def region_share(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each region's percentage of total regional activity."""
    return dashboard.compute_region_share(_count_activity_by_region(spark, dataset))


def apportioned_region_activity(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute regional activity, splitting each user's events across their regions to avoid double counting."""
    fact = read_table(spark, dataset, "fact_events")
    return dashboard.apportion_region_activity(
        fact, read_table(spark, dataset, "dim_users")
    )


def events_by_origin(spark: SparkSession, dataset: str) -> DataFrame:
    """Count events and users by event-level region, platform and type, with subtotals."""
    return dashboard.count_events_by_origin(read_table(spark, dataset, "staged_events"))


def refresh_reports(spark: SparkSession, dataset: str) -> DataFrame:
    """Register the star schema as catalog tables and union the five reports built from them."""
    reports = dashboard.refresh_reports(spark, attach_scratch_database(spark, dataset))
    measure_renames = {"count": "events", "activity": "events"}
    combined = union_tables(
        {name: df.withColumnsRenamed(measure_renames) for name, df in reports.items()},
        "report",
    )
    return combined.select(
        "report",
        "position",
        "event_type",
        "date",
        "user_id",
        "region",
        "platform",
        "events",
    )


def kpi_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the four KPIs in a single row."""
    return kpis.kpi_summary(
        {
            "by_type": _count_events_by_type(spark, dataset),
            "by_region": _count_activity_by_region(spark, dataset),
            "by_platform": _count_events_by_platform(spark, dataset),
        }
    )


def total_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the total event count."""
    return kpis.total_events(_count_events_by_type(spark, dataset))


def top_event(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the most frequent event type."""
    return kpis.top_event(_count_events_by_type(spark, dataset))


def active_regions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the number of regions with activity."""
    return kpis.active_regions(_count_activity_by_region(spark, dataset))


def top_platform(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the platform with the most events."""
    return kpis.top_platform(_count_events_by_platform(spark, dataset))


def _count_events_by_type(spark: SparkSession, dataset: str) -> DataFrame:
    return dashboard.count_events_by_type(read_table(spark, dataset, "fact_events"))


def _count_activity_by_region(spark: SparkSession, dataset: str) -> DataFrame:
    per_user = count_events_per_user(read_table(spark, dataset, "fact_events"))
    return dashboard.count_activity_by_region(
        per_user, read_table(spark, dataset, "dim_users")
    )


def _count_events_by_platform(spark: SparkSession, dataset: str) -> DataFrame:
    per_user = count_events_per_user(read_table(spark, dataset, "fact_events"))
    return dashboard.count_events_by_platform(
        per_user, read_table(spark, dataset, "dim_user_platforms")
    )
