"""Individual staging and modelling steps run against a dataset directory, for inspecting each step's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.functions import times
from eventmart.operators import calendar, ranking, staging, star
from eventmart.operators.batches import extract_event_objects
from eventmart.sources.datasets import read_star, read_table


def union_batches(spark: SparkSession, dataset: str) -> DataFrame:
    """Union the already decoded raw events with the events parsed from landing files."""
    landed_df = extract_event_objects(
        read_table(spark, dataset, "raw_batches"), schemas.RAW
    ).select("file_name", "event.*")
    return staging.flatten_metadata(
        staging.union_batches(read_table(spark, dataset, "raw_events"), landed_df)
    )


def drop_null_ids(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw events with a non-null ``event_id``."""
    return staging.flatten_metadata(
        staging.drop_null_ids(read_table(spark, dataset, "raw_events"))
    )


def parse_timestamp(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw events with parsed timestamps. Invalid timestamps become null."""
    return staging.flatten_metadata(
        staging.parse_timestamp(read_table(spark, dataset, "raw_events"), strict=False)
    )


def stage_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw events that pass staging validation."""
    return staging.flatten_metadata(
        staging.stage_events(read_table(spark, dataset, "raw_events"), strict=False)
    )


def user_attributes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the user, region and platform of each staged event."""
    return star.select_user_attributes(read_table(spark, dataset, "staged_events"))


def user_segment(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each staged event's user attributes with the segment derived from its region."""
    return star.user_segment(user_attributes(spark, dataset))


def event_attributes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the region, platform, segment and date of each staged event."""
    return star.event_attributes(read_table(spark, dataset, "staged_events"))


def date_key(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the date key of each staged event."""
    return read_table(spark, dataset, "staged_events").select(
        "event_id", times.date_key("timestamp").alias("date_key")
    )


def event_date(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the date of each event in the fact table."""
    return read_table(spark, dataset, "fact_events").select(
        "event_id", times.event_date("event_time").alias("date")
    )


def staged_days(spark: SparkSession, dataset: str) -> DataFrame:
    """Count staged events per date, in ascending date order."""
    events_by_date = read_table(spark, dataset, "staged_events").groupBy(
        times.event_date("timestamp").alias("date")
    )
    return ranking.order_by_date(events_by_date.agg(F.count("*").alias("events")))


def fact_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the fact table from the staged events."""
    return star.fact_events(read_table(spark, dataset, "staged_events"))


def dim_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the user dimension from the staged events."""
    return star.dim_users(read_table(spark, dataset, "staged_events"))


def dim_dates(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the date dimension from the fact table."""
    return calendar.build_dim_dates(read_table(spark, dataset, "fact_events"))


def complete_dimensions(spark: SparkSession, dataset: str) -> DataFrame:
    """Add the missing rows to both user dimensions and union the results."""
    return star.union_tables(
        star.reconcile_dimensions(read_star(spark, dataset)), "table_name"
    )


def build_star(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the row count of each star schema table built from the staged events."""
    tables = star.build_star(read_table(spark, dataset, "staged_events"))
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return star.union_tables(counts, "name")


def events_with_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Join each event to all of its user's dimension rows."""
    fact_df = read_table(spark, dataset, "fact_events")
    return star.join_events_with_users(fact_df, read_table(spark, dataset, "dim_users"))
