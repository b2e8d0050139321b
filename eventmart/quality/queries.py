"""Entry points that run the data quality audits on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.staging import flatten_metadata
from eventmart.quality import domains, events, files, warehouse
from eventmart.sources.datasets import read_star, read_table


def raw_file_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Report each landing file's parse status, size and event counts, and whether it duplicates another file."""
    return files.audit_raw_files(read_table(spark, dataset, "raw_batches"))


def schema_drift_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the keys and JSON types observed in the landing files."""
    return files.schema_drift_report(read_table(spark, dataset, "raw_batches"))


def null_id_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Count raw events with a null event ID."""
    return events.audit_null_ids(read_table(spark, dataset, "raw_events"))


def field_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile each raw field's missing and distinct counts, max length and most frequent value."""
    return events.profile_fields(read_table(spark, dataset, "raw_events"))


def value_domain_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Report out-of-domain event types, devices and regions, with suggested corrections."""
    return domains.value_domain_audit(read_table(spark, dataset, "staged_events"))


def standardize_values(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the staged events with standardized event types, devices and regions."""
    return flatten_metadata(
        domains.standardize_values(read_table(spark, dataset, "staged_events"))
    )


def deduplicate_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the latest record for each event ID, with counts of its deliveries and payload variants."""
    return events.deduplicate_events(read_table(spark, dataset, "raw_events"))


def late_arrival_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Count events by arrival delay in days."""
    return events.build_late_arrival_report(read_table(spark, dataset, "raw_events"))


def delivery_health(spark: SparkSession, dataset: str) -> DataFrame:
    """Report each batch's total, invalid, late and duplicate event counts, and the time since the previous batch."""
    return events.delivery_health(read_table(spark, dataset, "raw_events"))


def star_integrity_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the violations of each star schema integrity check."""
    return warehouse.star_integrity_check(read_star(spark, dataset))


def join_fanout_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Measure how much join fan-out from the user dimension inflates event counts."""
    fact = read_table(spark, dataset, "fact_events")
    return warehouse.audit_join_fanout(fact, read_table(spark, dataset, "dim_users"))


def upsert_preview(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the staged events that an upsert would insert, update or leave unchanged, and list the changed fields."""
    fact = read_table(spark, dataset, "fact_events")
    return warehouse.upsert_preview(fact, read_table(spark, dataset, "staged_events"))
