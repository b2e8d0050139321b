"""Analytics queries over a dataset directory. Queries that build a table materialize it to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.analytics import (
    audience,
    bursts,
    concentration,
    content,
    coordination,
    estimates,
    journeys,
    presence,
    regions,
    related,
    similarity,
    volume,
)
from eventmart.sources.datasets import read_table
from eventmart.sources.scratch import materialize


def daily_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Return gap-filled daily event counts with the weekly average, running total and weekly change."""
    return volume.daily_trend(read_table(spark, dataset, "fact_events"))


def daily_anomalies(spark: SparkSession, dataset: str) -> DataFrame:
    """Find days with anomalous event volume relative to the previous four weeks."""
    return volume.daily_anomalies(read_table(spark, dataset, "fact_events"))


def weekday_hour_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each platform's usage by weekday and hour."""
    return volume.weekday_hour_profile(read_table(spark, dataset, "staged_events"))


def active_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts."""
    return audience.active_users(read_table(spark, dataset, "fact_events"))


def activity_frequency(spark: SparkSession, dataset: str) -> DataFrame:
    """Count users by month and number of active days."""
    return audience.activity_frequency(read_table(spark, dataset, "fact_events"))


def engagement_concentration(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the share of events from the top users and content items."""
    return concentration.engagement_concentration(
        read_table(spark, dataset, "fact_events")
    )


def peak_concurrent_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each hour's peak concurrent user count and when it occurred."""
    return presence.peak_concurrent_users(read_table(spark, dataset, "fact_events"))


def cohort_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return audience.cohort_retention(read_table(spark, dataset, "fact_events"))


def growth_accounting(spark: SparkSession, dataset: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    return audience.growth_accounting(read_table(spark, dataset, "fact_events"))


def segment_engagement(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute weekly engagement for the domestic and international user segments."""
    fact = read_table(spark, dataset, "fact_events")
    return audience.segment_engagement(fact, read_table(spark, dataset, "dim_users"))


def user_profiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize the user profile table, with exactly one row per user."""
    return materialize(
        audience.user_profiles(read_table(spark, dataset, "staged_events")),
        "user_profiles",
    )


def user_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each user's sessions, split on more than 30 minutes of inactivity."""
    return journeys.user_sessions(read_table(spark, dataset, "fact_events"))


def event_transitions(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute transition counts and probabilities between event types within a session."""
    return journeys.event_transitions(read_table(spark, dataset, "fact_events"))


def platform_switches(spark: SparkSession, dataset: str) -> DataFrame:
    """Count user switches between platforms."""
    return journeys.platform_switches(read_table(spark, dataset, "staged_events"))


def engagement_funnel(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute conversion through the like, comment, share and post funnel."""
    return journeys.engagement_funnel(read_table(spark, dataset, "fact_events"))


def content_engagement(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize a table of each content item's author, post time and engagement metrics."""
    return materialize(
        content.content_engagement(read_table(spark, dataset, "fact_events")),
        "content_engagement",
    )


def trending_content(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ten fastest-growing content items per day."""
    return content.trending_content(read_table(spark, dataset, "fact_events"))


def reaction_delay(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute post-to-reaction delay percentiles for each reaction type."""
    return content.reaction_delay(read_table(spark, dataset, "fact_events"))


def related_content(spark: SparkSession, dataset: str) -> DataFrame:
    """Return up to five related items per content item, ranked by audience overlap."""
    return related.related_content(read_table(spark, dataset, "fact_events"))


def burst_accounts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find accounts with ten or more events within a minute."""
    return bursts.burst_accounts(read_table(spark, dataset, "fact_events"))


def coordinated_accounts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find account pairs that repeatedly make the same reaction within minutes of each other."""
    return coordination.coordinated_accounts(read_table(spark, dataset, "fact_events"))


def similar_accounts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find account pairs that engage with largely the same content."""
    return similarity.similar_accounts(read_table(spark, dataset, "fact_events"))


def top_users_per_region(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the 20 most active users in each region."""
    return regions.top_users_per_region(read_table(spark, dataset, "staged_events"))


def region_audience_overlap(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the user overlap between pairs of regions."""
    return regions.region_audience_overlap(read_table(spark, dataset, "dim_users"))


def user_region_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize an SCD Type 2 table of each user's regions and their validity periods."""
    return materialize(
        regions.user_region_history(read_table(spark, dataset, "staged_events")),
        "user_region_history",
    )


def fill_missing_regions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return all events, forward-filling missing regions with the user's last known region."""
    return regions.fill_missing_regions(read_table(spark, dataset, "staged_events"))


def approx_active_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate distinct users per region and period from materialized daily sketches."""
    sketches = estimates.daily_user_sketches(
        read_table(spark, dataset, "staged_events")
    )
    return estimates.approx_active_users(materialize(sketches, "user_sketches"))


def approx_lag_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate median and tail ingestion lag per platform."""
    return estimates.approx_lag_quantiles(read_table(spark, dataset, "raw_events"))


def approx_heavy_hitters(spark: SparkSession, dataset: str) -> DataFrame:
    """Find users and content items that account for a large share of all events."""
    return estimates.approx_heavy_hitters(read_table(spark, dataset, "fact_events"))


def sampled_daily_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate daily event counts from a materialized 10% sample."""
    sample = estimates.sample_events(read_table(spark, dataset, "fact_events"))
    return estimates.sampled_daily_report(materialize(sample, "fact_sample"))
