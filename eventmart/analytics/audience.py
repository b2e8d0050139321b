"""User activity and retention metrics.

Events are first aggregated to one row per user and day or week. This bounds each per-user window partition
by the number of calendar periods, regardless of the user's event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import first_row, sum_if
from eventmart.functions.events import (
    EVENT_TYPES,
    is_type,
    all_not_null,
    event_platform,
    event_region,
)
from eventmart.functions.times import event_date, week_start
from eventmart.operators.calendar import fill_missing_dates

_ACTIVITY_SPANS = {"dau": 1, "wau": 7, "mau": 30}


def active_users(fact: DataFrame) -> DataFrame:
    """Compute exact DAU and trailing 7-day WAU and 30-day MAU for each date with activity.

    Uses running sums of deltas to avoid exploding each day into every window that contains it. An active day
    adds 1 to each metric, which is subtracted when the window expires or on the user's next active day, if earlier.
    """
    next_active = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    user_days = _active_periods(
        fact, event_date("event_time").alias("date")
    ).withColumn("next_active", next_active)

    def build_delta(kind: str, day: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), day.alias("date"))

    exits = [
        build_delta(name, F.least(F.date_add("date", days), "next_active"))
        for name, days in _ACTIVITY_SPANS.items()
    ]
    entry_count = F.count_if(F.col("kind") == "arrival")
    net_changes = [
        (entry_count - F.count_if(F.col("kind") == name)).alias(name)
        for name in _ACTIVITY_SPANS
    ]
    return (
        user_days.select(
            F.inline(F.array(build_delta("arrival", F.col("date")), *exits))
        )
        .groupBy("date")
        .agg(*net_changes)
        .select(
            "date",
            *(
                F.sum(name).over(Window.orderBy("date")).alias(name)
                for name in _ACTIVITY_SPANS
            ),
        )
        .filter(F.col("dau") > 0)
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def activity_frequency(fact: DataFrame) -> DataFrame:
    """Count users by month and number of ``active_days`` to distinguish frequent from occasional users."""
    return (
        _active_periods(fact, event_date("event_time").alias("date"))
        .groupBy("user_id", F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("active_days"))
        .groupBy("month", "active_days")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "share", F.col("users") / F.sum("users").over(Window.partitionBy("month"))
        )
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        _active_weeks(fact)
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("users"))
        .withColumn(
            "cohort_size", F.max("users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("users") / F.col("cohort_size"))
    )


def growth_accounting(fact: DataFrame) -> DataFrame:
    """Break down weekly active users into new, retained and returning, and count lapsed users."""
    user_window = Window.partitionBy("user_id").orderBy("week")
    gap_days = F.datediff("week", F.lag("week").over(user_window))
    status = (
        F.when(gap_days.isNull(), "new")
        .when(gap_days == 7, "retained")
        .otherwise("returning")
    )
    next_week = F.date_add("week", 7)
    user_weeks = _active_weeks(fact).select(
        "week",
        status.alias("kind"),
        (~next_week.eqNullSafe(F.lead("week").over(user_window))).alias(
            "about_to_lapse"
        ),
    )
    counts = [
        F.count_if(F.col("kind") == kind).alias(f"{kind}_users")
        for kind in ("new", "retained", "returning")
    ]
    weekly = user_weeks.groupBy("week").agg(
        F.count("*").alias("active_users"),
        *counts,
        F.count_if("about_to_lapse").alias("about_to_lapse"),
    )
    lapsed = F.lag("about_to_lapse", 1, 0).over(Window.orderBy("week"))
    return (
        fill_missing_dates(weekly, "week", step=7)
        .withColumn("lapsed_users", lapsed)
        .drop("about_to_lapse")
    )


def segment_engagement(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Count users and events of each type per week and segment. A user in both segments counts once in each."""
    counts = {
        f"{event_type}s": F.count_if(is_type(event_type)) for event_type in EVENT_TYPES
    }
    counts["others"] = F.count("*") - F.count_if(F.col("event_type").isin(*EVENT_TYPES))
    return (
        fact.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", week_start("event_time").alias("week"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(dim.select("user_id", "user_segment").distinct(), "user_id")
        .groupBy("week", "user_segment")
        .agg(F.count("*").alias("users"), *(F.sum(name).alias(name) for name in counts))
    )


def user_profiles(staged: DataFrame) -> DataFrame:
    """Build one row per user: activity counts, first/last seen, longest daily streak, and top region and platform."""
    events = staged.filter(all_not_null("user_id"))
    user_days = events.groupBy("user_id", event_date("timestamp").alias("date")).agg(
        F.count("*").alias("events"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    # Gaps and islands: day number minus row number is constant across consecutive days.
    streak_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("date")
    )
    activity_aggs = [
        F.sum("events").alias("events"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return (
        user_days.withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(*activity_aggs, F.count("date").alias("days"))
        .groupBy("user_id")
        .agg(
            *activity_aggs,
            sum_if(all_not_null("streak"), "days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
        .join(
            _most_frequent_per_user(events, event_region(), "main_region"),
            "user_id",
            "left",
        )
        .join(
            _most_frequent_per_user(events, event_platform(), "main_platform"),
            "user_id",
            "left",
        )
    )


def _most_frequent_per_user(events: DataFrame, value: Column, name: str) -> DataFrame:
    counts = (
        events.select("user_id", value.alias(name))
        .filter(all_not_null(name))
        .groupBy("user_id", name)
        .count()
    )
    return counts.groupBy("user_id").agg(
        first_row([name], [-F.col("count"), name])[name].alias(name)
    )


def _active_periods(fact: DataFrame, period: Column) -> DataFrame:
    return (
        fact.filter(all_not_null("user_id", "event_time"))
        .select("user_id", period)
        .distinct()
    )


def _active_weeks(fact: DataFrame) -> DataFrame:
    return _active_periods(fact, week_start("event_time").alias("week"))
