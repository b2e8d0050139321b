"""Edge case tests for analytics and audit queries, using synthetic events and hand-computed expected results."""

import json

import pytest

from eventmart.registry import discover_queries
from tests.support import at, fact_row, write_dataset

QUERIES = discover_queries()


def day(offset):
    return at(days=offset).date()


def make_user_event(user_id, event_time, event_type="like", event_id="e"):
    return fact_row(event_id, user_id, event_type, "c", event_time)


def staged(user_id, event_time, region, device=None):
    return "e", user_id, "like", "c", event_time, (device, region)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects selected columns, sorted nulls first."""

    def run_query(name, columns, **tables):
        rows = (
            QUERIES[name](spark, write_dataset(tmp_path, tables))
            .select(columns.split())
            .collect()
        )
        return sorted(
            map(tuple, rows),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_query


def test_active_users_uses_seven_and_thirty_calendar_day_windows(result):
    fact_rows = [
        make_user_event("a", at()),
        make_user_event("a", at()),
        make_user_event("", at(days=7, microseconds=-1)),
        make_user_event("c", at(days=7)),
    ]
    fact_rows += [
        make_user_event("d", at(days=29)),
        make_user_event("d", at(days=30)),
        make_user_event(None, at(days=3)),
        make_user_event("e", None),
    ]
    assert result(
        "active_users", "date dau wau mau stickiness", fact_events=fact_rows
    ) == [
        (day(0), 1, 1, 1, 1.0),
        (day(6), 1, 2, 2, 1 / 2),
        (day(7), 1, 2, 3, 1 / 3),
        (day(29), 1, 1, 4, 1 / 4),
        (day(30), 1, 1, 3, 1 / 3),
    ]


# User a is active in weeks 0, 1 and 3, user b in the last microsecond of week 0, and user c at the start of week 1.
WEEKLY_EVENTS = [make_user_event("a", at(weeks=week)) for week in (0, 0, 1, 3)]
WEEKLY_EVENTS += [
    make_user_event("b", at(weeks=1, microseconds=-1)),
    make_user_event("c", at(weeks=1)),
    make_user_event(None, at(weeks=2)),
    make_user_event("d", None),
]


def test_cohorts_begin_on_monday_and_skip_empty_weeks(result):
    assert result(
        "cohort_retention",
        "cohort_week week_offset users cohort_size retention",
        fact_events=WEEKLY_EVENTS,
    ) == [
        (day(0), 0, 2, 2, 1.0),
        (day(0), 1, 1, 2, 0.5),
        (day(0), 3, 1, 2, 0.5),
        (day(7), 0, 1, 1, 1.0),
    ]


def test_growth_accounting_includes_empty_weeks_and_returning_users(result):
    columns = "week active_users new_users retained_users returning_users lapsed_users"
    assert result("growth_accounting", columns, fact_events=WEEKLY_EVENTS) == [
        (day(0), 2, 2, 0, 0, 0),
        (day(7), 2, 1, 1, 0, 1),
        (day(14), 0, 0, 0, 0, 2),
        (day(21), 1, 0, 0, 1, 0),
    ]


def test_funnel_steps_require_strictly_increasing_timestamps(result):
    steps = [(0, "comment"), (1, "like"), (2, "like"), (4, "comment")]
    fact_rows = [
        make_user_event("a", at(hours=hour), event_type) for hour, event_type in steps
    ]
    fact_rows += [
        make_user_event("b", at(), "like"),
        make_user_event("b", at(), "comment"),
        make_user_event("a", at(hours=5), "post"),
        make_user_event(None, at()),
    ]
    assert result(
        "engagement_funnel",
        "step event_type users conversion mean_hours",
        fact_events=fact_rows,
    ) == [
        (1, "like", 2, None, None),
        (2, "comment", 1, 0.5, 3.0),
        (3, "share", 0, 0.0, None),
        (4, "post", 0, None, None),
    ]


def test_daily_trend_fills_gaps_and_returns_null_change_for_zero_baseline(result):
    fact_rows = [
        make_user_event(None, at(days=days)) for days in (0, 0, 7, 7, 7, 8)
    ] + [make_user_event("a", None)]
    assert result(
        "daily_trend",
        "date events avg_7d running_total week_change_pct",
        fact_events=fact_rows,
    ) == [
        (day(0), 2, 2.0, 2, None),
        *((day(days), 0, 2 / (days + 1), 2, None) for days in range(1, 7)),
        (day(7), 3, 3 / 7, 5, 50.0),
        (day(8), 1, 4 / 7, 6, None),
    ]


@pytest.mark.parametrize(
    ("events", "flag"), [(16, "normal"), (17, "spike"), (6, "normal"), (5, "drop")]
)
def test_flags_anomaly_when_deviation_exceeds_five_times_spread(result, events, flag):
    fact_rows = [
        make_user_event("a", at(days=days))
        for days, count in enumerate([10, 12] * 14 + [events])
        for _ in range(count)
    ]
    actual = result(
        "daily_anomalies", "date events baseline spread flag", fact_events=fact_rows
    )
    assert actual == [(day(28), events, 11.0, 1.0, flag)]


def test_transitions_allow_gaps_up_to_thirty_minutes_and_break_ties_by_id(result):
    fact_rows = [
        make_user_event("a", at(), "share", "1"),
        make_user_event("a", at(), "like", "2"),
        make_user_event("a", at(), "like", "2"),
    ]
    fact_rows += [
        make_user_event("a", at(minutes=9), None),
        make_user_event("a", at(minutes=30), "post"),
    ]
    fact_rows += [
        make_user_event("a", at(minutes=60, microseconds=1)),
        make_user_event("a", at(minutes=61)),
    ]
    assert result(
        "event_transitions",
        "from_type to_type transitions probability",
        fact_events=fact_rows,
    ) == [
        ("like", "like", 1, 0.5),
        ("like", "post", 1, 0.5),
        ("share", "like", 1, 1.0),
    ]


def test_concurrent_users_expire_at_thirty_minutes_and_carry_into_next_hour(result):
    fact_rows = [
        make_user_event("a", at()),
        make_user_event("b", at(minutes=30)),
        make_user_event(None, at()),
        make_user_event("c", at(hours=2, minutes=40)),
    ]
    fact_rows += [
        make_user_event("c", at(hours=2, minutes=41)),
        make_user_event("", at(hours=2, minutes=50)),
    ]
    assert result(
        "peak_concurrent_users",
        "hour_start peak_users peak_time",
        fact_events=fact_rows,
    ) == [
        (at(), 1, at()),
        (at(hours=2), 2, at(hours=2, minutes=50)),
        (at(hours=3), 2, at(hours=3)),
    ]


def test_user_profiles_compute_streaks_and_break_mode_ties_by_smallest_value(result):
    observations = [(0, "US"), (2, "US"), (3, ""), (3, ""), (4, None)]
    events = [staged("a", at(days=days), region) for days, region in observations]
    events += [
        staged("a", None, None, "Web"),
        staged("b", None, None),
        staged(None, at(), "US"),
    ]
    columns = "user_id events first_seen last_seen active_days longest_streak main_region main_platform"
    assert result("user_profiles", columns, staged_events=events) == [
        ("a", 6, at(), at(days=4), 4, 3, "", "Web"),
        ("b", 1, None, None, 0, 0, None, None),
    ]


def test_region_history_breaks_timestamp_ties_by_smallest_region(result):
    observations = [(3, "US"), (0, "US"), (1, "US"), (2, "US"), (2, "DE"), (4, None)]
    events = [staged("a", at(hours=hour), region) for hour, region in observations] + [
        staged("a", None, "FR")
    ]
    assert result(
        "user_region_history",
        "version region user_segment valid_from valid_to",
        staged_events=events,
    ) == [
        (1, "US", "Domestic", at(), at(hours=2)),
        (2, "DE", "International", at(hours=2), at(hours=3)),
        (3, "US", "Domestic", at(hours=3), None),
    ]


def test_dedup_keeps_latest_delivery_and_breaks_ties_ascending_nulls_last(result):
    deliveries = [("x", "a", 0), ("x", None, 1), ("x", "b", 1), ("x", "c", 1)]
    deliveries += [("", None, 0), ("", None, 2), (None, "a", 0)]
    raw_rows = [
        (event_id, user_id, "like", "c", None, None, at(hours=hour))
        for event_id, user_id, hour in deliveries
    ]
    assert result(
        "deduplicate_events",
        "event_id user_id batch_time deliveries variants",
        raw_events=raw_rows,
    ) == [
        ("", None, at(hours=2), 2, 1),
        ("x", "b", at(hours=1), 4, 4),
    ]


def test_schema_drift_distinguishes_types_and_expands_only_metadata(result):
    events = [
        {"event_id": "1", "metadata": {"device": None, "net": [1]}},
        {"event_id": 1, "origin": {"deep": 1}},
    ]
    files = {"b.json": json.dumps(events), "a.json": '[{"event_id": ""}]'}
    files |= {"cut.json": '[{"x": 1}', "c.tmp": '[{"y": 1}]'}
    columns = "path json_type events files first_file declared"
    assert result("schema_drift_report", columns, raw_batches=files.items()) == [
        ("event_id", "number", 1, 1, "b.json", True),
        ("event_id", "string", 2, 2, "a.json", True),
        ("metadata", "object", 1, 1, "b.json", True),
        ("metadata.device", "null", 1, 1, "b.json", True),
        ("metadata.net", "array", 1, 1, "b.json", False),
        ("origin", "object", 1, 1, "b.json", False),
    ]


def test_star_integrity_counts_violations_per_check(result):
    fact_rows = [
        make_user_event("a", at()),
        make_user_event("lost", None),
        make_user_event("lost", None),
        ("f", None, "like", "c", None, "20260105"),
    ]
    users = [("a", "US", "Domestic"), ("a", "us", "Domestic")]
    users += [("idle", None, "International"), (None, None, "Domestic")]
    platforms = [
        ("a", "US", "Web"),
        ("a", "US", "iOS"),
        ("idle", None, None),
        (None, None, None),
        ("b", "DE", None),
    ]
    tables = {
        "fact_events": fact_rows,
        "dim_users": users,
        "dim_user_platforms": platforms,
    }
    assert dict(result("star_integrity_check", "check_name violations", **tables)) == {
        "repeated_event_id": 2,
        "null_user": 1,
        "wrong_date_key": 1,
        "orphan_event": 2,
        "idle_user": 1,
        "multi_region_user": 1,
        "wrong_segment": 2,
        "dimension_mismatch": 2,
    }


def test_concentration_rounds_top_percentile_up_to_whole_users(result):
    fact_rows = [
        make_user_event(user_id, at()) for user_id in ["a"] * 6 + ["b", "c", None]
    ]
    columns = "field distinct_values events top_1_share top_50_share gini"
    assert result("engagement_concentration", columns, fact_events=fact_rows) == [
        ("content_id", 1, 9, 1.0, 1.0, 0.0),
        ("user_id", 3, 8, 6 / 8, 7 / 8, pytest.approx(5 / 12)),
    ]


def test_delivery_health_marks_events_late_only_when_delay_exceeds_one_day(result):
    first_batch = [
        ("a", at(days=-1).isoformat()),
        ("a", at(days=-1, microseconds=-1).isoformat()),
        (None, "soon"),
    ]
    batches = {at(): first_batch, at(minutes=90): [("a", ""), ("b", "soon")]}
    raw_rows = [
        (event_id, "u", "like", "c", timestamp, None, batch_time)
        for batch_time in batches
        for event_id, timestamp in batches[batch_time]
    ]
    columns = "batch_time events null_ids bad_times late repeats hours_since_previous"
    assert result("delivery_health", columns, raw_events=raw_rows) == [
        (at(), 3, 1, 0, 1, 1, None),
        (at(minutes=90), 2, 0, 1, 0, 1, 1.5),
    ]


def test_upsert_preview_compares_latest_version_with_every_stored_row(result):
    fact_rows = [
        make_user_event(None, None, event_id="same"),
        make_user_event("a", at(), event_id="x"),
        make_user_event("a", at(days=1), "post", "x"),
    ]
    versions = [
        ("same", None, None),
        ("x", "b", at()),
        ("x", "a", at(days=1)),
        ("new", "a", at()),
    ]
    events = [
        (event_id, user_id, "like", "c", event_time, None)
        for event_id, user_id, event_time in versions
    ]
    assert result(
        "upsert_preview",
        "effect fields events stored_rows",
        fact_events=fact_rows,
        staged_events=events,
    ) == [
        ("changed", "event_type,event_time", 1, 2),
        ("inserted", None, 1, 0),
        ("unchanged", None, 1, 1),
    ]
