"""Test the pipeline from raw files to reports against hand-computed results for ten sample events."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventmart.functions.times import timestamp_ntz_literal
from eventmart.operators.staging import stage_events, union_batches
from eventmart.operators.star import build_star, join_events_with_users, user_segment
from eventmart.plans.end_to_end import run_warehouse_pipeline
from eventmart.plans.load import generate_scratch_database_name
from eventmart.quality.events import audit_null_ids
from eventmart.reports import dashboard, kpis
from eventmart.sources.landing import scan_raw_json
from tests.support import collect_multiset, create_df, collect_rows, write_files


def event(
    event_id, user_id, event_type, content_id, timestamp, device=None, region=None
):
    fields = {
        "event_id": event_id,
        "user_id": user_id,
        "event_type": event_type,
        "content_id": content_id,
        "timestamp": timestamp,
    }
    return fields | (
        {"metadata": {"device": device, "region": region}} if device else {"extra": 1}
    )


DUPLICATE_EVENT = event(
    "e4", "u2", "share", "c3", "2026-01-02T10:00:00.000001", "Android", "DE"
)
FILES = {
    "events_20260103000000.json": [
        event("e1", "u1", "post", "c1", "2026-01-01T09:00:00.123456", "iOS", "US"),
        event("e2", "u1", "like", "c2", "2026-01-01T23:59:59.999999", "iOS", "US"),
        event("e3", "u1", "like", "c1", "2026-01-02T00:00:00", "Web", "DE"),
        DUPLICATE_EVENT,
        event(None, "u2", "like", "c3", "not a time", "Android", "FR"),
    ],
    "events_20260105000000.json": [
        DUPLICATE_EVENT,
        event("e5", "u3", "comment", "c4", "2026-01-04T08:30:00.250000"),
        event("e6", None, "follow", "c5", "2026-01-04T12:00:00.750000", "Web", "BR"),
        event("", "u4", "like", "c1", None, "iOS", "us"),
        {
            "user_id": "u5",
            "event_type": "post",
            "timestamp": "2026-01-04T13:00:00.100000",
        },
    ],
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_files(
        tmp_path_factory.mktemp("landing"),
        {name: json.dumps(rows) for name, rows in FILES.items()},
    )


@pytest.fixture(scope="module")
def raw(spark, landing):
    return scan_raw_json(spark, landing)


@pytest.fixture(scope="module")
def star(raw):
    return build_star(stage_events(raw))


def test_audit_counts_null_ids_and_logs_warning(raw, caplog):
    assert collect_rows(audit_null_ids(raw)) == [(10, 2, True)]
    assert "2 events have a null event_id" in caplog.text


def test_invalid_timestamp_on_dropped_event_does_not_fail_downstream_filter(raw):
    assert (
        len(
            stage_events(raw)
            .filter(F.col("timestamp") >= timestamp_ntz_literal(date(2026, 1, 2)))
            .collect()
        )
        == 5
    )


def test_invalid_timestamp_on_retained_event_fails_strict_staging(raw):
    with pytest.raises(Exception, match="not a valid event time: not a time"):
        stage_events(raw.fillna({"event_id": "given"})).collect()


def test_star_schema_tables_and_user_join(star):
    assert star["fact_events"].count() == 8
    international_users = [
        ("u1", "DE"),
        ("u2", "DE"),
        ("u3", None),
        ("u4", "us"),
        (None, "BR"),
    ]
    expected = [
        ("u1", "US", "Domestic"),
        *((*user_region, "International") for user_region in international_users),
    ]
    assert collect_multiset(star["dim_users"]) == dict.fromkeys(expected, 1)
    joined_df = join_events_with_users(star["fact_events"], star["dim_users"])
    assert collect_multiset(joined_df.select("user_id")) == {
        ("u1",): 6,
        ("u2",): 2,
        ("u3",): 1,
        ("u4",): 1,
    }


def test_home_region_is_configurable(star):
    domestic_df = user_segment(star["dim_users"], home="DE").filter(
        "user_segment = 'Domestic'"
    )
    assert set(collect_multiset(domestic_df.select("user_id"))) == {("u1",), ("u2",)}


def test_dashboard_reports_return_sorted_rows(star):
    assert {
        name: collect_rows(report)
        for name, report in dashboard.build_dashboard_reports(star).items()
    } == {
        "by_type": [
            ("like", 3, 1),
            ("share", 2, 2),
            ("comment", 1, 3),
            ("follow", 1, 4),
            ("post", 1, 5),
        ],
        "by_day": [
            (date(2026, 1, 1), 2, 1),
            (date(2026, 1, 2), 3, 2),
            (date(2026, 1, 4), 2, 3),
            (None, 1, 4),
        ],
        "by_region": [("DE", 5, 1), ("US", 3, 2), ("us", 1, 3), (None, 1, 4)],
        "by_platform": [("iOS", 4, 1), ("Web", 3, 2), ("Android", 2, 3), (None, 1, 4)],
        "top_users": [
            ("u1", "DE", "Web", 3, 1),
            ("u1", "US", "iOS", 3, 2),
            ("u2", "DE", "Android", 2, 3),
            ("u3", None, None, 1, 4),
            ("u4", "us", "iOS", 1, 5),
        ],
    }


def test_region_shares(star):
    shares_df = dashboard.compute_region_share(
        dashboard.build_dashboard_reports(star)["by_region"]
    )
    assert dict(collect_rows(shares_df.drop("activity"))) == {
        "DE": 50,
        "US": 30,
        "us": 10,
        None: 10,
    }


def test_end_to_end_pipeline_produces_expected_kpis(spark, landing, tmp_path):
    reports = run_warehouse_pipeline(
        spark, landing, str(tmp_path), generate_scratch_database_name()
    )
    assert collect_rows(reports["kpis"]) == [(8, "8", "LIKE", 4, "IOS")]


def test_duplicate_batch_doubles_fact_rows_and_leaves_dimensions_unchanged(raw, star):
    duplicate_batch_star = build_star(stage_events(union_batches(raw, raw)))
    assert duplicate_batch_star["fact_events"].count() == 16
    assert all(
        collect_multiset(duplicate_batch_star[name]) == collect_multiset(star[name])
        for name in ("dim_users", "dim_user_platforms")
    )


@pytest.mark.parametrize(
    ("counts", "leader"),
    [
        ([("b", 2), ("a", 2), (None, 2)], "A"),
        ([("a", 2), ("Z", 2)], "Z"),
        ([("a", 1), (None, 2)], "N/A"),
        ([("straße", 1)], "STRASSE"),
        ([], "N/A"),
    ],
)
def test_top_event_returns_most_frequent_event_type(spark, counts, leader):
    assert collect_rows(
        kpis.top_event(create_df(spark, counts, "event_type string, count long"))
    ) == [(leader,)]


def test_refresh_reports_fails_when_database_is_missing(spark):
    with pytest.raises(AnalysisException):
        dashboard.refresh_reports(spark, generate_scratch_database_name())
