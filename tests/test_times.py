"""Test that time expressions preserve wall-clock time in any session time zone. Malformed inputs are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from eventmart.functions import times
from tests.support import create_df, collect_rows, settings

TIMESTAMPS = [
    datetime(2011, 12, 30, 10),
    datetime(2026, 3, 8, 2, 30, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59, 999999),
]

TIMESTAMP_PARSE_CASES = {
    "2026-01-01T09:00:00": datetime(2026, 1, 1, 9),
    "2026-01-01 09:00:00.5": datetime(2026, 1, 1, 9, 0, 0, 500000),
    "2024-02-29T23:59:59.999999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
    "2026-01-01T09:00:00Z": datetime(2026, 1, 1, 9),
    "2026-01-01T09:00:00.25-08:00": datetime(2026, 1, 1, 9, 0, 0, 250000),
    "2026-02-29T00:00:00": None,
    "2026-13-01T00:00:00": None,
    "2026-01-01T24:00:00": None,
    "2026-01-01T09:00:00 ": None,
    "2026-01-01T09:00:00\n": None,
    "2026-01-01": None,
    "": None,
    None: None,
}


@pytest.fixture(params=["UTC", "America/New_York", "Pacific/Apia"])
def zoned(request, spark):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield spark


def test_parses_only_complete_valid_timestamps(zoned):
    strings_df = create_df(
        zoned, [(text,) for text in TIMESTAMP_PARSE_CASES], "text string"
    )
    assert (
        dict(collect_rows(strings_df.select("text", times.try_parse_time("text"))))
        == TIMESTAMP_PARSE_CASES
    )


def test_derives_date_key_date_week_start_and_compact_timestamp(zoned):
    timestamps_df = create_df(
        zoned, [(timestamp,) for timestamp in TIMESTAMPS[:2]], "t timestamp_ntz"
    )
    result_df = timestamps_df.select(
        times.date_key("t"),
        times.event_date("t"),
        times.week_start("t"),
        times.format_compact_timestamp("t"),
    )
    assert collect_rows(result_df) == [
        ("20111230", date(2011, 12, 30), date(2011, 12, 26), "20111230100000"),
        ("20260308", date(2026, 3, 8), date(2026, 3, 2), "20260308023000"),
    ]


def test_epoch_micros_are_exact_over_full_timestamp_range(zoned):
    micros_col = times.epoch_micros("t")
    timestamps_df = create_df(
        zoned, [(timestamp,) for timestamp in TIMESTAMPS], "t timestamp_ntz"
    )
    result_df = timestamps_df.select(
        "t",
        micros_col,
        times.from_epoch_micros(micros_col),
        times.time_bucket_start("t", times.HOUR),
    )
    for timestamp, micros, round_tripped, bucket_start in collect_rows(result_df):
        assert micros == (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert round_tripped == timestamp
        assert bucket_start == micros // times.HOUR * times.HOUR
