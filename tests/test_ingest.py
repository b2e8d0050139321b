"""Tests for full and incremental ingestion. The corrupted files and timestamps are synthetic."""

import json
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.plans.evolving import union_evolving_batches
from eventmart.plans.incremental import ingest_new_files, read_ledger
from eventmart.plans.ingest import (
    InvalidInputError,
    ingest_and_stage,
    restage_nanosecond_timestamps,
    validate_raw_events,
)
from eventmart.plans.salvage import salvage_damaged_batches
from eventmart.sources.datasets import read_table
from eventmart.sources.locations import CommitLog
from eventmart.sources.parquet import read_staging
from tests.support import (
    collect_multiset,
    batch_body,
    get_parquet_mtimes,
    create_df,
    collect_rows,
    settings,
    write_files,
)


@pytest.fixture
def staging(tmp_path):
    return f"{tmp_path}/staging"


def staged_ids(spark, staging):
    return sorted(row.event_id for row in read_staging(spark, staging).collect())


def test_rejected_input_is_quarantined_with_reason(spark, tmp_path, staging, caplog):
    files = {
        "good.json": batch_body("a", None),
        "late.json": batch_body("b", timestamp="soon"),
        "zero.json": "",
    }
    landing_dir = write_files(
        tmp_path / "landing",
        files | {"cut.json": "[{", "none.json": "[]", "next.json.tmp": "["},
    )
    (tmp_path / "landing" / "latin.json").write_bytes(b'[{"event_id": "\xe9"}]')
    outcome_counts = ingest_and_stage(spark, landing_dir, staging)
    assert outcome_counts == {
        "staged": 1,
        "null_id": 1,
        "bad_time": 1,
        "malformed_file": 3,
        "empty_file": 1,
    }
    assert staged_ids(spark, staging) == ["a"]
    assert spark.read.parquet(staging).schema == schemas.STAGED
    quarantine_df = spark.read.parquet(f"{staging}_quarantine")
    assert sorted(
        collect_rows(
            quarantine_df.selectExpr(
                "file_name", "reason", "timestamp", "octet_length(body)"
            )
        )
    ) == [
        ("cut.json", "malformed_file", None, 2),
        ("good.json", "null_id", "2026-01-05T10:00:00", None),
        ("late.json", "bad_time", "soon", None),
        ("latin.json", "malformed_file", None, 19),
        ("zero.json", "malformed_file", None, 0),
    ]
    assert "null event_id" in caplog.text


@pytest.mark.parametrize("body", ["", "[{", batch_body("b", timestamp="soon")])
def test_strict_ingest_leaves_staging_unchanged_on_invalid_input(
    spark, tmp_path, staging, body
):
    landing_dir = write_files(tmp_path / "landing", {"a.json": batch_body("a", None)})
    ingest_and_stage(spark, landing_dir, staging, strict=True)
    mtimes_before = get_parquet_mtimes(staging)
    with pytest.raises(InvalidInputError):
        ingest_and_stage(
            spark,
            write_files(tmp_path / "landing", {"b.json": body}),
            staging,
            strict=True,
        )
    assert get_parquet_mtimes(staging) == mtimes_before


def test_full_ingest_overwrites_staging(spark, tmp_path, staging):
    ingest_and_stage(
        spark, write_files(tmp_path / "first", {"a.json": batch_body("a")}), staging
    )
    ingest_and_stage(spark, write_files(tmp_path / "second", {}), staging)
    assert staged_ids(spark, staging) == []


def test_ingest_rejects_missing_or_overlapping_input_path(spark, tmp_path, staging):
    with pytest.raises(AnalysisException):
        ingest_and_stage(spark, f"{tmp_path}/missing", staging)
    landing_dir = write_files(
        tmp_path / "staging" / "landing", {"a.json": batch_body("a")}
    )
    with pytest.raises(ValueError, match="must not overlap"):
        ingest_and_stage(spark, landing_dir, staging)


def test_staged_and_quarantined_rows_reconcile_with_input(
    spark, awkward, tmp_path, staging
):
    raw_df = read_table(spark, awkward, "raw_events")
    validate_raw_events(raw_df, staging, f"{tmp_path}/quarantine")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert set(collect_multiset(quarantine_df.select("outcome"))) == {
        ("null_id",),
        ("bad_time",),
    }
    valid_df = raw_df.exceptAll(quarantine_df.drop("outcome")).drop(
        "timestamp", "batch_time"
    )
    assert collect_multiset(valid_df) == collect_multiset(
        read_staging(spark, staging).drop("timestamp")
    )


def test_incremental_ingest_reads_only_new_files(spark, tmp_path, staging):
    state_dir = f"{tmp_path}/state"
    landing_dir = write_files(
        tmp_path / "landing", {"a.json": batch_body("a"), "zero.json": ""}
    )
    ingest_new_files(spark, landing_dir, staging, state_dir)
    first_run_mtimes = get_parquet_mtimes(staging)
    write_files(
        tmp_path / "landing",
        {
            "a.json": "too long to be opened" * 100,
            "copy's [1]+%é.json": batch_body("a"),
        },
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1000}):
        assert [
            ingest_new_files(spark, landing_dir, staging, state_dir) for _ in range(2)
        ] == [2, 3]
    assert staged_ids(spark, staging) == ["a", "a"]
    assert staged_ids(spark, f"{staging}/run=3") == []
    assert first_run_mtimes.items() <= get_parquet_mtimes(staging).items()
    assert sorted(collect_rows(read_ledger(spark, state_dir))) == [
        ("a.json", 1, "loaded", 1),
        ("copy's [1]+%é.json", 2, "loaded", 1),
        ("zero.json", 1, "rejected", 0),
    ]


def test_incremental_retry_after_crash_creates_no_duplicates(
    spark, tmp_path, staging, crashing
):
    state_dir = f"{tmp_path}/state"
    landing_dir = write_files(tmp_path / "landing", {"a.json": batch_body("a")})
    with crashing(CommitLog, "commit"):
        ingest_new_files(spark, landing_dir, staging, state_dir)
    assert read_ledger(spark, state_dir).isEmpty()
    write_files(tmp_path / "landing", {"b.json": batch_body("b")})
    assert ingest_new_files(spark, landing_dir, staging, state_dir) == 1
    assert staged_ids(spark, staging) == ["a", "b"]


def test_incremental_retry_clears_uncommitted_output_when_source_files_are_missing(
    spark, tmp_path, staging, crashing
):
    state_dir = f"{tmp_path}/state"
    with crashing(CommitLog, "commit"):
        ingest_new_files(
            spark,
            write_files(tmp_path / "before", {"a.json": batch_body("a")}),
            staging,
            state_dir,
        )
    ingest_new_files(spark, write_files(tmp_path / "after", {}), staging, state_dir)
    assert (
        staged_ids(spark, staging) == collect_rows(read_ledger(spark, state_dir)) == []
    )


def test_nanosecond_timestamps_floor_to_microseconds_including_pre_epoch(
    spark, tmp_path, staging
):
    timestamps = pa.array([1_999, -1, None], pa.timestamp("ns"))
    pq.write_table(
        pa.table({"event_id": ["after", "before", "none"], "timestamp": timestamps}),
        tmp_path / "ns.parquet",
    )
    restage_nanosecond_timestamps(spark, f"{tmp_path}/ns.parquet", staging)
    assert dict(
        collect_rows(spark.read.parquet(staging).select("event_id", "timestamp"))
    ) == {
        "after": datetime(1970, 1, 1, 0, 0, 0, 1),
        "before": datetime(1969, 12, 31, 23, 59, 59, 999999),
        "none": None,
    }


def test_schema_evolution_promotes_requested_keys_and_keeps_unknown_keys_in_map(
    spark, tmp_path
):
    events = [
        {"tags": ["x"], "common": 1, "metadata": {"network": "wifi", "os": 9}}
    ] * 2
    events += [{"Tags": 1, "rare": {"a": 1}, "metadata": "none"}]
    files_df = create_df(spark, [("a.json", json.dumps(events))], schemas.BATCH_FILES)
    combined_df = union_evolving_batches(
        files_df, f"{tmp_path}/combined", ["tags"], ["network"]
    )
    undeclared_df = combined_df.select(
        "tags", "metadata.network", "metadata.other_keys", "other_keys"
    )
    assert collect_rows(undeclared_df.orderBy("tags")) == [
        (None, None, None, {"Tags": "1", "rare": '{"a":1}', "metadata": "none"}),
        ('["x"]', "wifi", {"os": "9"}, {"common": "1"}),
        ('["x"]', "wifi", {"os": "9"}, {"common": "1"}),
    ]
    assert (
        union_evolving_batches(
            files_df.limit(0), f"{tmp_path}/none", ["tags"], ["network"]
        ).schema
        == combined_df.schema
    )


def test_ingest_supports_extended_schema_with_arbitrary_field_names(
    spark, tmp_path, staging
):
    extra_fields = {"body": "text", "outcome": {"code": 7}, "a.b": ["x"]}
    extended_schema = StructType.fromDDL(
        f"{schemas.RAW.toDDL()}, body string, outcome struct<code:int>, `a.b` array<string>"
    )
    files = {
        "a.json": batch_body("a", None, **extra_fields),
        "b.json": batch_body("b", outcome="of another type"),
    }
    ingest_and_stage(
        spark, write_files(tmp_path / "landing", files), staging, schema=extended_schema
    )
    staged_df = spark.read.parquet(staging)
    assert staged_df.schema == schemas.derive_staging_schema(
        extended_schema
    ) and staged_ids(spark, staging) == ["a", "b"]
    assert (
        staged_df.filter("event_id = 'a'").first().asDict(recursive=True).items()
        >= extra_fields.items()
    )
    with pytest.raises(ValueError, match="must have the fields"):
        ingest_and_stage(spark, f"{tmp_path}/landing", staging, schema=schemas.STAGED)


def test_salvage_recovers_complete_events_from_truncated_files_idempotently(
    spark, tmp_path
):
    events = [
        json.dumps(
            {"event_id": event_id, "origin": {"event_id": '"}, {é'}}, ensure_ascii=False
        )
        for event_id in "ab"
    ]
    body = f"[ {events[0]} ,\n{events[1]}]".encode()
    malformed_files = {
        "nan.json": '[{"event_id": "a"}, {"event_id": NaN}, {}]',
        "comma.json": ",{}",
        "number.json": "[1, {}",
    }
    landing_dir = write_files(tmp_path / "landing", malformed_files)
    for length in range(len(body) + 1):
        (tmp_path / "landing" / f"{length}.json").write_bytes(body[:length])
    end_offsets = [body.index(event.encode()) + len(event.encode()) for event in events]
    expected = [
        (f"{length}.json", i + 1, "ab"[i])
        for i, end in enumerate(end_offsets)
        for length in range(end, len(body))
    ]
    for _ in range(2):
        recovered_df = salvage_damaged_batches(
            spark, landing_dir, f"{tmp_path}/recovered"
        )
    assert collect_multiset(
        recovered_df.select("file_name", "position", "event_id")
    ) == Counter([*expected, ("nan.json", 1, "a")])
