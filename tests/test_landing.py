"""Tests for landing batches and detecting malformed files. The corrupted files are synthetic."""

import json
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from eventmart import schemas
from eventmart.functions.events import DEVICES, EVENT_TYPES
from eventmart.operators.batches import STRING_MAP_TYPE, with_parsed_objects
from eventmart.operators.staging import flatten_metadata, stage_events
from eventmart.plans.ingest import ingest_and_stage
from eventmart.sources import landing
from eventmart.sources.datasets import read_table
from eventmart.sources.locations import Location
from eventmart.sources.parquet import read_staging
from eventmart.sources.synthetic import synthetic_events
from tests.support import (
    START,
    collect_multiset,
    batch_body,
    create_df,
    collect_rows,
    settings,
    write_files,
)


def is_array_of_objects(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


@pytest.mark.parametrize(
    "element", [schemas.RAW, STRING_MAP_TYPE], ids=["declared", "any keys"]
)
def test_json_validation_matches_strict_parser_on_fuzzed_input(spark, element):
    rng = random.Random(1)
    valid_body = batch_body(
        "a", None, metadata={"device": 'é"', "region": None}, tags=[1.5, {"x": True}]
    )
    fuzzed_bodies = set()
    for _ in range(20_000):
        text = valid_body
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice([*"[]{}\",:\\ \n0x'", "", ""])
                + text[offset + rng.choice([0, 1, 9]) :]
            )
        fuzzed_bodies.add(text)
    parsed_df = with_parsed_objects(
        create_df(spark, [(body,) for body in fuzzed_bodies], "body string"), element
    )
    results = collect_rows(parsed_df.select("body", parsed_df.objects.isNotNull()))
    assert [
        body for body, accepted in results if accepted != is_array_of_objects(body)
    ] == []


def test_ingesting_landed_batches_matches_staging_source_table(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "EVENTS_PER_FILE", 25)
    raw_df = read_table(spark, awkward, "raw_events")
    landing.land_batches(raw_df, f"{tmp_path}/a folder/landing")
    ingest_and_stage(spark, f"{tmp_path}/a folder/landing", f"{tmp_path}/staging")
    assert collect_multiset(
        read_staging(spark, f"{tmp_path}/staging")
    ) == collect_multiset(stage_events(raw_df, strict=False))


def test_landing_resumes_after_crash_without_duplicates(
    spark, awkward, tmp_path, crashing
):
    raw_df = read_table(spark, awkward, "raw_events")
    with crashing(Location, "move_to", call=4):
        landing.land_batches(raw_df, str(tmp_path))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("events_*/*.json")
    }
    assert len(landing.land_batches(raw_df, str(tmp_path))) == 9
    assert landing.land_batches(raw_df, str(tmp_path)) == []
    assert mtimes_before and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )
    assert collect_multiset(
        landing.scan_raw_json(spark, str(tmp_path))
    ) == collect_multiset(raw_df.drop("batch_time"))


def test_landing_conflicting_batch_fails_without_partial_writes(spark, tmp_path):
    def land_events(*events):
        rows = [
            (event_id, "u1", "like", None, "2026-01-05T10:00:00", None, batch_time)
            for event_id, batch_time in events
        ]
        return landing.land_batches(
            create_df(spark, rows, schemas.DELIVERED), landing_dir
        )

    landing_dir = write_files(
        tmp_path,
        {
            "events_20260105000000.json": json.dumps(
                json.loads(batch_body("a")), indent=2
            )
        },
    )
    next_day = START + timedelta(1)
    for conflicting_events in ([("b", START)], [("a", START), ("a", START)]):
        with pytest.raises(FileExistsError, match="events_20260105000000"):
            land_events(*conflicting_events, ("c", next_day))
    assert land_events(("a", START), ("c", next_day)) == ["events_20260106000000"]
    assert collect_multiset(
        landing.scan_landed_batches(spark, landing_dir).select("event_id")
    ) == {("a",): 1, ("c",): 1}


def test_scan_raw_json_reads_batch_directories_and_compact_or_multiline_arrays(
    spark, tmp_path
):
    files = {"events_20260101000000.json": batch_body("a", "b"), "c.json.tmp": "["}
    landing_dir = write_files(
        tmp_path,
        files | {"pretty.json": json.dumps(json.loads(batch_body(*"cde")), indent=2)},
    )
    landing.write_raw_batch(
        create_df(spark, [], schemas.RAW), landing_dir, datetime(2026, 1, 2)
    )
    batch_df = synthetic_events(spark, 5, seed=1, anchor=START)
    assert (
        landing.write_raw_batch(batch_df, landing_dir, START) == "events_20260105000000"
    )
    assert landing.scan_raw_json(spark, landing_dir).count() == 10
    for existing_batch_time in (START, datetime(2026, 1, 1)):
        with pytest.raises(FileExistsError):
            landing.write_raw_batch(batch_df, landing_dir, existing_batch_time)


def test_scan_raw_json_fails_on_truncated_file_or_missing_directory(spark, tmp_path):
    with pytest.raises(Exception, match="not one JSON array of objects: a.json"):
        landing.scan_raw_json(
            spark, write_files(tmp_path, {"a.json": batch_body("a")[:-5]})
        ).collect()
    with pytest.raises(AnalysisException):
        landing.scan_raw_json(spark, f"{tmp_path}/missing")


def test_restore_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    archived_files = [
        ("a.json", "é\r\n"),
        ("empty.json", ""),
        ("../outside.json", "[]"),
    ]
    landing.restore_batch_files(
        create_df(spark, archived_files, schemas.BATCH_FILES), f"{tmp_path}/landing"
    )
    restored_files = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*.json")
    }
    assert restored_files == {
        "landing/a.json": "é\r\n".encode(),
        "landing/empty.json": b"",
        "landing/%2E.%2Foutside.json": b"[]",
    }


def test_synthetic_events_match_expected_value_domains(spark):
    staged_df = stage_events(synthetic_events(spark, 2000, 50, seed=7, anchor=START))
    events = flatten_metadata(staged_df).toArrow().to_pydict()
    assert len(set(events["event_id"])) == 2000
    assert all(
        re.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}", event_id)
        for event_id in events["event_id"]
    )
    assert len(set(events["user_id"])) == 50
    assert (set(events["event_type"]), set(events["device"])) == (
        set(EVENT_TYPES),
        set(DEVICES),
    )
    assert set(events["timestamp"]) == {START - timedelta(days) for days in range(31)}
    assert len(set(events["region"])) > 200 and "US" in events["region"]


def test_synthetic_events_depend_on_seed_but_not_partitioning(spark):
    def generate_events(seed, partitions):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": partitions}):
            return collect_multiset(
                synthetic_events(spark, 100, seed=seed, anchor=START)
            )

    assert (
        generate_events(1, partitions=1)
        == generate_events(1, partitions=7)
        != generate_events(2, partitions=7)
    )
