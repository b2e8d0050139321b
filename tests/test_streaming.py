"""Test that streams produce the same tables regardless of micro-batch boundaries or failure points."""

import os
from itertools import count
from pathlib import Path

import pytest
from eventmart.operators.staging import stage_events
from eventmart.operators.star import build_star
from eventmart.sources.datasets import read_table
from eventmart.sources.landing import scan_raw_json
from eventmart.sources.parquet import scan_star
from eventmart.streaming import ingest, sql
from tests.support import at, batch_body, collect_rows, settings, write_files


def delete_last_commit(root):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's write and its commit."""
    commits_dir = Path(root) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def test_running_stream_quarantines_zero_byte_file_in_same_trigger(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"a.json": batch_body("a")})
    root = f"{tmp_path}/star"
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": 2}):
        query = ingest.stream_files_to_star(spark, landing_dir, root, every="0 seconds")
    try:
        query.processAllAvailable()
        write_files(tmp_path / "landing", {"zero + é%.json": ""})
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    quarantined_df = spark.read.parquet(f"{root}/quarantine").select(
        "file_name", "reason", "batch"
    )
    assert collect_rows(quarantined_df) == [("zero + é%.json", "malformed_file", 1)]
