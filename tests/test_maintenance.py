"""Tests that table maintenance jobs modify only affected data and recover from a crash at any step."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.maintenance import archive, compaction, merging, purge, queries, repairs
from eventmart.maintenance.region_report import RegionReport
from eventmart.operators.joins import ROWS_PER_SLICE_SETTING
from eventmart.operators.star import build_star, dim_users, fact_events
from eventmart.reports.dashboard import activity_by_region
from eventmart.sources.changes import (
    Transaction,
    append_idempotent,
    changing,
    recover_transactions,
    list_orphaned_folders,
)
from eventmart.sources.locations import CommitLog, Location
from eventmart.sources.parquet import star_tables, write_star
from eventmart.sources.tables import StoredTable
from tests.support import (
    at,
    collect_multiset,
    get_parquet_mtimes,
    fact_row,
    create_df,
    collect_rows,
    settings,
    write_dataset,
)

EXISTING_EVENTS = [
    ("moved", "bot", "like", "c", at(days=0), ("Web", "US")),
    ("kept", "ann", "post", "c", at(days=1), ("iOS", "DE")),
    ("kept", "ann", "post", "c", at(days=1), ("iOS", "DE")),
    ("spam", "bot", "like", "c", at(days=1), ("Web", "US")),
    ("quiet", None, "like", "c", at(days=2), None),
    ("untimed", "bot", "like", "c", None, ("Web", "US")),
]
NEW_EVENTS = [
    ("moved", "bob", "share", "c", at(days=1), ("Web", "FR")),
    ("fresh", "ann", "like", "c", at(days=3), ("iOS", "US")),
    ("untimed", None, "like", "c", at(days=3), None),
]
UNTOUCHED_PARTITION = "date_key=20260107"

# Rows before, rows deleted, users deleted and rows after, when the bot is purged from EXISTING_EVENTS.
EXPECTED_PURGE_REPORT = [
    ("fact_events", 6, 3, 1, 3),
    ("dim_users", 3, 1, 1, 2),
    ("dim_user_platforms", 3, 1, 1, 2),
]

# Partition overwrite crash points: before the plan is written, then before, during and after applying it.
OVERWRITE_CRASH_POINTS = [
    (Location, "write_json"),
    (StoredTable, "overwrite_days"),
    (StoredTable, "empty_days"),
    (Location, "move_to", 2),
]
APPEND_CRASH_POINTS = [
    (Location, "write_json"),
    (Location, "move_to", 2),
    (Location, "move_to", 3),
    (Location, "write_json", 2),
]


def parametrize_crash_points(crash_points):
    return pytest.mark.parametrize(
        "point", crash_points, ids=lambda point: "-".join(map(str, point[1:]))
    )


@pytest.fixture
def old(spark):
    return create_df(spark, EXISTING_EVENTS, schemas.STAGED)


@pytest.fixture
def new(spark):
    return create_df(spark, NEW_EVENTS, schemas.STAGED)


@pytest.fixture
def labels(spark):
    return create_df(
        spark, [("bot", 1), ("ann", 0), ("bob", None)], schemas.ACCOUNT_LABELS
    )


@pytest.fixture
def tables(spark, old, tmp_path):
    write_star(build_star(old), f"{tmp_path}/star")
    return star_tables(spark, f"{tmp_path}/star")


@pytest.fixture
def fact(tables):
    """Yield the stored fact table and assert on teardown that the files in UNTOUCHED_PARTITION are unchanged."""
    table = tables["fact_events"]
    mtimes_before = get_parquet_mtimes(f"{table.path}/{UNTOUCHED_PARTITION}")
    yield table
    assert (
        mtimes_before
        and get_parquet_mtimes(f"{table.path}/{UNTOUCHED_PARTITION}") == mtimes_before
    )


def test_append_is_idempotent_and_preserves_existing_files(fact, old, new):
    mtimes_before = get_parquet_mtimes(fact.path)
    assert [merging.append_fact_days(fact, new, "load/1") for _ in range(2)] == [
        True,
        False,
    ]
    assert collect_multiset(fact.read()) == collect_multiset(
        fact_events(old.union(new))
    )
    assert mtimes_before.items() <= get_parquet_mtimes(fact.path).items()
    assert list_orphaned_folders(fact) == []


@parametrize_crash_points(APPEND_CRASH_POINTS)
def test_append_recovers_from_crash(fact, old, new, crashing, point):
    with crashing(*point):
        merging.append_fact_days(fact, new, "load")
    merging.append_fact_days(fact, new, "load")
    assert collect_multiset(fact.read()) == collect_multiset(
        fact_events(old.union(new))
    )


@parametrize_crash_points(OVERWRITE_CRASH_POINTS)
def test_upsert_recovers_from_crash(fact, old, new, crashing, point):
    with crashing(*point):
        merging.upsert_fact_events(fact, new)
    merging.upsert_fact_events(fact, new)
    assert collect_multiset(fact.read()) == collect_multiset(
        fact_events(old.join(new, "event_id", "left_anti").union(new))
    )


def test_next_job_recovers_partition_lost_in_crash(fact, old, new, crashing):
    with crashing(StoredTable, "overwrite_days"):
        merging.upsert_fact_events(fact, new)
    fact.empty_days(["20260106"])
    merging.append_fact_days(fact, new, "another job")
    assert collect_multiset(fact.read()) == collect_multiset(
        fact_events(old.join(new, "event_id", "left_anti").union(new).union(new))
    )


def test_recovery_applies_plan_without_written_partition_metadata(
    fact, old, new, crashing
):
    with crashing(StoredTable, "overwrite_days"):
        merging.upsert_fact_events(fact, new)
    plan_file = list_orphaned_folders(fact)[0] / "plan.json"
    steps = [
        {key: value for key, value in step.items() if key != "written"}
        for step in plan_file.read_json()
    ]
    plan_file.move_to(plan_file.parent / "with-notes.json")
    plan_file.write_json(steps)
    recover_transactions(fact)
    assert collect_multiset(fact.read()) == collect_multiset(
        fact_events(old.join(new, "event_id", "left_anti").union(new))
    )


def test_upsert_detects_hot_keys_once_and_scans_only_outdated_rows_for_partitions(
    spark, old, tmp_path, monkeypatch
):
    dataset = write_dataset(
        tmp_path,
        {"fact_events": collect_rows(fact_events(old)), "staged_events": NEW_EVENTS},
    )
    original_collect = type(old).collect
    scanned_sources = []

    def spy_collect(df):
        scanned_sources.extend(
            set(re.findall(r"/(\w+)-[0-9a-f]{32}/", " ".join(df.inputFiles())))
        )
        return original_collect(df)

    monkeypatch.setattr(type(old), "collect", spy_collect)
    queries.upsert_fact_events(spark, dataset)
    assert scanned_sources == ["copy", "outdated"]


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd load", "empty load"])
def test_upsert_handles_null_empty_and_hot_keys_and_preserves_rows_in_insert_only_partitions(
    spark, tmp_path, is_empty
):
    unchanged_rows = [fact_row("hot", "u", "like", "c", None)] * 20 + [
        fact_row(None, "u", "like", "c", at(days=1))
    ]
    outdated_rows = [("", "u", "like", "c", None, "")] * 20
    upserted_rows = [
        fact_row("", None, None, None, None),
        fact_row(None, "v", "like", "c", at(days=1)),
    ]
    staged_rows = [] if is_empty else [(*row[:5], None) for row in upserted_rows * 2]
    expected_actions = (
        dict.fromkeys(outdated_rows, "kept")
        if is_empty
        else dict(zip(upserted_rows, ["replaced", "kept"]))
    )
    dataset = write_dataset(
        tmp_path,
        {"fact_events": unchanged_rows + outdated_rows, "staged_events": staged_rows},
    )
    with settings(spark, {ROWS_PER_SLICE_SETTING: 5}):
        merged_rows = collect_multiset(queries.upsert_fact_events(spark, dataset))
    assert merged_rows == Counter(
        (*row, expected_actions.get(row, "kept"))
        for row in unchanged_rows + (outdated_rows if is_empty else upserted_rows)
    )


@pytest.mark.parametrize("tasks", [None, 16], ids=["filtered", "scattered"])
def test_rewrite_produces_one_file_per_small_partition(spark, tmp_path, tasks):
    rows = [fact_row(str(i), "u", "like", "c", at(days=i % 10)) for i in range(1000)]
    table = StoredTable(spark, f"{tmp_path}/fact", schemas.FACT_EVENTS, by_day=True)
    table.overwrite(create_df(spark, rows, schemas.FACT_EVENTS))
    with changing(table) as txn:
        txn.rewrite(
            lambda df: df.repartition(tasks) if tasks else df, touching=table.read()
        )
    assert len(get_parquet_mtimes(table.path)) == 10 and collect_multiset(
        table.read()
    ) == dict.fromkeys(rows, 1)


def test_upsert_isolates_empty_date_key_partition_and_preserves_other_partitions(
    spark, fact, old, new
):
    edge_case_rows = [
        (event_id, "u", "like", "c", None, date_key)
        for event_id in ("moved", "stays")
        for date_key in ("", "~")
    ]
    append_idempotent(
        fact,
        create_df(
            spark,
            [*edge_case_rows, ("fresh", "u", "like", "c", None, "~~")],
            schemas.FACT_EVENTS,
        ),
        "keyless",
    )
    merging.upsert_fact_events(fact, new)
    merged_df = fact_events(old.join(new, "event_id", "left_anti").union(new))
    assert collect_multiset(fact.read()) == collect_multiset(merged_df) + Counter(
        edge_case_rows[2:]
    )


def test_upsert_into_unpartitioned_table_preserves_empty_date_key(
    spark, old, new, tmp_path
):
    empty_key_df = fact_events(old).withColumn("date_key", F.lit(""))
    StoredTable(spark, f"{tmp_path}/flat", schemas.FACT_EVENTS).overwrite(empty_key_df)
    table = StoredTable.open(spark, f"{tmp_path}/flat", schemas.FACT_EVENTS)
    actions_df = merging.upsert_fact_events(table, new)
    assert dict(collect_rows(actions_df)) == {
        "moved": "replaced",
        "untimed": "replaced",
        "fresh": "inserted",
    }
    assert collect_multiset(table.read().select("date_key")) == {
        ("",): 4,
        ("20260106",): 1,
        ("20260108",): 2,
    }


def test_unpartitioned_table_emptied_by_crash_stays_unpartitioned(
    spark, old, new, tmp_path, crashing
):
    path = f"{tmp_path}/flat"
    unpartitioned_table = StoredTable(spark, path, schemas.FACT_EVENTS).overwrite(
        fact_events(old)
    )
    with crashing(StoredTable, "overwrite"):
        merging.upsert_fact_events(unpartitioned_table, new)
    failing_df = (
        fact_events(old)
        .repartition(1)
        .withColumn("user_id", F.raise_error("made-up failure").cast("string"))
    )
    with pytest.raises(Exception, match="made-up failure"):
        unpartitioned_table.overwrite(failing_df)
    with pytest.raises(ValueError, match="open it again"):
        merging.append_fact_days(
            StoredTable.open(spark, path, schemas.FACT_EVENTS), new, "load"
        )
    merging.append_fact_days(
        StoredTable.open(spark, path, schemas.FACT_EVENTS), new, "load"
    )
    assert collect_multiset(unpartitioned_table.read()) == collect_multiset(
        fact_events(old.join(new, "event_id", "left_anti").union(new).union(new))
    )


def test_dimension_merge_is_idempotent_after_crash(tables, old, new, crashing):
    _, *dimensions = tables.values()
    with crashing(Location, "write_json", call=2):
        merging.merge_user_dimensions(*dimensions, new)
    expected_star = build_star(old.union(new))
    for _ in range(2):
        merging.merge_user_dimensions(*dimensions, new)
        assert all(
            collect_multiset(tables[name].read())
            == collect_multiset(expected_star[name])
            for name in schemas.DIMENSIONS
        )


def test_dimension_compaction_is_idempotent_after_crash(tables, old, new, crashing):
    _, users_table, platforms_table = tables.values()
    merging.merge_user_dimensions(users_table, platforms_table, new)
    with crashing(StoredTable, "overwrite"):
        compaction.compact_dimension(users_table)
    assert not compaction.compact_dimension(users_table)
    assert len(get_parquet_mtimes(users_table.path)) == 1 and collect_multiset(
        users_table.read()
    ) == collect_multiset(dim_users(old.union(new)))


@parametrize_crash_points([(StoredTable, "overwrite"), *APPEND_CRASH_POINTS])
def test_region_report_update_is_idempotent_and_matches_full_rebuild(
    spark, old, new, tmp_path, crashing, point
):
    report = RegionReport(spark, str(tmp_path))
    report.rebuild(fact_events(old), dim_users(old))
    with crashing(*point):
        report.update(new, "first")
    report.update(new, "first")
    second_load_df = new.withColumn(
        "metadata", F.col("metadata").withField("region", F.lit("JP"))
    )
    assert [report.update(second_load_df, "second"), report.update(new, "first")] == [
        True,
        False,
    ]
    all_events_df = old.union(new).union(second_load_df)
    expected_df = activity_by_region(
        fact_events(all_events_df), dim_users(all_events_df)
    )
    assert collect_multiset(report.read()) == collect_multiset(
        expected_df.drop("position")
    )


@parametrize_crash_points(
    [(Location, "write_json", 4), (Location, "move_to", 8), (CommitLog, "commit")]
)
def test_purge_retry_after_late_crash_returns_full_report_and_is_idempotent(
    tables, labels, crashing, point
):
    with crashing(*point):
        purge.purge_automated_accounts(tables, labels)
    assert (
        collect_rows(purge.purge_automated_accounts(tables, labels))
        == EXPECTED_PURGE_REPORT
    )
    assert collect_rows(purge.purge_automated_accounts(tables, labels)) == [
        (row[0], row[4], 0, 0, row[4]) for row in EXPECTED_PURGE_REPORT
    ]


@parametrize_crash_points([*OVERWRITE_CRASH_POINTS[:3], (StoredTable, "overwrite")])
def test_purge_retry_reports_all_deleted_rows_and_leaves_none_on_disk(
    spark, tables, fact, old, labels, tmp_path, crashing, point
):
    with crashing(*point):
        purge.purge_automated_accounts(tables, labels)
    assert (
        collect_rows(purge.purge_automated_accounts(tables, labels))
        == EXPECTED_PURGE_REPORT
    )
    expected_star = build_star(old.filter("user_id IS DISTINCT FROM 'bot'"))
    assert all(
        collect_multiset(table.read()) == collect_multiset(expected_star[name])
        for name, table in tables.items()
    )
    parquet_paths = [f"{tmp_path}/{name}" for name in get_parquet_mtimes(tmp_path)]
    assert (
        spark.read.schema("user_id string")
        .parquet(*parquet_paths)
        .filter("user_id = 'bot'")
        .isEmpty()
    )


@parametrize_crash_points(
    [(Location, "write_json"), (Location, "move_to", 3), (StoredTable, "empty_days")]
)
def test_archiving_recovers_from_crash_and_includes_late_arriving_rows(
    fact, old, new, tmp_path, crashing, point
):
    archive_dir = f"{tmp_path}/archive"
    cutoff = date(2026, 1, 7)
    with crashing(*point):
        archive.archive_old_events(fact, archive_dir, cutoff)
    merging.append_fact_days(fact, new, "late")
    for _ in range(2):
        archive.archive_old_events(fact, archive_dir, cutoff)
    archived_df = archive.get_archive_table(fact, archive_dir).read()
    assert collect_multiset(archived_df) + collect_multiset(
        fact.read()
    ) == collect_multiset(fact_events(old.union(new)))
    tier_counts_df = (
        archive.count_events_by_tier(fact, archive_dir).groupBy("tier").sum("events")
    )
    assert (
        dict(collect_rows(tier_counts_df)) == {"archive": 5, "live": 4}
        and archived_df.count() == 5
    )


@parametrize_crash_points(OVERWRITE_CRASH_POINTS)
def test_date_key_repair_recovers_from_crash(fact, old, new, crashing, point):
    append_idempotent(
        fact, fact_events(new).withColumn("date_key", F.lit("a/b=c d%")), "misplaced"
    )
    with crashing(*point):
        repairs.repair_date_keys(fact)
    repairs.repair_date_keys(fact)
    assert collect_multiset(fact.read()) == collect_multiset(
        fact_events(old.union(new))
    )
    assert repairs.repair_date_keys(fact).isEmpty()


@parametrize_crash_points(OVERWRITE_CRASH_POINTS)
def test_deduplication_recovers_from_crash(fact, old, new, crashing, point):
    merging.append_fact_days(fact, new, "load")
    with crashing(*point):
        repairs.remove_repeated_events(fact)
    repairs.remove_repeated_events(fact)
    assert collect_multiset(fact.read()) == collect_multiset(
        fact_events(old.join(new, "event_id", "left_anti").distinct().union(new))
    )


@parametrize_crash_points(
    [
        (Location, "write_json"),
        (StoredTable, "overwrite_days"),
        (Location, "move_to", 2),
    ]
)
def test_compaction_recovers_from_crash(fact, old, new, crashing, point):
    merging.append_fact_days(fact, new, "load")
    with crashing(*point):
        compaction.compact_fact_files(fact)
    compaction.compact_fact_files(fact)
    assert collect_multiset(fact.read()) == collect_multiset(
        fact_events(old.union(new))
    )
    assert len(get_parquet_mtimes(fact.path)) == 5


def test_compaction_preserves_original_files_on_row_count_mismatch(
    fact, new, monkeypatch
):
    merging.append_fact_days(fact, new, "load")
    mtimes_before = get_parquet_mtimes(fact.path)
    original_replace = Transaction.replace
    monkeypatch.setattr(
        Transaction,
        "replace",
        lambda txn, df, *args: original_replace(txn, df.distinct(), *args),
    )
    with pytest.raises(compaction.RowCountMismatchError):
        compaction.compact_fact_files(fact)
    assert get_parquet_mtimes(fact.path) == mtimes_before


def test_compaction_splits_large_partition_of_identical_rows_into_multiple_files(
    spark, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/fact", schemas.FACT_EVENTS, by_day=True)
    duplicates_df = spark.range(0, 4000, numPartitions=40).select(
        F.lit("e").alias("event_id"), F.lit("1").alias("date_key")
    )
    duplicates_df.write.partitionBy("date_key").parquet(table.path)
    compaction.compact_fact_files(
        table, target_bytes=compaction.get_file_stats_by_day(table).first().bytes // 8
    )
    partition_stats = compaction.get_file_stats_by_day(table).first()
    assert partition_stats.rows == 4000 and 1 < partition_stats.files <= 8
