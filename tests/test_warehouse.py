"""Test star schema modelling, warehouse loading, publishing and the end-to-end pipeline."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.operators.staging import stage_events
from eventmart.operators.star import build_star, reconcile_dimensions
from eventmart.plans import end_to_end, updates
from eventmart.plans.load import (
    build_star_schema,
    load_warehouse,
    rebuild_warehouse,
    generate_scratch_database_name,
)
from eventmart.plans.publish import QualityCheckError, VersionedWarehouse
from eventmart.quality.warehouse import tables_in_step
from eventmart.reports.dashboard import refresh_reports
from eventmart.sources.catalog import ensure_database, replace_table, scan_table
from eventmart.sources.changes import (
    PendingTransactionError,
    recover_transactions,
    list_replaced_versions,
)
from eventmart.sources.datasets import read_star, table_path
from eventmart.sources.locations import CommitLog, Location
from eventmart.sources.parquet import (
    read_staging,
    scan_star,
    star_table,
    write_staging,
    write_star,
)
from tests.support import (
    START,
    collect_multiset,
    batch_body,
    get_parquet_mtimes,
    create_df,
    collect_rows,
    settings,
    write_files,
)


@pytest.fixture
def db():
    return generate_scratch_database_name()


def build_single_user_star(spark, user):
    return build_star(
        create_df(
            spark, [("e", user, "like", "c", START, ("Web", "US"))], schemas.STAGED
        )
    )


def collect_user_ids(star):
    return {row.user_id for table in star.values() for row in table.collect()}


def test_empty_staging_overwrites_star_with_loadable_empty_tables(
    spark, awkward, empty, tmp_path, db
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for dataset in (awkward, empty):
            build_star_schema(
                spark, table_path(dataset, "staged_events"), f"{tmp_path}/star"
            )
            load_warehouse(spark, f"{tmp_path}/star", db, f"{tmp_path}/db")
    for name, schema in schemas.STAR.items():
        assert spark.read.parquet(f"{tmp_path}/star/{name}").columns == schema.names
        assert (
            scan_table(spark, db, name).schema,
            scan_table(spark, db, name).count(),
        ) == (schema, 0)


def test_load_overwrites_data_and_schema_without_modifying_source(
    spark, awkward, tmp_path, db
):
    write_star(read_star(spark, awkward), f"{tmp_path}/star")
    source_mtimes = get_parquet_mtimes(tmp_path / "star")
    database_dir = ensure_database(spark, db, f"{tmp_path}/a database")
    replace_table(spark.range(3), f"{db}.fact_events", f"{database_dir}/fact_events")
    spark.range(1).createOrReplaceTempView("a_view")
    for _ in range(2):
        table_names_df = load_warehouse(spark, f"{tmp_path}/star", db)
        assert sorted(collect_rows(table_names_df)) == [
            (name,) for name in sorted(schemas.STAR)
        ]
    for name, table in read_star(spark, awkward).items():
        assert scan_table(spark, db, name).schema == table.schema
        assert collect_multiset(scan_table(spark, db, name)) == collect_multiset(table)
    assert get_parquet_mtimes(tmp_path / "star") == source_mtimes
    assert get_parquet_mtimes(tmp_path / "a database" / "fact_events")


def test_failed_write_leaves_staging_and_star_tables_unchanged(spark, tmp_path):
    def create_raw_df(user, timestamp):
        return create_df(
            spark, [("e", user, "like", "c", timestamp, None)], schemas.RAW
        )

    staging_dir = f"{tmp_path}/staging"
    star_dir = f"{tmp_path}/star"
    rebuild_warehouse(create_raw_df("old", None), staging_dir, star_dir)
    original_mtimes = get_parquet_mtimes(tmp_path)
    failing_df = stage_events(create_raw_df("new", "a made-up bad time"))
    with pytest.raises(Exception, match="a made-up bad time"):
        write_staging(failing_df, staging_dir)
    with pytest.raises(Exception, match="a made-up bad time"):
        write_star(build_star(failing_df), star_dir)
    assert get_parquet_mtimes(tmp_path) == original_mtimes
    rebuild_warehouse(create_raw_df("new", None), staging_dir, star_dir)
    assert collect_user_ids(
        {"staging": read_staging(spark, staging_dir), **scan_star(spark, star_dir)}
    ) == {"new"}


@pytest.mark.parametrize("rename", [2, 3, 4])
def test_pending_transaction_fails_reads_until_recovered(
    spark, tmp_path, db, crashing, rename
):
    star_dir = f"{tmp_path}/star"
    write_star(build_single_user_star(spark, "old"), star_dir)
    with crashing(Location, "move_to", call=rename):
        write_star(
            {"dim_users": build_single_user_star(spark, "new")["dim_users"]}, star_dir
        )
    with pytest.raises(PendingTransactionError):
        load_warehouse(spark, star_dir, db, f"{tmp_path}/db")
    table = star_table(spark, star_dir, "dim_users")
    recover_transactions(table)
    (previous_version,) = list_replaced_versions(table)
    assert (
        table.read().first().user_id,
        spark.read.parquet(str(previous_version)).first().user_id,
    ) == ("new", "old")


@pytest.mark.parametrize("point", ["merge_user_dimensions", "write_and_read"])
def test_interrupted_update_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, db, crashing, point
):
    warehouse = updates.IncrementalWarehouse(spark, str(tmp_path), db)
    warehouse.start_from(build_single_user_star(spark, "u"))
    original_mtimes = get_parquet_mtimes(tmp_path / "star")
    timestamps = ["2026-01-06T10:00:00", "soon"]
    deliveries_df = create_df(
        spark,
        [("n", "u", "post", "c", ts, ("Web", "DE"), START) for ts in timestamps],
        schemas.DELIVERED,
    )
    with crashing(updates, point):
        warehouse.load_new_deliveries(deliveries_df)
    event_counts = dict(
        collect_rows(
            warehouse.load_new_deliveries(deliveries_df)
            .filter("run = 1")
            .select("label", "events")
        )
    )
    assert event_counts == {
        "like": 1,
        "post": 1,
        "2026-01-05": 1,
        "2026-01-06": 1,
        "US": 2,
        "DE": 2,
        "Web": 2,
    }
    assert (
        scan_table(spark, db, "fact_events").count()
        == scan_table(spark, db, "dim_users").count()
        == 2
    )
    assert original_mtimes.items() <= get_parquet_mtimes(tmp_path / "star").items()
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("timestamp")
    ) == [("soon",)]


def test_missing_source_table_leaves_warehouse_unchanged(spark, tmp_path, db):
    write_star(build_single_user_star(spark, "old"), f"{tmp_path}/old")
    load_warehouse(spark, f"{tmp_path}/old", db, f"{tmp_path}/db")
    write_star(
        {"fact_events": build_single_user_star(spark, "new")["fact_events"]},
        f"{tmp_path}/new",
    )
    with pytest.raises(AnalysisException):
        load_warehouse(spark, f"{tmp_path}/new", db)
    assert scan_table(spark, db, "fact_events").first().user_id == "old"


def test_load_rejects_database_location_overlapping_source(spark, tmp_path, db):
    write_star(build_single_user_star(spark, "u"), str(tmp_path))
    with pytest.raises(ValueError, match="must not overlap"):
        load_warehouse(spark, str(tmp_path), db, str(tmp_path))
    assert collect_user_ids(scan_star(spark, str(tmp_path))) == {"u"}


def test_report_refresh_reads_tables_reloaded_by_another_session(spark, tmp_path, db):
    for user, session in [("old", spark), ("new", spark.newSession())]:
        write_star(build_single_user_star(spark, user), f"{tmp_path}/star")
        load_warehouse(session, f"{tmp_path}/star", db, f"{tmp_path}/db")
        assert collect_rows(refresh_reports(spark, db)["top_users"]) == [
            (user, "US", "Web", 1, 1)
        ]


def test_pipeline_stops_on_failure_and_resumes_from_failed_stage(
    spark, tmp_path, db, crashing
):
    landing_dir = write_files(tmp_path / "landing", {"a.json": batch_body("a")})
    root = tmp_path / "warehouse"
    with crashing(end_to_end, "load_warehouse"):
        end_to_end.run_warehouse_pipeline(spark, landing_dir, str(root), db)
    assert not (root / "reports").exists()
    completed_stage_mtimes = get_parquet_mtimes(root)
    write_files(tmp_path / "landing", {"b.json": batch_body("b")})
    assert (
        end_to_end.run_warehouse_pipeline(spark, landing_dir, str(root), db)["kpis"]
        .first()
        .total_events
        == 1
    )
    assert completed_stage_mtimes.items() <= get_parquet_mtimes(root).items()
    assert (
        end_to_end.run_warehouse_pipeline(spark, landing_dir, str(root), db)["kpis"]
        .first()
        .total_events
        == 2
    )


def test_restart_recovers_loaded_tables_missing_from_catalog(spark, tmp_path, crashing):
    landing_dir = write_files(tmp_path / "landing", {"a.json": batch_body("a")})
    root = f"{tmp_path}/warehouse"
    with crashing(end_to_end, "write_reports"):
        end_to_end.run_warehouse_pipeline(
            spark, landing_dir, root, generate_scratch_database_name()
        )
    assert (
        end_to_end.run_warehouse_pipeline(
            spark, landing_dir, root, generate_scratch_database_name()
        )["kpis"]
        .first()
        .total_events
        == 1
    )


def test_versioned_warehouse_supports_snapshot_reads_and_rollback(spark, tmp_path):
    warehouse = VersionedWarehouse(spark, str(tmp_path))
    warehouse.publish(build_single_user_star(spark, "first"))
    first_snapshot = warehouse.read()
    assert [
        warehouse.publish(build_single_user_star(spark, user))
        for user in ("second", "third")
    ] == [2, 3]
    assert (collect_user_ids(first_snapshot), collect_user_ids(warehouse.read())) == (
        {"first"},
        {"third"},
    )
    for user in ("second", "first"):
        warehouse.roll_back()
        assert collect_user_ids(warehouse.read()) == {user}
    with pytest.raises(LookupError):
        warehouse.roll_back()


def test_failed_publish_leaves_current_release_unchanged(spark, tmp_path, crashing):
    warehouse = VersionedWarehouse(spark, str(tmp_path))
    new_star = build_single_user_star(spark, "new")
    warehouse.publish(build_single_user_star(spark, "old"))
    failing_df = new_star["dim_users"].withColumn(
        "region", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.publish(new_star | {"dim_users": failing_df})
    with pytest.raises(QualityCheckError, match="orphan_event"):
        warehouse.publish(
            {"fact_events": new_star["fact_events"]}, checks=tables_in_step
        )
    assert len(list((tmp_path / "versions").iterdir())) == 1
    with crashing(CommitLog, "commit"):
        warehouse.publish(new_star)
    assert (warehouse.current_release(), collect_user_ids(warehouse.read())) == (
        1,
        {"old"},
    )


def test_partial_release_reuses_files_of_unchanged_tables(spark, awkward, tmp_path):
    warehouse = VersionedWarehouse(spark, str(tmp_path))
    star = read_star(spark, awkward)
    with pytest.raises(ValueError, match="needs all tables"):
        warehouse.publish(reconcile_dimensions(star))
    warehouse.publish(star)
    warehouse.publish(reconcile_dimensions(star), checks=tables_in_step)
    first_release = warehouse.read(1)
    second_release = warehouse.read()
    assert sorted(first_release["fact_events"].inputFiles()) == sorted(
        second_release["fact_events"].inputFiles()
    )
    assert collect_multiset(first_release["dim_users"]) < collect_multiset(
        second_release["dim_users"]
    )
