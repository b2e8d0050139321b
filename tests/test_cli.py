"""End-to-end tests for the command-line interface."""

import pytest

from eventmart.cli import main
from eventmart.plans.publish import QualityCheckError
from eventmart.sources.datasets import read_star, table_path
from eventmart.sources.parquet import scan_star, write_star
from tests.support import batch_body, collect_rows, get_dataset_path, write_files


@pytest.fixture
def cli(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``~`` to the test's temp directory and returns captured stdout."""

    def run(command):
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run


def test_pipeline_from_generated_events_to_reports(cli):
    assert "landed events_" in cli("generate ~/landing --events 1200 --seed 3")
    assert cli("ingest ~/landing ~/staging --strict") == "staged: 1200\n"
    cli("model ~/staging ~/star")
    assert "dim_user_platforms" in cli("load ~/star step_by_step --location ~/database")
    assert "1,200" in cli("report step_by_step ~/reports")
    assert "1,200" in cli(
        "report unknown_to_the_catalog ~/reports --location ~/database"
    )
    assert "1,200" in cli("run ~/landing ~/all --database all_at_once")
    assert "1,200" in cli("query kpi_summary ~/all")
    assert "1200" in cli("query build_star ~/all")


def test_update_extends_warehouse_built_from_salvaged_events(cli, spark, tmp_path):
    """The corrupted file is synthetic."""
    write_files(
        tmp_path / "landing",
        {"cut.json": batch_body("a", "b", event_type="saved")[:-9]},
    )
    assert cli("salvage ~/landing ~/recovered") == "recovered 1 events\n"
    cli("rebuild ~/recovered ~/staging ~/star")
    cli(
        f"update {table_path(get_dataset_path('sf0.001'), 'raw_events')} ~/growing --database growing --star ~/star"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/growing/reports").filter("label = 'saved'")
    ) == [("by_type", "saved", 1, 1)]


def test_audit_landing_reports_file_status_and_undeclared_keys(cli, spark, tmp_path):
    """The corrupted files are synthetic."""
    files = {
        "a.json": batch_body("a", retry=1),
        "b.json": batch_body("a", retry=1),
        "c.json": "",
        "d.json.tmp": "[",
    }
    cli(f"audit-landing {write_files(tmp_path / 'landing', files)} --output ~/audit")
    assert sorted(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/audit/files").select(
                "file_name", "status", "copy_of"
            )
        )
    ) == [
        ("a.json", "ok", None),
        ("b.json", "ok", "a.json"),
        ("c.json", "malformed", None),
        ("d.json.tmp", "ignored", None),
    ]
    undeclared_df = spark.read.parquet(f"{tmp_path}/audit/keys").filter("NOT declared")
    assert collect_rows(undeclared_df) == [("retry", "number", 2, 2, "a.json", False)]


def test_star_schema_maintenance_commands(cli, spark, tmp_path):
    dataset = get_dataset_path("sf0.001")
    assert "86 new batches" in cli(
        f"land {table_path(dataset, 'raw_events')} ~/landing"
    )
    assert "other_keys" in cli("combine ~/landing ~/combined")
    assert cli("ingest-new ~/landing ~/staging ~/state") == "finished run 1\n"
    cli("watch-landing ~/landing ~/star")
    cli("build-region-report ~/star ~/regions")
    assert [cli("append ~/staging ~/star again") for _ in range(2)] == [
        "added\n",
        "already loaded\n",
    ]
    assert "US" in cli("update-region-report ~/staging ~/regions again")
    assert cli("compact ~/star") != cli("compact ~/star") == "compacted 0 days\n"
    assert "unchanged" in cli("upsert ~/staging ~/star --dry-run")
    assert (
        cli("remove-repeats ~/star")
        != cli("remove-repeats ~/star")
        == "0 events were repeated\n"
    )
    assert "2026" not in cli("repair-days ~/star")
    assert "replaced" in cli("upsert ~/staging ~/star")
    assert "rows_deleted" in cli(
        f"purge ~/star {table_path(dataset, 'account_labels')}"
    )
    assert cli("publish ~/star ~/published") == "release 1 is current\n"
    cli("archive ~/star ~/archive 2030-01-01")
    assert (
        scan_star(spark, f"{tmp_path}/star")["fact_events"]
        .dropna(subset="event_time")
        .isEmpty()
    )
    cli("publish ~/star ~/published")
    assert cli("roll-back ~/published") == "release 3 is current\n"


def test_publishing_inconsistent_tables_requires_complete_flag(cli, awkward):
    with pytest.raises(QualityCheckError):
        cli(f"publish {awkward} ~/published")
    assert cli(f"publish {awkward} ~/published --complete") == "release 1 is current\n"


def test_domain_audit_has_no_suggestions_after_standardizing(
    cli, spark, awkward, tmp_path
):
    cli(f"standardize {table_path(awkward, 'staged_events')} ~/staging")
    cli("query value_domain_audit ~ --output ~/audit")
    assert set(
        collect_rows(spark.read.parquet(f"{tmp_path}/audit").select("suggestion"))
    ) == {(None,)}


def test_streaming_commands_process_validated_events(cli, tmp_path):
    cli(
        f"validate {table_path(get_dataset_path('sf0.001'), 'raw_events')} ~/staging ~/quarantine"
    )
    cli("model ~/staging ~/star")
    assert "iOS" in cli("stream user-state ~/staging ~/users")
    assert "true" in cli("watch-regions ~/staging ~/star ~/regions")
    assert (tmp_path / "users/table/commits/1").exists() and (
        tmp_path / "regions/table/commits/1"
    ).exists()


@pytest.mark.parametrize(
    ("line", "training"),
    [
        ("score-accounts ~/star ~/model {}", "--labels {}"),
        ("score-churn ~/star ~/model {} 2026-01-26", "--train"),
        ("score-posts ~/star ~/model {} 2026-01-26 2026-02-16", "--train"),
    ],
)
def test_saved_model_reproduces_scores_without_retraining(
    cli, spark, tmp_path, line, training
):
    dataset = get_dataset_path("sf0.001")
    write_star(read_star(spark, dataset), f"{tmp_path}/star")
    cli(
        f"{line.format('~/trained')} {training.format(table_path(dataset, 'account_labels'))}"
    )
    cli(line.format("~/reused"))
    trained_scores, reused_scores = (
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name in ("trained", "reused")
    )
    assert trained_scores and sorted(trained_scores) == sorted(reused_scores)


def test_named_queries(cli, spark, awkward, tmp_path):
    assert "activity_by_region" in cli("queries")
    assert "like" in cli(f"query events_by_type {awkward}")
    cli(f"query kpi_summary {awkward} --output ~/kpis")
    assert spark.read.parquet(f"{tmp_path}/kpis").first().top_event == "LIKE"
    with pytest.raises(SystemExit, match="unknown name"):
        cli(f"query nonsense {awkward}")
