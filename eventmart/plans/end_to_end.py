"""Restartable end-to-end warehouse pipeline: ingest, model, load, report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.star import count_events_per_user
from eventmart.plans.ingest import ingest_and_stage
from eventmart.plans.load import attach_warehouse, build_star_schema, load_warehouse
from eventmart.reports.dashboard import build_dashboard_reports
from eventmart.reports.kpis import kpi_summary
from eventmart.session import run_concurrently
from eventmart.sources.catalog import scan_warehouse
from eventmart.sources.locations import CommitLog, Location
from eventmart.sources.scratch import cached, write_and_read

logger = logging.getLogger(__name__)


def run_warehouse_pipeline(
    spark: SparkSession, landing: str, root: str, db: str
) -> dict[str, DataFrame]:
    """Rebuild everything under ``root`` from the landing files, and return the written reports keyed by name.

    Each completed stage writes a success marker, and a failure stops downstream stages. The next call resumes
    at the first stage without a marker. Once a run is complete, the next call starts a new one.
    """
    staging_path = f"{root}/staging"
    star_path = f"{root}/star"
    database_path = f"{root}/database"
    stages = {
        "ingest": lambda: ingest_and_stage(
            spark, landing, staging_path, f"{root}/quarantine"
        ),
        "model": lambda: build_star_schema(spark, staging_path, star_path),
        "load": lambda: load_warehouse(spark, star_path, db, database_path),
    }
    commit_log = CommitLog(Location(spark, f"{root}/runs"))
    run_id = commit_log.latest() + 1
    for name, run_stage in stages.items():
        success_marker = commit_log.folder / f"stages-{run_id}" / name
        if not success_marker.exists():
            logger.info("run %d: %s", run_id, name)
            run_stage()
            success_marker.write_json({"stage": name})
    attach_warehouse(spark, db, database_path)
    reports = write_reports(spark, db, f"{root}/reports")
    commit_log.commit(run_id, database=db)
    return reports


def write_reports(spark: SparkSession, db: str, folder: str) -> dict[str, DataFrame]:
    """Write the five dashboard reports for a database, plus a ``kpis`` summary derived from the written reports."""
    tables = scan_warehouse(spark, db)
    # Cache the per-user event counts, which three of the reports share.
    with cached(count_events_per_user(tables["fact_events"])):
        reports = build_dashboard_reports(tables)
        written_dfs = run_concurrently(
            lambda name: write_and_read(reports[name], f"{folder}/{name}"), reports
        )
    written_reports = dict(zip(reports, written_dfs))
    return written_reports | {
        "kpis": write_and_read(kpi_summary(written_reports), f"{folder}/kpis")
    }
