"""Test that jobs write scratch tables to the shared directory and restore the session config."""

from types import SimpleNamespace

import pytest

from eventmart.plans.queries import ingest_and_stage
from eventmart.session import using_defaults
from eventmart.sources.locations import Location
from eventmart.sources.scratch import intermediate_tables, materialize, shared_folder
from tests.support import settings


def test_scratch_tables_use_checkpoint_dir_and_intermediate_tables_are_deleted(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with intermediate_tables(spark) as store:
        intermediate_df = store(spark.range(3))
        materialized_df = materialize(intermediate_df)
    assert all(
        checkpoint_dir in file
        for file in intermediate_df.inputFiles() + materialized_df.inputFiles()
    )
    assert (
        not Location(spark, intermediate_df.inputFiles()[0]).exists()
        and materialized_df.count() == 3
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    """Use a stub in place of a real cluster session."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_session_config_and_are_unset_on_exit(spark):
    keys = ["spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes"]
    with settings(spark, {keys[0]: "1m"}):
        with using_defaults(spark, dict.fromkeys(keys, "2m")):
            assert [spark.conf.get(key) for key in keys] == ["1m", "2m"]
        assert [spark.conf.get(key, None) for key in keys] == ["1m", None]


def test_job_restores_session_config(spark, awkward):
    original_config = spark.conf.getAll
    ingest_and_stage(spark, awkward)
    assert spark.conf.getAll == original_config
