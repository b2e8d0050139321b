"""Queries that exercise the streaming jobs: each replays a dataset in scratch space and returns the output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventmart.session import optimize_small_file_reads
from eventmart.sources.datasets import read_table, restore_landing
from eventmart.sources.parquet import star_table
from eventmart.sources.scratch import scratch_path
from eventmart.streaming import counts, ingest, kpis, users
