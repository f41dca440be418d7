"""Jobs over the benchmark measurement tables ``write_runs`` and ``read_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import runs
from quarry.sources.catalog import read_named


def summarize_write_runs(spark: SparkSession, root: str) -> DataFrame:
    """Median write time and last-run output per session and format."""
    return runs.summarize_write_runs(read_named(spark, root, "write_runs"))


def summarize_read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Median read time per session and format."""
    return runs.summarize_read_runs(read_named(spark, root, "read_runs"))


def check_write_runs(spark: SparkSession, root: str) -> DataFrame:
    """Validation of write measurements per session and format."""
    return runs.check_write_runs(read_named(spark, root, "write_runs"))


def check_read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Validation of read measurements per session."""
    return runs.check_read_runs(read_named(spark, root, "read_runs"))


def output_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored copy from the write measurements."""
    return runs.output_manifest(read_named(spark, root, "write_runs"))


def format_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per-session speed-ups and size ratios of the formats."""
    return runs.format_ratios(read_named(spark, root, "write_runs"), read_named(spark, root, "read_runs"))


def format_findings(spark: SparkSession, root: str) -> DataFrame:
    """Which format is smallest and fastest at each table size, over all sound sessions."""
    return runs.format_findings(read_named(spark, root, "write_runs"), read_named(spark, root, "read_runs"))
