"""Named tables stored as ``<root>/<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))
