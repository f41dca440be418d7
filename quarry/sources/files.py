"""Readers for the file formats the library compares: text, CSV, JSON,
Parquet and ORC, plus multi-file and directory-partitioned tables.

Text formats take a pinned schema so that no inference scan runs and every
copy of a table reads back with the same columns and types. The CSV options
below round-trip values exactly: empty strings stay distinct from nulls,
padding is kept, embedded newlines are allowed and timestamps keep their
microseconds.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("csv", "json", "parquet", "orc")

# CSV and JSON options shared by writers and readers, so that a table written
# by this library reads back unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}
# On read, an unquoted empty field is null and a quoted one the empty string.
# Spark compares every unquoted field text with nullValue, so nullValue must
# be text no real value has: a single private-use code point. The parser
# substitutes it for unquoted empty fields only.
NULL_MARKER = "\ue000"
CSV_READ_OPTIONS = {
    **{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"},
    "nullValue": NULL_MARKER,
    "multiLine": "true",
    "mode": "FAILFAST",
}
JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreNullFields": "true",
}


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line of a text file or folder: ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred column types (one extra scan)."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """CSV with a header and a pinned schema bound by position.

    ``multiline`` allows line breaks inside quoted values, at the price of
    reading each file in one task; turn it off for splittable reads of data
    known to hold no such values.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("multiLine", multiline).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON Lines with a pinned schema; absent keys read as null."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its stored schema."""
    return spark.read.parquet(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """ORC with its stored schema."""
    return spark.read.orc(path)


def read_table(
    spark: SparkSession, fmt: str, path: str, schema: StructType | None = None, multiline: bool = True
) -> DataFrame:
    """Reads one stored copy. Text formats need ``schema``; columnar formats
    use the stored one (``multiline`` as in ``read_csv``). An unknown format
    raises ``ValueError``."""
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
    if fmt in ("csv", "json") and schema is None:
        raise ValueError(f"{fmt} copies need a schema")
    if fmt == "csv":
        return read_csv(spark, path, schema, multiline)
    if fmt == "json":
        return read_json(spark, path, schema)
    if fmt == "parquet":
        return read_parquet(spark, path)
    return read_orc(spark, path)


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def bare_path(col: Column) -> Column:
    """A path without its scheme and authority, for comparing listings."""
    return F.regexp_replace(col, _SCHEME, "")


def bare_path_text(path: str) -> str:
    """``bare_path`` of a path given as text, without a trailing slash."""
    return re.sub(_SCHEME, "", path).rstrip("/")


def missing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """The listed paths (files or folders) that do not exist.

    Each path is looked up on its own; neither its neighbours nor any file's
    content are read.
    """
    def exists(path: str) -> bool:
        try:
            spark.read.format("binaryFile").load(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return False
        return True

    return [p for p in paths if not exists(p)]


def read_file_set(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Reads a list of Parquet files as one table.

    Every path is checked first; when any is missing the call fails before
    reading anything and names all of them.
    """
    absent = missing_paths(spark, paths)
    if absent:
        raise FileNotFoundError("missing input files: " + ", ".join(absent))
    return spark.read.parquet(*paths)


def read_partitioned(
    spark: SparkSession,
    root: str,
    where: Column | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Reads a directory-partitioned Parquet table from its root.

    ``where`` on partition columns prunes folders before any file is opened
    (``PartitionFilters`` in the plan). With ``schema`` the partition columns
    get their declared types instead of inferred ones, and the columns come
    back in the schema's order rather than with partition columns last.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    if where is not None:
        df = df.where(where)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
