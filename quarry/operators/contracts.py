"""Data contracts: every check is a row ``check, expected, actual, passed``.

Checks report all their findings; ``require_passed`` then fails the job when
any row failed, so one broken rule never hides the others. Measured values
come from one aggregate per table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.text import trim_whitespace
from quarry.operators.profile import column_stats


class ContractViolation(AssertionError):
    """Raised after reporting when a contract check failed."""


def checks_frame(measured: DataFrame, checks: Sequence[tuple[str, int | Column, Column]]) -> DataFrame:
    """Reshapes one aggregate row into check rows.

    ``checks`` holds ``(name, expected, actual)``; expected is a number or an
    expression over ``measured``, actual an expression over ``measured``.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                (expected if isinstance(expected, Column) else F.lit(expected)).cast("long").alias("expected"),
                actual.cast("long").alias("actual"),
            )
            for name, expected, actual in checks
        ]
    )
    return measured.select(F.inline(rows)).withColumn(
        "passed", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False))
    )


def require_passed(report: DataFrame, name: str = "check") -> list:
    """Returns the (small) report rows, raising when any row did not pass."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        listed = "; ".join(f"{r[name]}: expected {r['expected']}, got {r['actual']}" for r in failed)
        raise ContractViolation(f"{len(failed)} check(s) failed: {listed}")
    return rows


def _is_numeric(df: DataFrame, col: str) -> int:
    kind = df.schema[col].dataType.typeName()
    return int(kind in ("byte", "short", "integer", "long", "float", "double", "decimal"))


def check_flights_contract(
    df: DataFrame,
    expected_rows: int | None = None,
    expected_null_delays: int | None = None,
    year: int = 2025,
    carriers: int = 14,
    columns: int = 31,
) -> DataFrame:
    """Checks the canonical flights table: rows, columns, one year, twelve
    months, the carrier count, null delays and a numeric delay column.

    Expected rows and null delays default to the table's own values.
    """
    measured = column_stats(
        df,
        [
            ("rows", "count", "Year"),
            ("min_year", "min", "Year"),
            ("max_year", "max", "Year"),
            ("years", "count_distinct", "Year"),
            ("min_month", "min", "Month"),
            ("max_month", "max", "Month"),
            ("months", "count_distinct", "Month"),
            ("carriers", "count_distinct", "Carrier"),
            ("null_delays", "null_count", "ArrDelay"),
        ],
    )
    checks = [
        ("row_count", F.col("rows") if expected_rows is None else expected_rows, F.col("rows")),
        ("column_count", columns, F.lit(len(df.columns))),
        ("min_year", year, F.col("min_year")),
        ("max_year", year, F.col("max_year")),
        ("distinct_years", 1, F.col("years")),
        ("min_month", 1, F.col("min_month")),
        ("max_month", 12, F.col("max_month")),
        ("distinct_months", 12, F.col("months")),
        ("distinct_carriers", carriers, F.col("carriers")),
        (
            "null_arrdelay",
            F.col("null_delays") if expected_null_delays is None else expected_null_delays,
            F.col("null_delays"),
        ),
        ("arrdelay_numeric", 1, F.lit(_is_numeric(df, "ArrDelay"))),
    ]
    return checks_frame(measured, checks)


def simple_type(dtype) -> str:
    """A type in simple lower-case form: int, bigint, string, timestamp_ntz..."""
    return dtype.simpleString()


def check_required_columns(spark: SparkSession, df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per required name: ``column, found, data_type`` (exact, case-sensitive)."""
    types = {f.name: simple_type(f.dataType) for f in df.schema.fields}
    rows = [(n, n in types, types.get(n)) for n in names]
    return spark.createDataFrame(rows, "column string, found boolean, data_type string")


def audit_lookup(
    lookup: DataFrame,
    key: str,
    value: str,
    fact_keys: DataFrame,
    key_pattern: str,
) -> DataFrame:
    """Checks a dimension table against the keys facts actually use.

    Rows (all expect 0): ``blank_values`` (value null or blank after trimming
    Unicode white space), ``padded_values`` (key or value differs from its
    trimmed self), ``bad_keys`` (key does not match ``key_pattern``),
    ``duplicate_keys`` (rows minus distinct keys), ``unmapped_fact_keys``
    (distinct fact keys with no exactly equal lookup key) and
    ``unused_lookup_keys`` (lookup keys no fact uses). ``fact_keys`` has one
    column, ``key``; it is reduced to distinct keys before the single full
    outer join that yields both coverage counts.
    """
    k, v = F.col(key), F.col(value)
    own = lookup.agg(
        F.count_if(v.isNull() | (trim_whitespace(v) == "")).alias("blank_values"),
        F.count_if((k != trim_whitespace(k)) | (v != trim_whitespace(v))).alias("padded_values"),
        F.count_if(~F.coalesce(k.rlike(key_pattern), F.lit(False))).alias("bad_keys"),
        (F.count(F.lit(1)) - F.count_distinct(k)).alias("duplicate_keys"),
    )
    facts = fact_keys.where(F.col(key).isNotNull()).distinct().select(F.col(key).alias("_k"), F.lit(True).alias("_fact"))
    dims = lookup.where(k.isNotNull()).select(k.alias("_k")).distinct().withColumn("_dim", F.lit(True))
    coverage = facts.join(dims, "_k", "full_outer").agg(
        F.count_if(F.col("_dim").isNull()).alias("unmapped_fact_keys"),
        F.count_if(F.col("_fact").isNull()).alias("unused_lookup_keys"),
    )
    names = ["blank_values", "padded_values", "bad_keys", "duplicate_keys"]
    first = checks_frame(own, [(n, 0, F.col(n)) for n in names])
    second = checks_frame(coverage, [(n, 0, F.col(n)) for n in ("unmapped_fact_keys", "unused_lookup_keys")])
    return first.unionByName(second)


def schema_rows(schema: StructType) -> list[tuple[int, str, str]]:
    return [(i + 1, f.name, simple_type(f.dataType)) for i, f in enumerate(schema.fields)]


def compare_schema(spark: SparkSession, expected: StructType, actual: StructType) -> DataFrame:
    """Per contract position: expected and actual name and type, and whether
    both match (names case-sensitively)."""
    have = schema_rows(actual)
    rows = []
    for pos, name, dtype in schema_rows(expected):
        a_name, a_type = (have[pos - 1][1], have[pos - 1][2]) if pos <= len(have) else (None, None)
        rows.append((pos, name, dtype, a_name, a_type, a_name == name and a_type == dtype))
    return spark.createDataFrame(
        rows,
        "position int, expected_name string, expected_type string, actual_name string, "
        "actual_type string, matches boolean",
    )


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Stores a schema contract as its JSON text, one file."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.text(path)


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Reads back a schema contract stored by ``save_schema``."""
    text = "".join(r.value for r in spark.read.text(path).collect())
    return StructType.fromJson(json.loads(text))


def schema_equal(a: StructType, b: StructType) -> bool:
    """Names, order and types equal (nullability ignored)."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def check_schema_drift(spark: SparkSession, files: Sequence[tuple[int, str]], key: str = "month") -> DataFrame:
    """Per ``(key, path)`` file, whether its stored schema (names, order, types
    and nullability) equals the first file's. Reports; never fails.

    Reading a schema touches only the file's footer; the loop runs over the
    file list (one entry per month), not over data.
    """
    schemas = [(k, spark.read.parquet(path).schema) for k, path in files]
    first = schemas[0][1] if schemas else None
    rows = [(k, schema == first) for k, schema in schemas]
    return spark.createDataFrame(rows, f"{key} int, matches boolean")


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column in order: ``position, column, inferred_type``."""
    return spark.createDataFrame(schema_rows(df.schema), "position int, column string, inferred_type string")
