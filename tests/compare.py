"""Order-insensitive comparison of query results, with a float tolerance."""

from __future__ import annotations

import contextlib
import io
import math

import duckdb


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    return value


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=lambda r: [repr(x) for x in r])


def assert_same(spark_df, duck_rel) -> None:
    """Same column names and the same rows as multisets."""
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_rel.columns]
    got, expected = rows(spark_df.collect()), rows(duck_rel.fetchall())
    assert len(got) == len(expected)
    assert got == expected


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def duck_over(root: str, names) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the named tables of ``root`` as views."""
    con = duckdb.connect()
    for name in names:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con
