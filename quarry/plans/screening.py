"""A whole dataset audit as one long report table.

The report gathers the overview, null profile, required-column check,
statistics and value distributions of a table into rows of
``section, item, metric, value`` (values as text), so an audit of any table
is one DataFrame that can be saved, diffed between runs or filtered. Each
section is its own aggregate; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile
from quarry.operators.contracts import check_required_columns

REPORT_COLUMNS = ("section", "item", "metric", "value")


def _long(df: DataFrame, section: str, item_col: str | None, metrics: Sequence[str]) -> DataFrame:
    item = F.col(item_col).cast("string") if item_col else F.lit("")
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS STRING)" for m in metrics)
    return df.select(
        F.lit(section).alias("section"),
        item.alias("item"),
        F.expr(f"stack({len(metrics)}, {pairs}) as (metric, value)"),
    )


def screening_report(
    spark: SparkSession,
    df: DataFrame,
    path: str | Sequence[str],
    required: Sequence[str],
    stats: Sequence[tuple[str, str, str]],
    distributions: Sequence[tuple[str, str]],
    extra: Sequence[DataFrame] = (),
) -> DataFrame:
    """The audit of ``df``, which is stored at ``path``.

    ``required``: column names that must exist. ``stats``: specs for
    ``profile.column_stats``. ``distributions``: ``(column, order)`` pairs for
    ``profile.value_distribution``; a derived column may be added to ``df``
    beforehand. ``extra``: more report rows, already in the report layout.
    """
    overview = profile.table_overview(df, path)
    parts = [
        _long(overview, "overview", None, ["rows", "columns", "input_bytes", "input_mb"]),
        _long(profile.null_profile(df), "null_profile", "column", ["null_count", "null_percentage"]),
        _long(check_required_columns(spark, df, required), "required_columns", "column", ["found", "data_type"]),
        _long(profile.column_stats(df, stats), "statistics", None, [name for name, _, _ in stats]),
    ]
    for col, order in distributions:
        parts.append(_long(profile.value_distribution(df, col, order), f"distribution:{col}", col, ["count"]))
    out = parts[0]
    for part in list(parts[1:]) + list(extra):
        out = out.unionByName(part)
    return out
