"""End-to-end access-log jobs.

The country report reads every line once: one narrow stage splits, parses and
joins each line to the prefix lookup, then one grouped aggregate yields a row
per resolved country plus one catch-all row. That small summary is
checkpointed, and both the ranking and the reject count read it, so the log
is neither re-read nor re-parsed, and no count depends on an accumulator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.operators import logs
from quarry.sources.sinks import write_csv
from quarry.sources.workspace import checkpointed


def country_summary(lines: DataFrame, lookup: DataFrame, col: str = "line") -> DataFrame:
    """The one-pass ``log_summary`` of raw lines, checkpointed to the shared
    checkpoint folder so later steps neither recompute nor lose it."""
    return checkpointed(logs.log_summary(logs.log_records(lines, col), lookup))


def country_report(
    lines: DataFrame, lookup: DataFrame, output_path: str, n: int = 10, col: str = "line", mode: str = "errorifexists"
) -> DataFrame:
    """Writes the top ``n`` countries and the ``invalid_records`` count as one
    CSV file (header ``country,count``, rank order) at ``output_path``, which
    must not exist unless ``mode="overwrite"`` asks to replace an earlier
    report; returns ``rank, country, count``."""
    report = logs.report_from_summary(country_summary(lines, lookup, col), n)
    write_csv(report.coalesce(1).sortWithinPartitions("rank").select("country", "count"), output_path, mode)
    return report.orderBy("rank")


def log_funnel(lines: DataFrame, lookup: DataFrame, col: str = "line") -> DataFrame:
    """One row: input, logical, valid, rejected, resolved and unresolved
    lines, distinct countries and the aggregated total, from one pass."""
    return logs.funnel_from_summary(logs.log_summary(logs.log_records(lines, col), lookup))
