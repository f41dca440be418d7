"""Summaries and checks of storage-benchmark measurement tables.

A write run is ``session_id, format, compression, row_count,
input_partitions, run_number, write_time_sec, part_file_count, size_bytes,
size_mb, output_path``; a read run is ``session_id, format, run_number,
read_time_sec, result_rows``. Formats compare case-insensitively and are
reported lower-case. Rows equal in session, format and run number are one
run, however often they were logged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RUN_KEY = ("session_id", "format", "run_number")


def distinct_runs(runs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per run: the run key plus ``fields``.

    Copies of a run carry equal values; taking each field's minimum keeps the
    choice deterministic and ignores a null that only one copy lacks.
    """
    keyed = runs.withColumn("format", F.lower(F.col("format")))
    return keyed.groupBy(*_RUN_KEY).agg(*[F.min(f).alias(f) for f in fields])


_WRITE_FIELDS = (
    "compression",
    "row_count",
    "input_partitions",
    "write_time_sec",
    "part_file_count",
    "size_bytes",
    "size_mb",
    "output_path",
)
_LAST_FIELDS = ("compression", "row_count", "input_partitions", "part_file_count", "size_bytes", "size_mb", "output_path")


def _last_run(fields: Sequence[str]) -> Column:
    return F.max_by(F.struct(*fields), F.col("run_number")).alias("_last")


def summarize_write_runs(write_runs: DataFrame) -> DataFrame:
    """Per session and format: run count, median, min, max and range of the
    write time (nulls ignored; even counts average the two middle values),
    and codec, files, size and path of the highest-numbered run."""
    runs = distinct_runs(write_runs, _WRITE_FIELDS)
    t = F.col("write_time_sec")
    summary = runs.groupBy("session_id", "format").agg(
        F.count(F.lit(1)).alias("official_runs"),
        F.median(t).alias("median_write_time_sec"),
        F.min(t).alias("min_write_time_sec"),
        F.max(t).alias("max_write_time_sec"),
        _last_run(_LAST_FIELDS),
    )
    return summary.select(
        "session_id",
        "format",
        "_last.compression",
        "official_runs",
        "median_write_time_sec",
        "min_write_time_sec",
        "max_write_time_sec",
        (F.col("max_write_time_sec") - F.col("min_write_time_sec")).alias("range_sec"),
        "_last.part_file_count",
        "_last.size_bytes",
        "_last.size_mb",
        "_last.output_path",
    )


def summarize_read_runs(read_runs: DataFrame) -> DataFrame:
    """Per session and format: run count and median read time."""
    runs = distinct_runs(read_runs, ("read_time_sec", "result_rows"))
    return runs.groupBy("session_id", "format").agg(
        F.count(F.lit(1)).alias("official_runs"),
        F.median("read_time_sec").alias("median_read_time_sec"),
    )


def check_write_runs(write_runs: DataFrame, expected_runs: int = 3) -> DataFrame:
    """Per session and format: run count, constant rows and partitions,
    non-empty output, size stability (reported only) and ``passed``."""
    runs = distinct_runs(write_runs, _WRITE_FIELDS)
    checked = runs.groupBy("session_id", "format").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.count_distinct("row_count") == 1).alias("constant_rows"),
        (F.count_distinct("input_partitions") == 1).alias("constant_partitions"),
        F.bool_and((F.col("part_file_count") > 0) & (F.col("size_bytes") > 0)).alias("nonempty"),
        (F.count_distinct("size_bytes") == 1).alias("size_stable"),
    )
    passed = (
        (F.col("runs") == expected_runs)
        & F.col("constant_rows")
        & F.col("constant_partitions")
        & F.coalesce(F.col("nonempty"), F.lit(False))
    )
    return checked.withColumn("passed", passed)


def check_read_runs(
    read_runs: DataFrame, formats: int = 4, runs_per_format: int = 3
) -> DataFrame:
    """Per session: distinct formats and runs, distinct result sizes, runs
    with an empty result, and ``passed`` when all formats and runs are there
    with one non-zero result size."""
    runs = distinct_runs(read_runs, ("read_time_sec", "result_rows"))
    checked = runs.groupBy("session_id").agg(
        F.count_distinct("format").alias("formats"),
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("result_rows").alias("distinct_result_rows"),
        F.count_if(F.col("result_rows") == 0).cast("long").alias("zero_result_runs"),
    )
    passed = (
        (F.col("formats") == formats)
        & (F.col("runs") == formats * runs_per_format)
        & (F.col("distinct_result_rows") == 1)
        & (F.col("zero_result_runs") == 0)
    )
    return checked.withColumn("passed", passed)


def output_manifest(write_runs: DataFrame) -> DataFrame:
    """One row per stored copy: codec, rows, partitions, files, size and path
    of the last run, with the median write time."""
    runs = distinct_runs(write_runs, _WRITE_FIELDS)
    manifest = runs.groupBy("session_id", "format").agg(
        F.median("write_time_sec").alias("median_write_time_sec"),
        _last_run(_LAST_FIELDS),
    )
    return manifest.select(
        "session_id",
        "format",
        "_last.compression",
        "_last.row_count",
        "_last.input_partitions",
        "_last.part_file_count",
        "_last.size_bytes",
        "_last.size_mb",
        "median_write_time_sec",
        "_last.output_path",
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def format_ratios(write_runs: DataFrame, read_runs: DataFrame) -> DataFrame:
    """Per session: Parquet and ORC read speed-ups over CSV (and Parquet over
    JSON) from median read times, and size reductions against CSV from the
    last run's size. Null when an input is missing or a divisor is 0."""

    def pick(col: str, fmt: str) -> Column:
        return F.max(F.when(F.col("format") == fmt, F.col(col))).alias(f"{fmt}_{col}")

    sizes = summarize_write_runs(write_runs).groupBy("session_id").agg(
        *[pick("size_bytes", f) for f in ("csv", "json", "parquet", "orc")]
    )
    times = summarize_read_runs(read_runs).groupBy("session_id").agg(
        *[pick("median_read_time_sec", f) for f in ("csv", "json", "parquet", "orc")]
    )
    both = sizes.join(times, "session_id", "full_outer")

    def t(fmt: str) -> Column:
        return F.col(f"{fmt}_median_read_time_sec")

    def s(fmt: str) -> Column:
        return F.col(f"{fmt}_size_bytes").cast("double")

    return both.select(
        "session_id",
        _ratio(t("csv"), t("parquet")).alias("parquet_speedup_vs_csv"),
        _ratio(t("json"), t("parquet")).alias("parquet_speedup_vs_json"),
        _ratio(t("csv"), t("orc")).alias("orc_speedup_vs_csv"),
        (1 - _ratio(s("parquet"), s("csv"))).alias("parquet_size_reduction"),
        (1 - _ratio(s("orc"), s("csv"))).alias("orc_size_reduction"),
        _ratio(s("json"), s("csv")).alias("json_size_factor"),
    )


def format_findings(write_runs: DataFrame, read_runs: DataFrame, formats: Sequence[str] = ("csv", "json", "parquet", "orc")) -> DataFrame:
    """Per table size and format, over all sound sessions: medians of the bytes per
    row and of the write and read times, and in how many sessions the format was
    smallest, fastest to write and fastest to read (ties count for each).

    A session is sound if its reads pass ``check_read_runs`` and all ``formats`` pass
    ``check_write_runs`` with the same number of rows, above 0. Missing times are
    left out of medians and comparisons.
    """
    kept = output_manifest(write_runs).where(F.col("format").isin(*formats))
    checks = check_write_runs(write_runs).where("passed").select("session_id", "format")
    reads = check_read_runs(read_runs).where("passed").select("session_id")
    times = summarize_read_runs(read_runs).select("session_id", "format", "median_read_time_sec")
    session = Window.partitionBy("session_id")  # at most one row per format
    sound = (
        kept.join(checks, ["session_id", "format"], "left_semi")
        .join(reads, "session_id", "left_semi")
        .join(times, ["session_id", "format"], "left")
        .withColumn("_formats", F.count("row_count").over(session))
        .withColumn("_fewest", F.min("row_count").over(session))
        .withColumn("_most", F.max("row_count").over(session))
        .where((F.col("_formats") == len(formats)) & (F.col("_fewest") == F.col("_most")) & (F.col("_fewest") > 0))
    )
    measures = {"smallest": "size_bytes", "fastest_writes": "median_write_time_sec", "fastest_reads": "median_read_time_sec"}
    ranked = sound.select("*", *[(F.col(m) == F.min(m).over(session)).alias(name) for name, m in measures.items()])
    return ranked.groupBy("row_count", "format").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.median(F.col("size_bytes") / F.col("row_count")).alias("bytes_per_row"),
        F.median("median_write_time_sec").alias("write_time_sec"),
        F.median("median_read_time_sec").alias("read_time_sec"),
        *[F.count_if(F.col(name)).cast("long").alias(name) for name in measures],
    )
