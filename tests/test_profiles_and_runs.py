"""Profiles, lookup audits and measurement-table summaries on small made-up
tables with the odd rows that real ones carry: nulls, repeated rows, mixed
case, padding and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.logs import PREFIX24
from quarry.operators import contracts, profile, runs

WRITE_SCHEMA = (
    "session_id long, format string, compression string, row_count long, input_partitions int, run_number int, "
    "write_time_sec double, part_file_count long, size_bytes long, size_mb double, output_path string"
)
READ_SCHEMA = "session_id long, format string, run_number int, read_time_sec double, result_rows long"


def test_null_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string")
    rows = {r.column: (r.null_count, r.null_percentage) for r in profile.null_profile(empty).collect()}
    assert rows == {"a": (0, None), "b": (0, None)}


@pytest.mark.parametrize(
    "part, whole, expected",
    [(1, 3, 33.3333), (2, 3, 66.6667), (1, 8, 12.5), (1, 2_000_000, 0.0001), (3, 2_000_000, 0.0002), (0, 5, 0.0), (7, 7, 100.0)],
)
def test_percentages_round_half_up(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(profile.rounded_percentage("p", "w")).first()[0] == expected


def test_null_profile_counts_nulls_not_empty_strings(spark):
    # Made-up rows: an empty string, a null and a repeated row.
    df = spark.createDataFrame([("", 1), (None, None), (None, None), ("x", 2)], "s string, n int")
    rows = {r.column: (r.null_count, r.null_percentage) for r in profile.null_profile(df).collect()}
    assert rows == {"s": (2, 50.0), "n": (2, 50.0)}
    assert [r.column for r in profile.null_profile(df).collect()] == ["n", "s"]


def test_missingness_by_flags_keeps_odd_flag_values(spark):
    df = spark.createDataFrame(
        [(0, 0, 5), (1, 0, None), (1, 0, None), (None, 1, None), (2, 0, 3)], "c int, d int, v int"
    )
    rows = {(r.c, r.d): (r.rows, r.nulls, r.share_of_nulls) for r in profile.missingness_by_flags(df, "v", ["c", "d"], "nulls").collect()}
    assert rows == {(0, 0): (1, 0, 0.0), (1, 0): (2, 2, 2 / 3), (None, 1): (1, 1, 1 / 3), (2, 0): (1, 0, 0.0)}


def test_lookup_audit_finds_every_defect(spark):
    # Made-up lookup: a blank name, a null name, padding (including a
    # no-break space), a malformed key, a four-octet key and a repeated key.
    lookup = spark.createDataFrame(
        [("10.0.1", "A"), ("10.0.2", " "), ("10.0.3", None), ("10.0.4", "B "), (" 10.0.5", "C"),
         ("10.0.256", "D"), ("10.0.0.1", "E"), ("10.0.1", "A"), ("10.0.9", "unused")],
        "prefix string, country string",
    )
    facts = spark.createDataFrame([("10.0.1",), ("10.0.1",), ("10.0.2",), ("172.16.0",), (None,)], "prefix string")
    got = {r.check: r.actual for r in contracts.audit_lookup(lookup, "prefix", "country", facts, PREFIX24).collect()}
    assert got == {
        "blank_values": 2,
        "padded_values": 3,
        "bad_keys": 3,
        "duplicate_keys": 1,
        "unmapped_fact_keys": 1,
        "unused_lookup_keys": 6,
    }


def test_write_summary_dedupes_and_takes_the_last_run(spark):
    rows = [
        (1, "CSV", "uncompressed", 100, 4, 1, 3.0, 4, 400, 400 / 1048576, "/o/csv"),
        (1, "csv", "uncompressed", 100, 4, 2, 1.0, 4, 410, 410 / 1048576, "/o/csv2"),
        (1, "csv", "uncompressed", 100, 4, 2, 1.0, 4, 410, 410 / 1048576, "/o/csv2"),
        (1, "csv", "uncompressed", 100, 4, 3, None, 4, 420, 420 / 1048576, "/o/csv3"),
        (1, "csv", None, 100, 4, 4, 2.0, 4, 430, 430 / 1048576, "/o/csv4"),
        (1, "orc", "snappy", 100, 4, 1, 0.5, 0, 0, 0.0, "/o/orc"),
    ]
    df = spark.createDataFrame(rows, WRITE_SCHEMA)
    summary = {r.format: r for r in runs.summarize_write_runs(df).collect()}
    csv = summary["csv"]
    assert csv.official_runs == 4
    assert csv.median_write_time_sec == 2.0
    assert (csv.min_write_time_sec, csv.max_write_time_sec, csv.range_sec) == (1.0, 3.0, 2.0)
    assert (csv.compression, csv.size_bytes, csv.output_path) == (None, 430, "/o/csv4")
    checks = {r.format: r for r in runs.check_write_runs(df).collect()}
    assert not checks["csv"].passed and not checks["csv"].size_stable and checks["csv"].runs == 4
    assert not checks["orc"].nonempty


def test_read_checks_and_ratios(spark):
    reads = [(7, fmt, run, t, 14) for fmt, t in (("csv", 4.0), ("json", 3.0), ("parquet", 1.0), ("orc", 2.0)) for run in (1, 2, 3)]
    reads += [(8, "csv", 1, 1.0, 14), (8, "PARQUET", 1, 0.0, 0)]
    rdf = spark.createDataFrame(reads, READ_SCHEMA)
    checked = {r.session_id: r for r in runs.check_read_runs(rdf).collect()}
    assert checked[7].passed and (checked[7].formats, checked[7].runs) == (4, 12)
    assert not checked[8].passed and checked[8].zero_result_runs == 1 and checked[8].distinct_result_rows == 2
    writes = [(7, fmt, "x", 10, 1, 1, 1.0, 1, size, size / 1048576, "/p") for fmt, size in (("csv", 100), ("json", 450), ("parquet", 25), ("orc", 30))]
    wdf = spark.createDataFrame(writes, WRITE_SCHEMA)
    ratios = {r.session_id: r for r in runs.format_ratios(wdf, rdf).collect()}
    r7 = ratios[7]
    assert (r7.parquet_speedup_vs_csv, r7.parquet_speedup_vs_json, r7.orc_speedup_vs_csv) == (4.0, 3.0, 2.0)
    assert (r7.parquet_size_reduction, r7.orc_size_reduction, r7.json_size_factor) == (0.75, 0.7, 4.5)
    r8 = ratios[8]
    assert r8.parquet_speedup_vs_csv is None and r8.json_size_factor is None


def test_required_columns_are_case_sensitive(spark):
    df = spark.createDataFrame([(1, "a")], "YEAR int, airline string")
    rows = [tuple(r) for r in contracts.check_required_columns(spark, df, ["YEAR", "AIRLINE"]).collect()]
    assert rows == [("YEAR", True, "int"), ("AIRLINE", False, None)]


def test_value_distribution_orders(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",), ("c",)], "k string")
    by_count = [tuple(r) for r in profile.value_distribution(df, "k", "count").collect()]
    assert by_count == [("b", 2), ("c", 2), (None, 1), ("a", 1)]
    by_key = [r.k for r in profile.value_distribution(df, "k", "key").collect()]
    assert by_key == [None, "a", "b", "c"]
    with pytest.raises(ValueError):
        profile.value_distribution(df, "k", "size")


def test_monthly_distribution_shows_stray_years(spark):
    df = spark.createDataFrame([("2024-01-05 10:00:00",), ("2002-12-31 23:59:59",), ("2024-01-31 00:00:00",)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert [tuple(r) for r in profile.monthly_distribution(df, "t").collect()] == [(2002, 12, 1), (2024, 1, 2)]
