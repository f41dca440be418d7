"""Column-wise acceptance of copies, partition keys, monthly files and the shape
of the plans behind them. All altered values are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import profile
from quarry.operators.contracts import ContractViolation
from quarry.plans import log_jobs, taxi_jobs
from quarry.sources.sinks import write_partitioned
from quarry.sources.workspace import fresh_folder

from compare import plan_of


def test_hottest_values_and_ties(spark):
    rows = [(10, "b", None), (9, "B", None), (9, "b", 1), (10, "B", 1), (None, None, None)]
    table = spark.createDataFrame(rows, "n int, s string, mostly_null int")
    found = {r.column: tuple(r)[1:] for r in profile.partition_key_audit(table).collect()}
    assert found == {"n": (3, 1, 2, 0.4, "9"), "s": (3, 1, 2, 0.4, "B"), "mostly_null": (2, 2, 3, 0.6, None)}
    assert {tuple(r)[1:] for r in profile.partition_key_audit(table.limit(0)).collect()} == {(0, None, None, None, None)}


def test_distinct_counts_do_not_multiply_rows(spark):
    rows = [(1, "a", 5.0), (1, None, None), (2, "b", 7.0), (2, "b", 9.0)]
    table = spark.createDataFrame(rows, "k int, s string, x double")
    specs = [("ks", "count_distinct", "k"), ("ss", "count_distinct", "s"), ("mean", "avg", "x"), ("least", "min", "x"), ("nulls", "null_count", "s"), ("n", "count", "k")]
    stats = profile.column_stats(table, specs)
    assert "Expand" not in plan_of(stats)
    assert tuple(stats.first()) == (2, 2, 7.0, 5.0, 1, 4)
    assert tuple(profile.column_stats(table.limit(0), specs).first()) == (0, 0, None, None, 0, 0)


def test_log_patterns_run_once_and_prefixes_are_counted_before_the_join(spark, sf001):
    plan = plan_of(log_jobs.top_countries(spark, sf001))
    assert plan.count("RLIKE") <= 5, plan  # the line's shape for lines with a NUL, and four field tests
    join = min(plan.index(f") {kind}") for kind in ("BroadcastHashJoin", "SortMergeJoin") if f") {kind}" in plan)
    assert plan.index(") HashAggregate") < join  # nodes are listed from the scan up


def test_partitioned_writes_shuffle_the_rows_once(spark, scratch):
    path = fresh_folder(spark, "one-shuffle")
    events = []
    table = spark.range(20_000).select((F.col("id") % 3).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    table.write.parquet(f"{path}/source")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # far below the table's size
    plain = type(table).repartitionById
    try:
        type(table).repartitionById = lambda df, *a: events.append(df) or plain(df, *a)
        write_partitioned(spark.read.parquet(f"{path}/source"), f"{path}/table", ("k",))
    finally:
        type(table).repartitionById = plain
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = plan_of(events[0])
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert spark.read.parquet(f"{path}/table").count() == 20_000


@pytest.fixture(scope="module")
def months(spark):
    """Two monthly files, the second without a column and with another type."""
    folder = fresh_folder(spark, "months")
    schema = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, total_amount double, Airport_fee double"
    rows = [(1, "2024-01-05", "2024-01-05", 2, 1.0, 5.0, 0.5), (2, "2002-01-09", "2002-01-09", None, 2.0, 6.0, None)]
    first = spark.createDataFrame(rows, schema.replace("timestamp_ntz", "string"))
    first = first.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in schema.split(", ")])
    second = first.where("VendorID = 1").withColumn("tpep_pickup_datetime", F.expr("tpep_pickup_datetime + interval 31 days")).withColumn("passenger_count", F.lit(3.0)).drop("Airport_fee")
    first.write.parquet(f"{folder}/1")
    second.write.parquet(f"{folder}/2")
    return first.schema, [(1, f"{folder}/1"), (2, f"{folder}/2")]


def test_months_load_into_declared_types(spark, months):
    schema, files = months
    out = fresh_folder(spark, "year")
    report = taxi_jobs.load_year(spark, files, schema, 2024, f"{out}/trips", f"{out}/other").orderBy("month").collect()
    assert [tuple(r) for r in report] == [(1, True, 2, 1, 1, 0, 0), (2, False, 1, 1, 0, 0, 1)]
    loaded = spark.read.parquet(f"{out}/trips")
    assert [f.dataType for f in loaded.drop("year", "month").schema] == [f.dataType for f in schema]
    assert sorted((r.month, r.passenger_count, r.Airport_fee) for r in loaded.collect()) == [(1, 2, 0.5), (2, 3, None)]
    assert [r.VendorID for r in spark.read.parquet(f"{out}/other").collect()] == [2]
    with pytest.raises(FileNotFoundError, match="gone-3.*gone-4"):
        taxi_jobs.load_year(spark, [*files, (3, f"{out}/gone-3"), (4, f"{out}/gone-4")], schema, 2024, f"{out}/a", f"{out}/b")


def test_screening_reports_missing_months_and_drift(spark, months):
    schema, files = months
    report = {(r.section, r.item, r.metric): r.value for r in taxi_jobs.screen_months(spark, [*files, (3, files[0][1] + "-gone")], schema).collect()}
    assert [report["files", m, "present"] for m in "123"] == ["true", "true", "false"]
    assert [report["schema_drift", m, "matches"] for m in "12"] == ["true", "false"]
    assert report["overview", "", "rows"] == "3" and report["distribution:pickup_month", "2002-01", "count"] == "1"


def test_a_wrong_log_mix_fails_after_reporting(spark, sf001):
    assert all(r.passed for r in log_jobs.check_log_mix(spark, sf001).collect())
    with pytest.raises(ContractViolation, match="valid"):
        log_jobs.check_log_mix(spark, sf001, 10, {"valid": 10})


def test_an_empty_table_has_bytes(spark, scratch):
    path = fresh_folder(spark, "empty")
    spark.range(0).write.parquet(path)
    row = profile.table_overview(spark.read.parquet(path), path).first()
    sizes = [os.path.getsize(os.path.join(path, n)) for n in os.listdir(path) if n.startswith("part-")]
    assert (row.rows, row.columns, row.input_bytes) == (0, 1, sum(sizes)) and sum(sizes) > 0
