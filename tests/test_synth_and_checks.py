"""Synthetic logs and fault injection, contract checks, approximate counts and
the shape of the physical plans."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.logs import FAULT_KINDS
from quarry.operators import contracts, logs, profile, synth
from quarry.plans import flight_jobs, log_jobs

from compare import plan_of


@pytest.fixture(scope="module")
def lookup(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "ip_prefixes.parquet"))


@pytest.mark.parametrize("total", [0, 1, 5, 14, 15, 16, 25, 1003])
def test_fault_quotas(total):
    quotas = synth.fault_quotas(total)
    faults = sum(quotas.values())
    assert faults == (total + 4) // 10
    assert list(quotas) == list(FAULT_KINDS)
    assert max(quotas.values()) - min(quotas.values()) <= 1
    assert sorted(quotas.values(), reverse=True) == list(quotas.values())


def test_synthesized_log_has_exact_quotas_and_labels(spark, lookup):
    total = 2003
    lines = synth.synthesize_access_log(spark, lookup, total, seed=5)
    assert lines.count() == total and lines.select("id").distinct().count() == total
    counts = {r.label: r.lines for r in logs.label_counts(logs.log_records(lines)).collect()}
    quotas = synth.fault_quotas(total)
    assert counts == {"valid": total - sum(quotas.values()), "status_out_of_range": 0, **quotas}
    valid = logs.valid_records(logs.log_records(lines))
    assert valid.where(~F.col("status_code").between(100, 599)).count() == 0
    tails = valid.where(F.col("referer").isNotNull()).count() / valid.count()
    assert 0.65 < tails < 0.85


def test_synthesis_follows_weights(spark):
    # A made-up three-prefix lookup with uneven weights.
    table = spark.createDataFrame([("10.0.1", "A"), ("10.0.2", "B"), ("10.0.3", "C"), ("999.0.0", "bad")],
                                  "prefix string, country string")
    lines = synth.synthesize_access_log(spark, table, 6000, seed=1, weights={"10.0.1": 6, "10.0.2": 3, "10.0.3": 1})
    valid = logs.valid_records(logs.log_records(lines))
    shares = {r.prefix: r["count"] for r in valid.groupBy("prefix").count().collect()}
    n = sum(shares.values())
    assert set(shares) == {"10.0.1", "10.0.2", "10.0.3"}
    assert abs(shares["10.0.1"] / n - 0.6) < 0.03
    assert abs(shares["10.0.3"] / n - 0.1) < 0.02


def test_injected_faults_are_labelled_as_injected(spark, sf001):
    injected = log_jobs.inject_log_faults(spark, sf001)
    rendered = log_jobs.render_access_log(spark, sf001)
    total = rendered.count()
    assert injected.count() == total
    assert sorted(r.id for r in injected.select("id").collect()) == list(range(total))
    labelled = logs.classify_log_lines(injected)
    assert labelled.count() == total
    assert labelled.where(F.col("label") != F.col("injected")).count() == 0
    kinds = collections.Counter(r.injected for r in injected.collect())
    assert {k: kinds[k] for k in FAULT_KINDS} == synth.fault_quotas(total)
    untouched = injected.where(F.col("injected") == "valid").select("line")
    assert untouched.join(rendered.select("line"), "line", "left_anti").count() == 0


def test_dense_ids_follow_order(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    numbered = synth.dense_ids(df, ["k"])
    assert [(r.id, r.k) for r in numbered.orderBy("id").collect()] == [(i, i) for i in range(1000)]


def test_log_mix_reports_then_fails(spark, sf001):
    records = logs.log_records(spark.read.parquet(os.path.join(sf001, "access_log.parquet")))
    total = records.count()
    report = logs.check_log_mix(records, total, log_jobs.expected_log_mix(total))
    rows = {r.check: r for r in report.collect()}
    assert rows["total"].passed and rows["fault_kinds_present"].actual == 4
    with pytest.raises(contracts.ContractViolation):
        contracts.require_passed(report)
    exact = {r.label: r.lines for r in logs.label_counts(records).collect()}
    assert all(r.passed for r in logs.check_log_mix(records, total, exact).collect())


def test_flights_contract_failures_are_reported(spark, sf001):
    canonical = flight_jobs.canonicalize_flights(spark, sf001)
    report = contracts.check_flights_contract(canonical, expected_rows=1)
    failed = [r.check for r in report.collect() if not r.passed]
    assert failed == ["row_count"]
    with pytest.raises(contracts.ContractViolation, match="row_count"):
        contracts.require_passed(report)
    assert all(r.passed for r in contracts.check_flights_contract(canonical).collect())


def test_canonical_names_are_exact(spark):
    df = spark.createDataFrame([(1, 2)], "year int, MONTH int")
    with pytest.raises(ValueError, match="YEAR.*AIRLINE.*ARRIVAL_DELAY"):
        profile.canonicalize_columns(df)


def test_schema_contract_sees_renames_and_retypes(spark, sf001):
    from quarry.plans.flight_schema import CANONICAL_FLIGHTS_SCHEMA

    canonical = flight_jobs.canonicalize_flights(spark, sf001)
    changed = canonical.withColumnRenamed("DAY", "Day").withColumn("DISTANCE", F.col("DISTANCE").cast("double"))
    rows = {r.position: r.matches for r in contracts.compare_schema(spark, CANONICAL_FLIGHTS_SCHEMA, changed.schema).collect()}
    assert [p for p, ok in rows.items() if not ok] == [3, 18]


@pytest.mark.parametrize("table", ["flights", "taxi_trips"])
def test_approximate_distinct_within_five_percent(spark, sf01, table):
    df = spark.read.parquet(os.path.join(sf01, f"{table}.parquet"))
    estimates = {r.column: r.distinct_estimate for r in profile.approx_distinct_profile(df).collect()}
    exact = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in df.columns]).first().asDict()
    for column, count in exact.items():
        assert abs(estimates[column] - count) <= 0.05 * count, column


def test_unique_clients_within_five_percent(spark, sf01):
    enriched = log_jobs.enrich_with_country(spark, sf01)
    estimates = {r.country: r.clients_estimate for r in logs.unique_clients_by_country(enriched).collect()}
    exact = logs.resolved_records(enriched).groupBy("country").agg(F.count_distinct("ip").alias("n")).collect()
    assert {r.country for r in exact} == set(estimates)
    for r in exact:
        assert abs(estimates[r.country] - r.n) <= 0.05 * r.n


def test_log_plan_stays_in_the_jvm(spark, sf001):
    plan = plan_of(log_jobs.top_countries(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_carrier_query_reads_two_columns(spark, sf001):
    plan = plan_of(flight_jobs.average_delay_by_carrier(spark, sf001))
    assert "ReadSchema: struct<AIRLINE:string,ARRIVAL_DELAY:int>" in plan
    assert "HashAggregate" in plan and "partial_avg" in plan
