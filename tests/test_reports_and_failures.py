"""Saved reports keep their values, and jobs that check a table fail when a check does."""

from __future__ import annotations

import pytest

from quarry.operators.contracts import ContractViolation
from quarry.plans import flight_jobs, log_report
from quarry.sources.files import read_csv
from quarry.sources.sinks import write_table


def test_saved_country_report_keeps_padding(spark, scratch):
    # Made-up log lines: three hits from one prefix and two from another.
    line = '{}.7 - - [02/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5'
    lines = spark.createDataFrame([(line.format(p),) for p in ["10.1.1"] * 3 + ["10.1.2"] * 2], "line string")
    lookup = spark.createDataFrame([("10.1.1", " Norland "), ("10.1.2", "Norland")], "prefix string, country string")
    returned = [(r.country, r["count"]) for r in log_report.country_report(lines, lookup, f"{scratch}/report").collect()]
    saved = [(r.country, r["count"]) for r in read_csv(spark, f"{scratch}/report", "country string, count bigint").collect()]
    assert saved == returned == [(" Norland ", 3), ("Norland", 2), ("invalid_records", 0)]


def test_contract_job_fails_after_reporting(spark, sf001):
    assert all(r.passed for r in flight_jobs.flights_contract_check(spark, sf001).collect())
    with pytest.raises(ContractViolation):
        flight_jobs.flights_contract_check(spark, sf001, expected_rows=1)
