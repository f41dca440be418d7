"""Checks between columns and between months. All flights and values are made up
for these tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from quarry.operators import consistency
from quarry.plans import flight_jobs, flight_sql
from quarry.sources.workspace import fresh_folder

from compare import assert_same, duck_over

PAIRS = [
    (flight_jobs.audit_flight_consistency, flight_sql.CONTRADICTIONS_PER_CHECK),
    (flight_jobs.monthly_value_drift, flight_sql.MONTHLY_DRIFT),
]
SOUND = {
    "YEAR": 2024, "MONTH": 2, "DAY": 29, "DAY_OF_WEEK": 4,
    "SCHEDULED_DEPARTURE": 2350, "DEPARTURE_DELAY": 20, "DEPARTURE_TIME": 10,
    "SCHEDULED_ARRIVAL": 5, "ARRIVAL_DELAY": -5, "ARRIVAL_TIME": 2400,
    "TAXI_OUT": 5, "AIR_TIME": 40, "TAXI_IN": 5, "ELAPSED_TIME": 50,
    "AIR_SYSTEM_DELAY": None, "SECURITY_DELAY": 0, "AIRLINE_DELAY": 0, "LATE_AIRCRAFT_DELAY": 0, "WEATHER_DELAY": 0,
    "CANCELLED": 0, "DIVERTED": 0, "CANCELLATION_REASON": None,
}
SCHEMA = ", ".join(f"{name} {'string' if name == 'CANCELLATION_REASON' else 'int'}" for name in SOUND)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duck_over(root, ["flights"]).sql(sql))


@pytest.mark.parametrize(
    "change, broken",
    [
        ({}, []),
        ({"DAY": 30}, ["weekday"]),
        ({"DAY": 0}, ["weekday"]),
        ({"MONTH": 13}, ["weekday"]),
        ({"DAY_OF_WEEK": 5}, ["weekday"]),
        ({"DAY_OF_WEEK": None}, []),
        ({"DEPARTURE_TIME": 11}, ["departure"]),
        ({"DEPARTURE_TIME": 2410}, ["departure"]),
        ({"SCHEDULED_DEPARTURE": 2290, "DEPARTURE_TIME": 2350}, ["departure"]),
        ({"DEPARTURE_DELAY": 20 + 1440}, []),
        ({"ARRIVAL_TIME": 0}, []),
        ({"ELAPSED_TIME": 51}, ["elapsed"]),
        ({"AIR_SYSTEM_DELAY": -5}, []),
        ({"AIR_SYSTEM_DELAY": 5}, ["causes"]),
        ({"ARRIVAL_DELAY": None}, ["missing_delay"]),
        ({"ARRIVAL_DELAY": None, "DIVERTED": 1}, []),
        ({"ARRIVAL_DELAY": None, "DIVERTED": None}, []),
        ({"CANCELLED": 1}, ["missing_delay", "cancellation"]),
        ({"CANCELLATION_REASON": ""}, ["cancellation"]),
    ],
)
def test_contradictory_flights_are_set_aside(spark, change, broken):
    row = SOUND | change
    table = fresh_folder(spark, "contradictory-test")
    report = flight_jobs.audit_consistency(spark.createDataFrame([tuple(row.values())] * 2, SCHEMA), table)
    assert {r.check: r.violations for r in report.collect() if r.violations} == {name: 2 for name in broken}
    assert [r.broken_checks for r in spark.read.parquet(table).collect()] == [broken] * 2 * bool(broken)


def test_no_flights_pass_every_check(spark):
    report = flight_jobs.audit_consistency(spark.createDataFrame([], SCHEMA), fresh_folder(spark, "contradictory-none"))
    assert [tuple(r)[1:] for r in report.collect()] == [(0, 0)] * 7


def test_drift_between_months_equals_a_plain_count(spark):
    months = {(2024, 11): ["a", "a", None, "b"], (2025, 1): ["a", None, "A", "A ", "c"], (2025, 2): ["b", "b"], (2025, 3): ["b"]}
    rows = [(*month, value, 1) for month, values in months.items() for value in values] + [(None, 1, "z", 1)]
    found = {(r.Year, r.Month, r.column): tuple(r)[3:] for r in consistency.monthly_drift(spark.createDataFrame(rows, "Year int, Month int, s string, k int")).collect()}
    expected, seen, before = {}, set(), None
    for month, values in months.items():
        if before:
            now, old = Counter(values), Counter(before)
            distance = sum(abs(now[v] / len(values) - old[v] / len(before)) for v in now | old) / 2
            fresh = sum(v is not None and v not in seen for v in values)
            expected[*month, "s"] = pytest.approx((values.count(None) / len(values), fresh / len(values), distance))
            expected[*month, "k"] = (0, 0, 0)
        seen |= set(values)
        before = values
    assert found == expected
    one_month = spark.createDataFrame(rows[:4], "Year int, Month int, s string, k int")
    assert consistency.monthly_drift(one_month).collect() == []
