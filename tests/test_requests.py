"""Clean requests, visits and daily traffic against plain loops and reference SQL.

All log lines are made up for these tests.
"""

from __future__ import annotations

import os
import random
import uuid
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quarry.operators import requests
from quarry.plans import traffic_jobs, traffic_sql
from quarry.sources.workspace import fresh_folder

from compare import assert_same, duck_over, plan_of

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _line(ip: str, seconds: int, endpoint: str = "/", status: int = 200, agent: str | None = "a", offset: str = "+0000") -> str:
    time = (START + timedelta(seconds=seconds)).strftime("%d/%b/%Y:%H:%M:%S")
    tail = "" if agent is None else f' "-" "{agent}"'
    return f'{ip} - - [{time} {offset}] "GET {endpoint} HTTP/1.1" {status} 10{tail}'


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([("10.0.0", "Aland"), ("10.0.1", "")], "prefix string, country string")


def _log(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("29/Feb/2024:23:59:59 +0000", datetime(2024, 2, 29, 23, 59, 59)),
        ("01/Mar/2026:00:30:00 +0200", datetime(2026, 2, 28, 22, 30)),
        ("01/Mar/2026:00:00:00 -1800", datetime(2026, 3, 1, 18)),
        ("29/Feb/2026:00:00:00 +0000", None),
        ("01/mar/2026:00:00:00 +0000", None),
        ("01/Mar/2026:24:00:00 +0000", None),
        ("01/Mar/2026:00:00:60 +0000", None),
        ("01/Mar/2026:00:00:00 +1801", None),
        ("01/Mar/2026:00:00:00 +0000 ", None),
        ("1/Mar/2026:00:00:00 +0000", None),
        ("", None),
    ],
)
def test_event_times(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(requests.event_time(F.col("t")).cast("timestamp_ntz").alias("t")).first()
    assert row.t == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(traffic_jobs.ingest_access_log, traffic_sql.CLEAN_REQUESTS), (traffic_jobs.sessionize_visits, traffic_sql.CLIENT_VISITS)], ids=["requests", "visits"]
)
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duck_over(root, ["access_log", "ip_prefixes"]).sql(sql))


def test_requests_and_quarantine_hold_every_line_once(spark, lookup):
    rows = [("s/a", 1, _line("10.0.0.1", 5)), ("s/a", 2, "broken"), ("s/a", 3, None), ("s/a", 4, _line("10.0.1.1", 9, offset="+9900") + "\x0b" + _line("10.0.9.9", 9))]
    out = fresh_folder(spark, "requests-test")
    kept = traffic_jobs.ingest(_log(spark, rows * 3), lookup, f"{out}/table", f"{out}/quarantine").collect()
    rejected = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.line_no, r.seq, r.country, r.event_time is None) for r in kept) == [(1, 0, "Aland", False), (4, 0, "", True), (4, 1, None, False)]
    assert sorted((r.line_no, r.seq, r.line, r.label) for r in rejected) == [(2, 0, "broken", "missing_field"), (3, 0, None, "missing_field")]


def test_visits_equal_a_plain_loop(spark, lookup):
    rng = random.Random(4)
    rows, at = [], 0
    for i in range(3000):  # one client sends most lines, with pauses right at the limit
        at += rng.choice([0, 1, 40, 600, 1799, 1800, 1801, 5000])
        ip = "10.0.0.1" if i % 4 else f"10.0.1.{rng.randrange(5)}"
        rows.append((f"s/{rng.randrange(3)}", i, _line(ip, at, f"/{i}", rng.choice([200, 404, 500]), rng.choice(["a", "a", None, ""]))))
    found = requests.visits(requests.requests(_log(spark, rows + rows[:500]).repartition(7), lookup))
    clients = defaultdict(list)
    for r in requests.requests(_log(spark, rows), lookup).collect():
        clients[r.ip, r.user_agent].append((r.event_time, r.file_name, r.line_no, r.seq, r.endpoint, r.status_code, r.country))
    expected = []
    for (ip, agent), own in clients.items():
        own.sort()
        cuts = [i for i in range(1, len(own)) if own[i][0] - own[i - 1][0] > timedelta(minutes=30)]
        for a, b in zip([0, *cuts], [*cuts, len(own)]):
            visit = own[a:b]
            expected.append((ip, agent, visit[0][6], visit[0][0], visit[-1][0], len(visit), sum(r[5] >= 400 for r in visit), visit[0][4], visit[-1][4]))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_daily_traffic_does_not_depend_on_deliveries(spark, lookup):
    rng = random.Random(8)
    rows = [(f"s/{i % 3}", i, _line(f"10.0.{rng.randrange(3)}.{rng.randrange(9)}", rng.randrange(4 * 86400))) for i in range(400)] + [("s/x", 1, "broken")]
    cuts = [[rows], [rows[250:], rows[100:300], rows[:150], rows[:50]]]
    tables = []
    for deliveries in cuts:
        traffic = traffic_jobs.DailyTraffic(spark, fresh_folder(spark, f"traffic-{uuid.uuid4().hex[:6]}"))
        assert traffic.table().count() == 0
        for delivery in deliveries:
            traffic.update(_log(spark, delivery + delivery[:20]), lookup)
        tables.append(sorted(map(tuple, traffic.table().collect()), key=repr))
    plain = defaultdict(list)
    for r in requests.requests(_log(spark, rows), lookup).select(requests.utc_date(F.col("event_time")).alias("date"), "country", "ip").collect():
        plain[r.date, r.country].append(r.ip)
    assert tables[0] == tables[1] == sorted(((*k, len(v), len(set(v))) for k, v in plain.items()), key=repr)


def test_a_delivery_leaves_other_dates_alone(spark, lookup):
    traffic = traffic_jobs.DailyTraffic(spark, fresh_folder(spark, "traffic-dates"))
    traffic.update(_log(spark, [("s/a", 1, _line("10.0.0.1", 5)), ("s/a", 2, _line("10.0.0.1", 86400))]), lookup)
    traffic.update(_log(spark, [("s/b", 1, _line("10.0.0.2", 86401))]), lookup)
    traffic.update(_log(spark, [("s/b", 1, _line("10.0.0.2", 86401))]), lookup)  # shipped again: nothing new
    assert [(d.rsplit("-")[0]) for d in traffic._published()] == ["00000000", "00000001"]
    counts = traffic._read("counts", traffic._COUNTS, traffic._published()).orderBy("delivery", "date").collect()
    assert [(r.delivery[:8], r.date.day, r.requests) for r in counts] == [("00000000", 2, 1), ("00000000", 3, 1), ("00000001", 3, 2)]


def test_lines_are_sorted_by_number_before_name(spark):
    once = requests.shipped_once(_log(spark, [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "y")]))
    assert sorted(map(tuple, once.collect())) == [("a", 1, "x"), ("b", 1, "y")]
    assert "Keys [2]: [line_no" in plan_of(once)
