"""Broken links, request bursts and server incidents against reference SQL and
plain loops. All requests are made up for these tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from quarry.operators import request_reports
from quarry.plans import traffic_jobs, traffic_sql

from compare import assert_same, duck_over

START = datetime(2026, 3, 1, 22)
FIELDS = "file_name string, line_no long, seq int, event_time timestamp, ip string, country string, endpoint string, status_code int, referer string"
PAIRS = [
    (traffic_jobs.find_broken_links, traffic_sql.BROKEN_LINKS),
    (traffic_jobs.find_request_bursts, traffic_sql.BUSIEST_HOURS),
    (traffic_jobs.find_server_incidents, traffic_sql.SERVER_INCIDENTS),
]


def _requests(spark, rows):
    """Rows of ``(seconds, ip, endpoint, status, referer, file)``, numbered in order."""
    made = [
        (file, i, 0, None if at is None else START + timedelta(seconds=at), ip, "Aland", endpoint, status, referer)
        for i, (at, ip, endpoint, status, referer, file) in enumerate(rows)
    ]
    return spark.createDataFrame(made, FIELDS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duck_over(root, ["access_log", "ip_prefixes"]).sql(sql))


def test_a_page_is_missing_until_its_latest_request_succeeds(spark):
    rows = [
        (0, "a", "/x", 404, "/from", "s/1"),
        (5, "a", "/x", 404, "/from", "s/1"),
        (9, "b", "/x", 200, "/other", "s/1"),
        (1, "a", "/y", 404, "-", "s/1"),
        (1, "b", "/y", 404, "", "s/1"),
        (1, "b", "/y", 200, None, "s/0"),  # the same second, but an earlier file
        (None, "b", "/y", 200, None, "s/1"),
        (3, "b", "/Y", 200, None, "s/1"),
    ]
    found = {(r.endpoint, r.referer): (r.failed_requests, r.clients, r.still_missing) for r in request_reports.broken_links(_requests(spark, rows)).collect()}
    assert found == {("/x", "/from"): (2, 1, False), ("/y", None): (2, 2, True)}


def test_bursts_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0, 3599, 3600, 7199, 7200, rng.randrange(20000)]), rng.choice("aaaab"), f"/{rng.randrange(30)}", 200, None, "s/1") for _ in range(600)]
    rows += [(50, "once", "/", 200, None, "s/1"), (None, "undated", "/", 200, None, "s/1")]
    clients = defaultdict(list)
    for at, ip, endpoint, *_ in rows:
        if at is not None:
            clients[ip].append((at, endpoint))
    expected = set()
    for ip, own in clients.items():
        held = {start: [e for at, e in own if start <= at < start + 3600] for start, _ in own}
        start = min(held, key=lambda s: (-len(held[s]), s))
        expected.add((ip, "Aland", len(own), len(held[start]), START + timedelta(seconds=start), len(set(held[start]))))
    assert {tuple(r) for r in request_reports.request_bursts(_requests(spark, rows)).collect()} == expected


def test_incidents_join_hours_and_need_more_than_twice_the_usual_share(spark):
    def hour(h, errors, fine, file="s/1"):
        return [(h * 3600 + i, "a", f"/{i % 2}", 503 if i < errors else 200, None, file) for i in range(errors + fine)]

    rows = hour(0, 0, 20) + hour(1, 3, 1) + hour(2, 2, 0) + hour(3, 1, 0) + hour(5, 2, 1) + hour(6, 0, 20)
    rows += hour(0, 2, 2, "exactly-twice") + hour(1, 0, 4, "exactly-twice")
    found = {tuple(r) for r in request_reports.server_incidents(_requests(spark, rows)).collect()}
    at = [START + timedelta(hours=h) for h in range(8)]
    assert found == {("s", at[1], at[3], 6, 5, "/0"), ("s", at[5], at[6], 3, 2, "/0")}


def test_no_requests_give_no_rows(spark):
    none = _requests(spark, [(None, "a", "/", 404, None, "s/1")])
    for report in (request_reports.broken_links, request_reports.request_bursts, request_reports.server_incidents):
        assert report(none).collect() == []
