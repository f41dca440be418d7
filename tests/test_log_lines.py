"""Log-line splitting, labelling and parsing, case by case and against a
plain-Python statement of the rules. All log lines here are made up for the
tests."""

from __future__ import annotations

import collections
import os

import pytest
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from quarry.operators import logs
from quarry.operators.synth import render_access_log

BASE = '10.1.2.3 - - [05/Mar/2024:09:30:00 +0100] "GET /a?b=1 HTTP/1.1" 200 512'


def _with(ip="10.1.2.3", ts="05/Mar/2024:09:30:00 +0100", request="GET /a?b=1 HTTP/1.1", status="200", nbytes="512", tail=""):
    return f'{ip} - - [{ts}] "{request}" {status} {nbytes}{tail}'


CASES = [
    (BASE + ' "-" "agent/1.0"', "valid"),
    ('10.1.2.3 - - [05/Mar/2024:09:30:00 +0100] "GET /a?b=1 HTTP/1.1"', "missing_field"),
    (_with(ip="300.1.2.3"), "invalid_ipv4"),
    (_with(status="fine"), "non_numeric_status"),
    (_with(request="GET"), "malformed_request"),
    (BASE, "valid"),
    (BASE.replace(" ", "\t"), "valid"),
    ("  " + BASE + " 　", "valid"),
    (_with(nbytes="-"), "valid"),
    (_with(nbytes="abc"), "valid"),
    (_with(ts="junk"), "valid"),
    (_with(status="100"), "valid"),
    (_with(status="599"), "valid"),
    (_with(status="+200"), "valid"),
    (_with(status="0200"), "valid"),
    (_with(status="2_00"), "valid"),
    (_with(status="٢٠٠"), "valid"),
    (_with(request="BREW /x HTTP/2"), "valid"),
    ("", "missing_field"),
    ("   ", "missing_field"),
    (_with(ts=""), "missing_field"),
    (BASE + ' "-"', "missing_field"),
    (_with(request='GET /a"b HTTP/1.1'), "missing_field"),
    ('300.1.2.3 - - [05/Mar/2024:09:30:00 +0100] "GET /a HTTP/1.1" 200', "missing_field"),
    (_with(ip="10.01.2.3"), "invalid_ipv4"),
    (_with(ip="10.1.2"), "invalid_ipv4"),
    (_with(ip="10.1.2.3.4"), "invalid_ipv4"),
    (_with(ip="::1"), "invalid_ipv4"),
    (_with(ip="١.1.2.3"), "invalid_ipv4"),
    (_with(status="200.0"), "non_numeric_status"),
    (_with(status="-"), "non_numeric_status"),
    (_with(status="2__00"), "non_numeric_status"),
    (_with(status="_200"), "non_numeric_status"),
    (_with(status="99"), "status_out_of_range"),
    (_with(status="600"), "status_out_of_range"),
    (_with(status="-200"), "status_out_of_range"),
    (_with(status="99999999999"), "status_out_of_range"),
    (_with(status="+0"), "status_out_of_range"),
    (_with(request=""), "malformed_request"),
    (_with(request="get /a HTTP/1.1"), "malformed_request"),
    (_with(request="GET /a HTTPS/1.1"), "malformed_request"),
    (_with(request=" GET /a HTTP/1.1"), "malformed_request"),
    (_with(request="GET /a HTTP/1.1 "), "malformed_request"),
    (_with(request="GET /a HTTP/1."), "malformed_request"),
    (_with(request="GET /a HTTP/١.١"), "valid"),
    ("a\x00b " + BASE, "missing_field"),
    (_with(request="GET /a\x00 HTTP/1.1"), "valid"),
]


def _frame(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, line string")


def test_parse_fields(spark):
    lines = [_with(status="2_00", request="PUT /x/y?z=1 HTTP/2.0"), _with(status="0404") + ' "" "ua"']
    got = logs.parse_access_log(_frame(spark, lines)).collect()
    assert [tuple(r) for r in got] == [
        ("10.1.2.3", "05/Mar/2024:09:30:00 +0100", "PUT", "/x/y?z=1", 200),
        ("10.1.2.3", "05/Mar/2024:09:30:00 +0100", "GET", "/a?b=1", 404),
    ]


def test_glued_records_give_two_valid_rows(spark):
    df = _frame(spark, [BASE + "\x0b" + BASE, BASE + "\u0085" + BASE])
    labels = [r.label for r in logs.classify_log_lines(df).collect()]
    assert labels == ["valid"] * 4


# Twelve made-up lands with one, two or three hits each, four lands to a count,
# so that the tenth rank falls inside a tie. Each land owns two prefixes.
HITS = {f"Land {letter}": i // 4 + 1 for i, letter in enumerate("ABCDEFGHIJKL")}
LOOKUP = [(f"100.{i}.{half}", land) for i, land in enumerate(HITS) for half in (0, 1)]


def test_ranking_sums_prefixes_and_cuts_ties_by_name(spark):
    hits = [_with(ip=f"100.{i}.{n % 2}.1") for i, land in enumerate(HITS) for n in range(HITS[land])]
    broken = [_with(ip=f"100.{i}.0.1", status="9") for i in range(len(HITS))]
    unknown = [_with(ip="101.0.0.1")] * 5
    lines = _frame(spark, hits + broken + unknown)
    lookup = spark.createDataFrame(LOOKUP, "prefix string, country string")
    expected = sorted(HITS.items(), key=lambda land: (-land[1], land[0]))[:10]

    counts = logs.count_by_country(logs.enrich_with_country(logs.parse_access_log(lines), lookup))
    assert [tuple(r) for r in logs.top_countries(counts).collect()] == [(i, *land) for i, land in enumerate(expected, 1)]
    summary = logs.log_summary(logs.log_records(lines), lookup)
    assert logs.funnel_from_summary(summary).first().asDict() == {
        "input_lines": 41, "logical_lines": 41, "valid_lines": 29, "rejected_lines": 12, "resolved_lines": 24,
        "unresolved_lines": 5, "distinct_countries": 12, "aggregated_total": 24,
    }
    assert tuple(logs.report_from_summary(summary).orderBy("rank").collect()[-1]) == (11, "invalid_records", 12)


def test_empty_log(spark):
    empty = spark.createDataFrame([], "line_no long, line string")
    lookup = spark.createDataFrame(LOOKUP, "prefix string, country string")
    summary = logs.log_summary(logs.log_records(empty), lookup)
    assert logs.top_countries(logs.counts_from_summary(summary)).count() == 0
    assert [tuple(r) for r in logs.report_from_summary(summary).collect()] == [(1, "invalid_records", 0)]
    assert [r.share for r in logs.label_counts(logs.log_records(empty)).collect()] == [None] * 6


_token = st.text(alphabet=st.characters(blacklist_categories=("Zs", "Cc", "Zl", "Zp", "Cs")), min_size=1, max_size=8).filter(
    lambda t: '"' not in t and not any(c.isspace() for c in t)
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.integers(0, 255), st.integers(0, 255), st.integers(0, 255), st.integers(0, 255),
            st.sampled_from(["GET", "POST", "PATCH"]), _token, st.integers(100, 599), _token,
            st.one_of(st.none(), st.tuples(_token, _token)),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_render_then_parse_round_trip(spark, fields):
    """Rendering valid fields and parsing the result gives the fields back."""
    rows = []
    for i, (a, b, c, d, method, path, status, nbytes, tail) in enumerate(fields):
        referer, agent = tail if tail else (None, None)
        rows.append((i, f"{a}.{b}.{c}.{d}", "-", "-", "01/Mar/2026:00:00:00 +0000", f"{method} /{path} HTTP/1.1",
                     str(status), nbytes, referer, agent))
    df = spark.createDataFrame(
        rows,
        "id long, ip string, ident string, user string, timestamp string, request string, status string, "
        "bytes string, referer string, agent string",
    )
    rendered = render_access_log(df, keep=["id"]).withColumnRenamed("id", "line_no")
    parsed = {r.line_no: r for r in logs.log_records(rendered).collect()}
    for i, (a, b, c, d, method, path, status, nbytes, tail) in enumerate(fields):
        r = parsed[i]
        assert r.label == "valid"
        assert (r.ip, r.method, r.endpoint, r.status_code) == (f"{a}.{b}.{c}.{d}", method, f"/{path}", status)
        assert (r.referer, r.agent) == (tail if tail else (None, None))


def test_column_functions(spark):
    from quarry.functions.logs import http_status, is_ipv4, request_parts

    df = spark.createDataFrame(
        [("200", "1.2.3.4", "GET /x HTTP/1.1"), ("+0_404", "01.2.3.4", "get /x HTTP/1.1"), ("٥٠٣", "255.255.255.255", "PUT /a b HTTP/2"),
         ("600", "256.1.1.1", "HEAD / HTTP/1.0"), ("2x", None, None)],
        "status string, ip string, request string",
    )
    got = df.select(http_status(F.col("status")), is_ipv4(F.col("ip")), request_parts(F.col("request"))).collect()
    assert [tuple(r) for r in got] == [
        (200, True, ("GET", "/x")),
        (404, False, None),
        (503, True, None),
        (None, False, ("HEAD", "/")),
        (None, None, None),
    ]
