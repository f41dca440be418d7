"""Access-log operators: split, classify, parse, enrich, count and rank.

All functions take and return DataFrames and compose with ``DataFrame.transform``.
Raw input is any DataFrame with a text column (``line`` by default); every other
column (for example ``file_name`` and ``line_no``) is carried through.

Plan shape: the text scan, line splitting and parsing are one narrow stage;
the lookup join is a hash join whose strategy Spark picks from the lookup's
measured size (broadcast while it is small, a shuffled join beyond); counts
aggregate partially before the one shuffle, so a hot key (a crawler IP, a
dominant country) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.logs import (
    FAULT_KINDS,
    INVALID_IPV4,
    LABELS,
    MISSING_FIELD,
    VALID,
    field_checks,
    ip_prefix,
    label_of_checks,
    line_parts,
    shape_fields,
    values_of_label,
)
from quarry.functions.text import logical_lines
from quarry.operators.profile import approx_distinct

PARSED_COLUMNS = ("ip", "timestamp", "method", "endpoint", "status_code")
_PARTS = "_parts"


def _carried(df: DataFrame, col: str) -> list[str]:
    return [c for c in df.columns if c != col]


def split_logical_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """One row per logical line of each record, numbered by ``seq`` from 0.

    Records split at every line boundary Python's ``str.splitlines`` knows; one
    trailing boundary adds no line, and an empty or null record stays one row.
    """
    return df.select(*_carried(df, col), F.posexplode(logical_lines(F.col(col))).alias("seq", col))


RECORD_COLUMNS = (
    "label", "ip", "ident", "user", "timestamp", "request", "status", "bytes", "referer", "agent",
    "method", "endpoint", "status_code", "prefix",
)


def log_records(df: DataFrame, col: str = "line") -> DataFrame:
    """Every logical line with its label and all parsed fields.

    Splitting and the one whole-line regular-expression pass run inside a
    single generator, and the label comes out of a second one. A later filter
    on the label stays above both, so Catalyst can't copy the match or the
    field tests into it: each pattern runs once per line.
    Columns: the carried ones, ``seq``, ``col``, then label, ip, ident, user,
    timestamp, request, status, bytes, referer, agent, method, endpoint,
    status_code and prefix (the /24 key when the ip is a valid dotted quad).
    """
    carried = _carried(df, col)
    exploded = df.select(
        *carried,
        F.inline(
            F.transform(
                logical_lines(F.col(col)),
                lambda text, i: F.struct(i.alias("seq"), text.alias(col), line_parts(text).alias(_PARTS)),
            )
        ),
    )
    fields = exploded.select(*carried, "seq", col, *shape_fields(F.col(_PARTS)))
    checked = fields.select("*", *field_checks())
    labelled = checked.select("*", F.inline(F.array(F.struct(label_of_checks().alias("label")))))
    return labelled.select("*", *values_of_label()).select(*carried, "seq", col, *RECORD_COLUMNS)


def classify_log_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """Labels each logical line ``valid`` or with the first failing test."""
    return log_records(df, col).select(*_carried(df, col), "seq", col, "label")


def valid_records(records: DataFrame) -> DataFrame:
    """Keeps the logical lines that parsed."""
    return records.where(F.col("label") == VALID)


def parse_access_log(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Typed records of the valid lines: ip, timestamp, method, endpoint,
    status_code, after any ``keep`` columns. Rejected lines give no row."""
    return valid_records(log_records(df, col)).select(*keep, *PARSED_COLUMNS)


def enrich_with_country(
    records: DataFrame, lookup: DataFrame, key: str = "prefix", value: str = "country"
) -> DataFrame:
    """Adds ``country`` from the /24 lookup; a miss gives null.

    The match is exact (no trimming) and the stored value is kept as is. The
    lookup key is unique, so the row count never changes.
    """
    dim = lookup.select(F.col(key).alias("_prefix"), F.col(value).alias("country"))
    facts = records.withColumn("_prefix", ip_prefix(F.col("ip")))
    return facts.join(dim, "_prefix", "left").select(*records.columns, "country")


def resolved(country: Column) -> Column:
    """A country counts when it is neither null nor the empty string."""
    return country.isNotNull() & (country != "")


def resolved_records(enriched: DataFrame) -> DataFrame:
    """Drops records whose country is null or empty."""
    return enriched.where(resolved(F.col("country")))


def count_by_country(enriched: DataFrame) -> DataFrame:
    """Hits per resolved country: ``country, access_count``."""
    return (
        resolved_records(enriched)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("access_count"))
    )


def top_countries(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` countries by count descending, then name by code point.

    The cut is exact even inside a tie. Spark plans this as a top-k
    (``TakeOrderedAndProject``): no full sort, and only ``n`` rows per task
    travel to the final merge.
    """
    order = [F.col("access_count").desc(), F.col("country").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "country",
        "access_count",
    )


def count_rejects(records: DataFrame) -> DataFrame:
    """One row: ``rejected``, the logical lines not labelled valid."""
    return records.agg(F.count_if(F.col("label") != VALID).cast("long").alias("rejected"))


def _label_count_columns() -> list[Column]:
    return [F.count_if(F.col("label") == lab).alias(lab) for lab in LABELS]


def _stack_labels(df: DataFrame, keys: Sequence[str], total: str) -> DataFrame:
    pairs = ", ".join(f"'{lab}', `{lab}`" for lab in LABELS)
    stacked = df.select(
        *keys, total, F.expr(f"stack({len(LABELS)}, {pairs}) as (label, lines)")
    )
    share = F.when(F.col(total) > 0, F.col("lines") / F.col(total))
    return stacked.select(*keys, "label", F.col("lines").cast("long").alias("lines"), share.alias("share"))


def label_counts(records: DataFrame) -> DataFrame:
    """Six rows, one per label: ``label, lines, share``; absent labels count 0.

    One global aggregate of conditional counts, then a stack: no join against
    a label list and no window.
    """
    counted = records.agg(F.count(F.lit(1)).alias("_total"), *_label_count_columns())
    return _stack_labels(counted, [], "_total")


def label_counts_by_file(records: DataFrame, by: str = "file_name") -> DataFrame:
    """Per file and occurring label: ``lines`` and ``share`` of the file's lines."""
    counted = records.groupBy(by).agg(F.count(F.lit(1)).alias("_total"), *_label_count_columns())
    return _stack_labels(counted, [by], "_total").where(F.col("lines") > 0)


def status_distribution(records: DataFrame) -> DataFrame:
    """Valid records per parsed status code, most frequent first."""
    return (
        valid_records(records)
        .groupBy("status_code")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("records").desc(), F.col("status_code").asc())
    )


def endpoint_distribution(records: DataFrame) -> DataFrame:
    """Valid records per endpoint path (the endpoint up to its first ``?``),
    most requested first, then by path: ``path, records``."""
    path = F.substring_index(F.col("endpoint"), "?", 1)
    return (
        valid_records(records)
        .groupBy(path.alias("path"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("records").desc(), F.col("path").asc())
    )


# Timestamp text of a log line: day/month name/year:hour:minute:second offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Valid records per UTC date and hour of their timestamp (offsets applied):
    ``date, hour, records``; timestamps that do not parse form the null row.

    The hour comes from epoch seconds, so the session time zone plays no part.
    """
    seconds = F.unix_seconds(F.try_to_timestamp(F.col("timestamp"), F.lit(LOG_TIME_FORMAT)))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")
    return (
        valid_records(records)
        .groupBy(day.alias("date"), hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("date").asc_nulls_first(), F.col("hour").asc_nulls_first())
    )


def uncovered_prefixes(records: DataFrame, lookup: DataFrame, key: str = "prefix") -> DataFrame:
    """Sorted distinct /24 prefixes of well-shaped lines with a valid IPv4
    address that have no exactly equal lookup key.

    Lines with a bad status or request still count: only the shape and the
    address have to hold. The distinct runs before the anti join, so the join
    sees one row per prefix however hot the prefix is.
    """
    seen = (
        records.where(~F.col("label").isin(MISSING_FIELD, INVALID_IPV4))
        .select("prefix")
        .distinct()
    )
    dim = lookup.select(F.col(key).alias("prefix"))
    return seen.join(dim, "prefix", "left_anti").orderBy("prefix")


def unique_clients_by_country(enriched: DataFrame) -> DataFrame:
    """Estimated distinct client IPs per resolved country (HLL sketches,
    about 0.8% relative standard error). Sketches merge map-side, so one huge
    country costs one sketch per task, not one row per hit."""
    return resolved_records(enriched).groupBy("country").agg(approx_distinct(F.col("ip")).alias("clients_estimate"))


def totals_by_country(per_prefix: DataFrame, lookup: DataFrame, key: str = "prefix", value: str = "country") -> DataFrame:
    """Sums of every count in ``per_prefix`` (``prefix`` and counts) per resolved
    country, with one row (null country) for all prefixes without one.

    The lookup is joined to counted prefixes, never to single lines.
    """
    counts = [c for c in per_prefix.columns if c != "prefix"]
    dim = lookup.select(F.col(key).alias("prefix"), F.col(value).alias("_country"))
    country = F.when(resolved(F.col("_country")), F.col("_country")).alias("country")
    return per_prefix.join(dim, "prefix", "left").groupBy(country).agg(*[F.sum(c).alias(c) for c in counts])


def log_summary(records: DataFrame, lookup: DataFrame, key: str = "prefix", value: str = "country") -> DataFrame:
    """The whole log in one grouped pass: one row per resolved country plus one
    row (null country) for everything else.

    Columns: ``country``, ``input_lines`` (source rows), ``logical_lines``,
    ``valid_lines`` and ``rejected_lines``. Counting, rejects and the funnel
    all read this small table, so the log is scanned and parsed once. Lines are
    counted per prefix first; rejected ones have none.
    """
    is_valid = F.col("label") == VALID
    per_prefix = records.groupBy(F.when(is_valid, F.col("prefix")).alias("prefix")).agg(
        F.count_if(F.col("seq") == 0).cast("long").alias("input_lines"),
        F.count(F.lit(1)).alias("logical_lines"),
        F.count_if(is_valid).cast("long").alias("valid_lines"),
        F.count_if(~is_valid).cast("long").alias("rejected_lines"),
    )
    return totals_by_country(per_prefix, lookup, key, value)


def counts_from_summary(summary: DataFrame) -> DataFrame:
    """``count_by_country`` read off a ``log_summary``."""
    return summary.where(F.col("country").isNotNull()).select(
        "country", F.col("valid_lines").alias("access_count")
    )


def funnel_from_summary(summary: DataFrame) -> DataFrame:
    """One row: input, logical, valid, rejected, resolved, unresolved lines,
    distinct countries and the aggregated total of the country counts."""
    is_country = F.col("country").isNotNull()
    resolved_lines = F.sum(F.when(is_country, F.col("valid_lines")).otherwise(0))
    return summary.agg(
        F.sum("input_lines").cast("long").alias("input_lines"),
        F.sum("logical_lines").cast("long").alias("logical_lines"),
        F.sum("valid_lines").cast("long").alias("valid_lines"),
        F.sum("rejected_lines").cast("long").alias("rejected_lines"),
        resolved_lines.cast("long").alias("resolved_lines"),
        (F.sum("valid_lines") - resolved_lines).cast("long").alias("unresolved_lines"),
        F.count_if(is_country).cast("long").alias("distinct_countries"),
        F.sum(F.when(is_country, F.col("valid_lines"))).cast("long").alias("aggregated_total"),
    ).fillna(0)


def report_from_summary(summary: DataFrame, n: int = 10) -> DataFrame:
    """Ranked ``rank, country, count`` rows then the ``invalid_records`` row.

    The reject row's rank is one more than the last country's, which is 1
    when no country resolved.
    """
    top = top_countries(counts_from_summary(summary), n).select(
        "rank", "country", F.col("access_count").alias("count")
    )
    tail = summary.agg(
        (F.least(F.lit(n), F.count_if(F.col("country").isNotNull())) + 1).cast("int").alias("rank"),
        F.lit("invalid_records").alias("country"),
        F.coalesce(F.sum("rejected_lines"), F.lit(0)).cast("long").alias("count"),
    )
    return top.unionByName(tail)


def check_label_mix(counts: DataFrame, expected_total: int, expected: Mapping[str, int]) -> DataFrame:
    """Compares a ``label_counts`` table with an expected mix.

    Rows ``check, expected, actual, passed``: ``total``, one per label (absent
    labels expect 0) and ``fault_kinds_present`` (expects all four fault kinds
    to occur at least once).
    """
    def lines_of(label: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("label") == label, F.col("lines"))), F.lit(0))

    wide = counts.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("total"), *[lines_of(lab).alias(lab) for lab in LABELS])
    present = sum((F.when(F.col(k) > 0, 1).otherwise(0) for k in FAULT_KINDS), F.lit(0))
    checks = [("total", expected_total, F.col("total"))]
    checks += [(lab, int(expected.get(lab, 0)), F.col(lab)) for lab in LABELS]
    checks += [("fault_kinds_present", len(FAULT_KINDS), present)]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.lit(exp).cast("long").alias("expected"),
                act.cast("long").alias("actual"),
            )
            for name, exp, act in checks
        ]
    )
    return wide.select(F.inline(rows)).withColumn("passed", F.col("expected") == F.col("actual"))


def check_log_mix(records: DataFrame, expected_total: int, expected: Mapping[str, int]) -> DataFrame:
    """``check_label_mix`` of the records' label counts."""
    return check_label_mix(label_counts(records), expected_total, expected)
