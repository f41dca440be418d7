"""Access-log rendering, fault injection and synthesis, for load tests.

Every random choice is a hash of ``(seed, row id, field)``, so the same
parameters give the same rows however the work is partitioned, and generation
scales with ``spark.range`` instead of a single-process random stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.logs import FAULT_KINDS, IPV4, PREFIX24
from quarry.sources.workspace import checkpointed

# A rendered line: address, names and time, request, status, and what follows.
_RENDERED = r'(?s)\A(\S+)( \S+ \S+ \[[^\]]+\]) "([^"]*)" (\S+)(.*)\z'


def render_access_log(fields: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Renders log fields as lines.

    ``ip ident user [timestamp] "request" status bytes``, single-spaced, then
    `` "referer" "agent"`` only when both are present. Input columns: ip,
    ident, user, timestamp, request, status, bytes, referer, agent (text).
    """
    head = F.concat_ws(
        " ",
        F.col("ip"),
        F.col("ident"),
        F.col("user"),
        F.concat(F.lit("["), F.col("timestamp"), F.lit("]")),
        F.concat(F.lit('"'), F.col("request"), F.lit('"')),
        F.col("status"),
        F.col("bytes"),
    )
    tail = F.when(
        F.col("referer").isNotNull() & F.col("agent").isNotNull(),
        F.concat(F.lit(' "'), F.col("referer"), F.lit('" "'), F.col("agent"), F.lit('"')),
    ).otherwise(F.lit(""))
    return fields.select(*keep, F.concat(head, tail).alias("line"))


def dense_ids(df: DataFrame, order: Sequence[str], name: str = "id") -> DataFrame:
    """Numbers rows 0..N-1 in ``order`` without funnelling them through one task.

    The rows are range-partitioned and sorted, then checkpointed so the
    partitioning is fixed; each partition's row count gives its offset (one
    row per partition, summed by a window over that tiny table), and a row's
    id is its partition's offset plus its position inside the partition.
    """
    ordered = checkpointed(df.orderBy(*order))
    located = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    # One row per partition: a bounded table, safe to broadcast.
    numbered = located.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return numbered.select((F.col("_off") + local).alias(name), *df.columns)


def fault_quotas(total: int, ratio: tuple[int, int] = (1, 10)) -> dict[str, int]:
    """Faults per kind: ``total * ratio`` rounded half down, split evenly over
    the four kinds, any remainder one each to the earliest kinds."""
    num, den = ratio
    faults = (2 * total * num + den - 1) // (2 * den)
    base, extra = divmod(faults, len(FAULT_KINDS))
    return {kind: base + (1 if i < extra else 0) for i, kind in enumerate(FAULT_KINDS)}


def _pick(seed: int, key: Column, tag: str, n: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(tag)), F.lit(n))


def _coprime_step(total: int) -> int:
    """A multiplier coprime with ``total``, so ``id * step mod total`` permutes ids."""
    step = 2654435761
    while total > 1 and gcd(step, total) != 1:
        step += 2
    return step


def _one_of(index: Column, ways: Sequence[Column]) -> Column:
    return F.get(F.array(*ways), index.cast("int"))


def _broken_line(line: Column, kind: Column, seed: int, key: Column) -> Column:
    """``line`` with the one field broken that ``kind`` names; all else stays.

    Each break goes against one rule of the line's grammar: a line has all its
    fields, an address has four numbers up to 255, a status has only digits,
    and a request has a method in capitals, a path and a protocol version.
    """
    fields = [F.regexp_extract(line, _RENDERED, i) for i in range(1, 6)]
    address, names_and_time, request, status, rest = fields

    # The writer stopped in mid-line, at or before the end of the timestamp.
    words = F.split(F.concat(address, names_and_time), " ", 4)
    torn = F.array_join(F.slice(words, 1, (_pick(seed, key, "torn", 4) + 1).cast("int")), " ")

    at = _pick(seed, key, "octet", 4)
    octets = F.split(address, r"\.")
    too_large = F.transform(octets, lambda x, i: F.when(i == at, (x.cast("int") + 256).cast("string")).otherwise(x))
    bad_address = F.array_join(_one_of(_pick(seed, key, "address", 2), [too_large, F.slice(octets, 1, 3)]), ".")

    letter = F.char(_pick(seed, key, "letter", 26) + ord("a"))
    bad_status = F.overlay(status, letter, F.pmod(F.xxhash64(key), F.length(status)).cast("int") + 1, F.lit(1))

    no_method = F.regexp_replace(request, "^[A-Z]+", "")
    no_version = F.substring_index(request, "HTTP/", 1)
    bad_request = _one_of(_pick(seed, key, "request", 3), [no_method, F.lower(request), no_version])

    def joined(address: Column, request: Column, status: Column) -> Column:
        return F.concat(address, names_and_time, F.lit(' "'), request, F.lit('" '), status, rest)

    missing_field, invalid_ipv4, non_numeric_status, malformed_request = FAULT_KINDS
    return (
        F.when(kind == missing_field, torn)
        .when(kind == invalid_ipv4, joined(bad_address, request, status))
        .when(kind == non_numeric_status, joined(address, request, bad_status))
        .when(kind == malformed_request, joined(address, bad_request, status))
        .otherwise(line)
    )


def inject_log_faults(
    df: DataFrame,
    total: int,
    id_col: str = "id",
    line_col: str = "line",
    seed: int = 7,
    ratio: tuple[int, int] = (1, 10),
) -> DataFrame:
    """Corrupts an exact share of valid, rendered log lines numbered ``0..total-1``.

    Rows map to positions by ``id * step mod total`` (a permutation, so faults
    spread over the whole log); the first positions take the fault quotas in
    kind order. A fault line keeps all but the one field that its kind breaks;
    other lines pass unchanged. Output: ``id, line, injected`` (the kind or ``valid``).
    """
    quotas = fault_quotas(total, ratio)
    step = _coprime_step(total)
    pos = F.expr(f"pmod(CAST({id_col} AS DECIMAL(38, 0)) * {step}, {max(total, 1)})").cast("long")
    bounds, start = [], 0
    for kind in FAULT_KINDS:
        bounds.append((kind, start, start + quotas[kind]))
        start += quotas[kind]
    kind = F.lit("valid")
    for name, lo, hi in reversed(bounds):
        kind = F.when((pos >= lo) & (pos < hi), F.lit(name)).otherwise(kind)

    marked = df.select(id_col, line_col, kind.alias("injected"))
    return marked.select(id_col, _broken_line(F.col(line_col), F.col("injected"), seed, F.col(id_col)).alias(line_col), "injected")


#: Synthesized lines are this many to a second, in order of their ids.
LINES_PER_SECOND = 100
_FIRST_SECOND = datetime(2000, 1, 1)


def _weighted_prefixes(spark: SparkSession, lookup: DataFrame, key: str, weights: Mapping[str, int] | None) -> DataFrame:
    keys = lookup.select(F.col(key).alias("prefix")).where(F.col("prefix").rlike(PREFIX24)).distinct()
    if weights:
        given = spark.createDataFrame([(k, int(w)) for k, w in weights.items() if int(w) > 0], "prefix string, w long")
        keys = keys.join(given, "prefix")
    else:
        keys = keys.withColumn("w", F.lit(1).cast("long"))
    # The lookup is a dimension table, so the running total runs over its rows only.
    running = Window.orderBy("prefix").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return keys.select("prefix", "w", F.sum("w").over(running).alias("hi")).withColumn("lo", F.col("hi") - F.col("w"))


def synthesize_access_log(
    spark: SparkSession,
    lookup: DataFrame,
    total: int,
    seed: int = 42,
    weights: Mapping[str, int] | None = None,
    key: str = "prefix",
) -> DataFrame:
    """A reproducible access log of ``total`` lines: ``id, line``.

    Prefixes are the well-formed /24 keys of ``lookup``, drawn by integer
    ``weights`` (equal by default). A draw is a hash modulo the total weight;
    the matching prefix is found by an equi-join on a coarse bucket of the
    draw followed by a range filter, so no row is compared with every prefix.
    Hosts run 1..254, statuses stay within 100..599 and about three lines in
    four carry a referer and agent. Faults are then injected with exact
    quotas (``inject_log_faults``).
    """
    prefixes = checkpointed(_weighted_prefixes(spark, lookup, key, weights))
    sizes = prefixes.agg(F.sum("w").alias("weight"), F.count(F.lit(1)).alias("n")).first()
    if not sizes.n:
        raise ValueError("the lookup holds no well-formed prefix with a positive weight")
    width = max(1, -(-int(sizes.weight) // int(sizes.n)))
    buckets = prefixes.select(
        "prefix", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width))).alias("_bucket"),
    )
    ident = F.col("id")
    draws = spark.range(total).select(
        "id", _pick(seed, ident, "prefix", int(sizes.weight)).alias("_draw")
    ).withColumn("_bucket", F.floor(F.col("_draw") / width))
    chosen = draws.join(buckets, "_bucket").where((F.col("_draw") >= F.col("lo")) & (F.col("_draw") < F.col("hi")))

    def pick(tag: str, n: int) -> Column:
        return _pick(seed, ident, tag, n)

    def power_of_two(tag: str, n: int) -> Column:
        return F.pow(F.lit(2), pick(tag, n)).cast("long")

    # Low page numbers are asked for most, so counts per page have hot keys.
    page = F.concat(F.lit("/page/"), F.pmod(pick("page", 1 << 20), power_of_two("heat", 20)).cast("string"))
    # One line in eight has any status there is, so that every class occurs.
    status = F.when(pick("odd status", 8) == 0, pick("status", 500) + 100).otherwise(200)
    stamp = F.timestamp_add("SECOND", F.floor(ident / LINES_PER_SECOND), F.lit(_FIRST_SECOND).cast("timestamp_ntz"))
    has_tail = pick("tail", 4) != 0
    fields = chosen.select(
        "id",
        F.concat(F.col("prefix"), F.lit("."), (pick("host", 254) + 1).cast("string")).alias("ip"),
        F.lit("-").alias("ident"),
        F.lit("-").alias("user"),
        F.concat(F.date_format(stamp, "dd/MMM/yyyy:HH:mm:ss"), F.lit(" +0000")).alias("timestamp"),
        F.concat(F.when(pick("write", 10) == 0, "POST ").otherwise("GET "), page, F.lit(" HTTP/1.1")).alias("request"),
        status.cast("string").alias("status"),
        power_of_two("size", 24).cast("string").alias("bytes"),
        F.when(has_tail, F.lit("-")).alias("referer"),
        F.when(has_tail, F.concat(F.lit("load-test/"), pick("agent", 50).cast("string"))).alias("agent"),
    )
    lines = render_access_log(fields, keep=["id"])
    return inject_log_faults(lines, total, seed=seed).select("id", "line")
