"""Table profiling: renames, null profiles, statistics and distributions.

Every profile is one aggregate over the table (partial aggregation on each
task, one small shuffle), reshaped afterwards with ``stack`` when a row per
column is wanted, so a wide table is still scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.listing import MIB, stored_bytes
from quarry.sources.workspace import checkpointed

# Raw flights column names and their canonical names.
CANONICAL_RENAMES = {"YEAR": "Year", "MONTH": "Month", "AIRLINE": "Carrier", "ARRIVAL_DELAY": "ArrDelay"}


def canonicalize_columns(df: DataFrame, mapping: Mapping[str, str] = CANONICAL_RENAMES) -> DataFrame:
    """Renames columns by exact, case-sensitive name; keeps all rows, columns
    and their order. Fails naming every source column that is absent."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError("missing source columns: " + ", ".join(missing))
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def with_year_month(df: DataFrame, ts_col: str, year: str = "year", month: str = "month") -> DataFrame:
    """Adds calendar year and month of a timestamp as int columns."""
    ts = F.col(ts_col)
    return df.withColumn(year, F.year(ts).cast("int")).withColumn(month, F.month(ts).cast("int"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def rounded_percentage(part: str, whole: str, digits: int = 4) -> Column:
    """100 * part / whole rounded half up to ``digits`` decimals, for count
    columns ``part`` and ``whole``. Exact integer arithmetic, so no binary
    fraction tips a half; null when ``whole`` is 0."""
    scale = 10**digits
    p, w = f"CAST({_quoted(part)} AS DECIMAL(38, 0))", _quoted(whole)
    scaled = F.expr(f"({p} * {200 * scale} + {w}) div ({w} * 2)")
    return F.when(F.col(whole) > 0, scaled / F.lit(float(scale)))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column, null_count, null_percentage`` for every column, highest share
    first, ties by column name; the whole table in one scan."""
    names = list(cols or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(_quoted(n)).isNull()).alias(f"{n}__null_count") for n in names],
    )
    terms = ", ".join(f"'{n}', {_quoted(n + '__null_count')}" for n in names)
    long = wide.select("__rows", F.expr(f"stack({len(names)}, {terms}) as (column, null_count)"))
    return long.select(
        "column",
        F.col("null_count").cast("long").alias("null_count"),
        rounded_percentage("null_count", "__rows").alias("null_percentage"),
    ).orderBy(F.col("null_count").desc(), F.col("column").asc())


def approx_distinct(col: Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values of ``col``.

    A DataSketches HLL sketch over a 64-bit hash of each value: any column
    type works, sketches merge across tasks, and the sketch travels as one
    compact binary buffer. ``lg_k`` 14 gives a relative standard error near
    0.8%, so estimates stay well within 5% of the exact count.
    """
    hashed = F.when(col.isNotNull(), F.xxhash64(col))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)), F.lit(0)).cast("double")


def approx_distinct_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column, distinct_estimate`` for every column, in one scan."""
    names = list(cols or df.columns)
    wide = df.agg(*[approx_distinct(F.col(_quoted(n))).alias(f"{n}__d") for n in names])
    terms = ", ".join(f"'{n}', {_quoted(n + '__d')}" for n in names)
    long = wide.select(F.expr(f"stack({len(names)}, {terms}) as (column, distinct_estimate)"))
    return long.select("column", F.col("distinct_estimate").cast("double").alias("distinct_estimate"))


def value_distribution(df: DataFrame, col: str, order: str = "count") -> DataFrame:
    """Rows per value of ``col`` (null is its own value).

    ``order="count"``: most frequent first, then by value; ``order="key"``: by
    value ascending.
    """
    counted = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if order == "count":
        return counted.orderBy(F.col("count").desc(), F.col(col).asc_nulls_first())
    if order == "key":
        return counted.orderBy(F.col(col).asc_nulls_first())
    raise ValueError(f"order must be 'count' or 'key', not {order!r}")


def monthly_distribution(df: DataFrame, ts_col: str) -> DataFrame:
    """Rows per calendar year and month of ``ts_col``, in calendar order."""
    ts = F.col(ts_col)
    return (
        df.groupBy(F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("year", "month")
    )


def missingness_by_flags(df: DataFrame, col: str, flags: Sequence[str], name: str) -> DataFrame:
    """Per stored combination of ``flags``: rows, nulls in ``col`` and their
    share of all nulls in ``col`` (null when there are none)."""
    grouped = df.groupBy(*flags).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(col).isNull()).cast("long").alias(name),
    )
    # The grouped table has one row per flag combination, so the window
    # total runs over a handful of rows.
    total = F.sum(name).over(Window.partitionBy())
    return grouped.withColumn(
        "share_of_nulls", F.when(total > 0, F.col(name) / total)
    ).orderBy(*[F.col(f).asc_nulls_first() for f in flags])


def table_overview(df: DataFrame, path: str | Sequence[str]) -> DataFrame:
    """One row: ``rows``, ``columns``, ``input_bytes`` and ``input_mb`` of the
    table stored at ``path``. All its data files count, also those without rows."""
    held = stored_bytes(df.sparkSession, path).first().input_bytes
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.lit(held).cast("long").alias("input_bytes"),
        F.lit(held / MIB).alias("input_mb"),
    )


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (all columns ascending, nulls
    first, by default). Planned as a top-k, not a full sort."""
    keys = list(order_by or df.columns)
    return df.orderBy(*[F.col(_quoted(k)).asc_nulls_first() for k in keys]).limit(n)


def average_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Mean of non-null ``value`` per ``key``; null for an all-null group."""
    return df.groupBy(key).agg(F.avg(value).alias(name))


def column_stats(df: DataFrame, specs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row of statistics in one scan.

    ``specs`` holds ``(output name, function, column)`` with function one of
    min, max, avg, count_distinct (exact, nulls ignored), null_count or count
    (all rows; the column isn't used).

    Rows are first grouped by all columns whose distinct values are counted, with
    everything else aggregated per group; all results then come from these saved
    groups. Several distinct counts therefore don't multiply the table's rows.
    That suits columns with few values; for others see ``approx_distinct_profile``.
    """
    keys = list(dict.fromkeys(col for _, fn, col in specs if fn == "count_distinct"))
    partial, merged = [], {}
    for name, fn, col in specs:
        c = F.col(_quoted(col))
        if fn in ("min", "max"):
            fold = F.min if fn == "min" else F.max
            partial.append(fold(c).alias(name))
            merged[name] = fold(name)
        elif fn == "avg":
            partial += [F.sum(c).alias(name), F.count(c).alias(f"{name} rows")]
            merged[name] = F.try_divide(F.sum(name).cast("double"), F.sum(f"{name} rows"))
        elif fn in ("count", "null_count"):
            partial.append((F.count(F.lit(1)) if fn == "count" else F.count_if(c.isNull())).alias(name))
            merged[name] = F.coalesce(F.sum(name), F.lit(0)).cast("long")
        elif fn != "count_distinct":
            raise ValueError(f"unknown statistic {fn!r}")
    number = {key: f"key {i}" for i, key in enumerate(keys)}
    groups = checkpointed(df.groupBy(*[F.col(_quoted(k)).alias(n) for k, n in number.items()]).agg(F.count(F.lit(1)).alias("rows of group"), *partial))
    if keys:
        values = F.array(*[F.struct(F.lit(n).alias("key"), F.col(n).cast("string").alias("value")) for n in number.values()])
        distinct = groups.select(F.inline(values)).distinct().agg(*[F.count_if((F.col("key") == n) & F.col("value").isNotNull()).alias(n) for n in number.values()]).first()
        merged |= {name: F.lit(distinct[number[col]]).cast("long") for name, fn, col in specs if fn == "count_distinct"}
    return groups.agg(*[merged[name].alias(name) for name, _, _ in specs])


_INTEGERS = ("tinyint", "smallint", "int", "bigint")


def partition_key_audit(df: DataFrame) -> DataFrame:
    """How the table would split by each of its columns: ``column, groups,
    smallest_group_rows, largest_group_rows, largest_share, hottest_value``.

    Rows with a null form one group. Of equally large groups the one with the
    smallest value counts as the hottest (integers by number, all else as text by
    code point, null last). An empty table gives 0 groups and nulls.

    All columns are counted in one scan. Each task counts its own values first,
    so a value that most rows share reaches the shuffle as one row per task.
    """
    def entry(name: str, kind: str):
        value = F.col(_quoted(name))
        number = value.cast("long") if kind in _INTEGERS else F.lit(None).cast("long")
        return F.struct(F.lit(name).alias("column"), number.alias("number"), value.cast("string").alias("value"))

    counted = df.select(F.inline(F.array(*[entry(*column) for column in df.dtypes]))).groupBy("column", "number", "value").agg(F.count(F.lit(1)).alias("n"))
    hottest = F.min(F.struct((-F.col("n")).alias("n"), F.col("value").isNull().alias("missing"), "number", "value"))
    found = counted.groupBy("column").agg(F.count(F.lit(1)).alias("groups"), F.min("n").alias("smallest"), F.max("n").alias("largest"), F.sum("n").alias("rows"), hottest.alias("hottest"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    return names.join(found, "column", "left").select(
        "column",
        F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
        F.col("smallest").alias("smallest_group_rows"),
        F.col("largest").alias("largest_group_rows"),
        (F.col("largest") / F.col("rows")).alias("largest_share"),
        F.col("hottest.value").alias("hottest_value"),
    )


def column_digests(df: DataFrame) -> DataFrame:
    """``column, null_count, high, low``: for each column, its nulls and two sums
    that are equal for equal multisets of values, in whatever order.

    The sums add up both halves of a 64-bit hash of every value, nulls and
    repeated ones included. Unequal columns agree in both only by an accident of
    about one in 2**64. One scan; each task adds up its own rows first.
    """
    parts = []
    for i, name in enumerate(df.columns):
        h = F.xxhash64(_quoted(name))
        parts += [F.count_if(F.col(_quoted(name)).isNull()).alias(f"n{i}"), F.sum(F.shiftrightunsigned(h, 32)).alias(f"h{i}"), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"l{i}")]
    # A task's sums fit a bigint for two billion rows; the sums over all tasks are decimals.
    per_task = df.groupBy(F.spark_partition_id().alias("task")).agg(*parts)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"h{i}").alias("h"), F.col(f"l{i}").alias("l")) for i, c in enumerate(df.columns)])
    summed = per_task.select(F.inline(rows)).groupBy("column")
    return summed.agg(F.sum("n").cast("long").alias("null_count"), *[F.sum(F.col(c).cast("decimal(20, 0)")).alias(name) for c, name in (("h", "high"), ("l", "low"))])


def row_digests(df: DataFrame, by: str) -> DataFrame:
    """For each value of ``by``, ``rows`` and four sums (``d0`` to ``d3``) that are equal
    for equal multisets of rows over all other columns, in whatever order.

    The sums add up the halves of two 64-bit hashes of every row, repeated ones
    included. A null differs from every value. Unequal multisets agree in all four only
    by an accident of about one in 2**128. One scan; each task adds up its own rows
    first, so neither rows nor groups of them are moved or held in memory.
    """
    # Hashes skip nulls, so each value comes with whether it is there.
    cells = [x for c in df.columns if c != by for x in (F.col(_quoted(c)).isNull(), F.col(_quoted(c)))]
    hashed = df.select(by, *[F.xxhash64(F.lit(seed), *cells).alias(f"h{seed}") for seed in (0, 1)])
    halves = [half for h in (F.col("h0"), F.col("h1")) for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    # A task's sums fit a bigint for two billion rows; the sums over all tasks are decimals.
    per_task = hashed.groupBy(by, F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows"), *[F.sum(half).alias(f"d{i}") for i, half in enumerate(halves)])
    return per_task.groupBy(by).agg(F.sum("rows").alias("rows"), *[F.sum(F.col(f"d{i}").cast("decimal(20, 0)")).alias(f"d{i}") for i in range(len(halves))])
