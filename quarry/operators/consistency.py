"""Checks that columns agree with each other, and that their content stays the
same from month to month. Null counts and schemas can't show either."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.workspace import checkpointed

BROKEN = "broken_checks"


def minute_of_day(clock: Column) -> Column:
    """Minutes since midnight of a clock time written hhmm, from 0 to 2400; null if it isn't one."""
    return F.when(clock.between(0, 2400) & (clock % 100 < 60), F.floor(clock / 100) * 60 + clock % 100)


def clock_agrees(planned: Column, delay: Column, actual: Column) -> Column:
    """Whether ``planned`` plus ``delay`` minutes is ``actual``, round the clock."""
    late = minute_of_day(planned) + delay.cast("long") - minute_of_day(actual)
    return F.coalesce(F.pmod(late, F.lit(1440)) == 0, F.lit(False))


def falls_on(year: Column, month: Column, day: Column, weekday: Column) -> Column:
    """Whether the date exists and is that day of the week (1 is Monday)."""
    first = F.make_date(F.when(year.between(1, 9999), year), F.when(month.between(1, 12), month), F.lit(1))
    date = F.date_add(first, F.when(day.between(1, 31), day - 1))
    return F.coalesce((F.month(date) == month) & (F.weekday(date) + 1 == weekday), F.lit(False))


def with_broken_checks(df: DataFrame, checks: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """``df`` with ``broken_checks``, the names of the checks that each row breaks.

    A check is a pair of conditions: whether it applies to the row, and whether the
    row keeps it. A null counts as no.
    """
    broken = [F.when(_yes(applies) & ~_yes(holds), F.lit(name)) for name, (applies, holds) in checks.items()]
    return df.withColumn(BROKEN, F.array_compact(F.array(*broken)))


def count_broken_checks(df: DataFrame, checks: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """``check, rows_checked, violations`` for every check, in one scan of the columns they name."""
    counts = df.agg(*[
        F.struct(
            F.lit(name).alias("check"),
            F.count_if(_yes(applies)).cast("long").alias("rows_checked"),
            F.count_if(_yes(applies) & ~_yes(holds)).cast("long").alias("violations"),
        ).alias(f"c{i}")
        for i, (name, (applies, holds)) in enumerate(checks.items())
    ])
    return counts.select(F.inline(F.array(*counts.columns)))


def _yes(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def monthly_drift(df: DataFrame, year: str = "Year", month: str = "Month") -> DataFrame:
    """How the content of every other column changes from one month to the next.

    One row per column and month but the first, compared with the month before it
    in the table: ``null_share``; ``new_value_share``, the share of rows with a value
    that no earlier month has; and ``distance``, half the sum of the differences
    between the shares of each value (null is one), from 0 for equal content to 1
    for nothing in common. Rows without a year or a month take no part.

    The table is scanned once and reduced to counts per column, value and month.
    The distance is one less the overlap of both months, added up in whole numbers.
    """
    dated = df.where(F.col(year).isNotNull() & F.col(month).isNotNull())
    columns = [c for c in df.columns if c not in (year, month)]
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
    when = [F.col(year).alias("year"), F.col(month).alias("month")]
    counted = checkpointed(dated.select(*when, F.inline(cells)).groupBy("year", "month", "column", "value").agg(F.count(F.lit(1)).alias("n")))

    in_order = Window.orderBy("year", "month")  # over one row per month
    sizes = counted.where(F.col("column") == columns[0]).groupBy("year", "month").agg(F.sum("n").alias("rows"))
    months = sizes.select("*", F.row_number().over(in_order).alias("place"), F.lag("rows").over(in_order).alias("rows_before"))

    same_value = Window.partitionBy("column", "value").orderBy("place")  # at most one row per month

    def times(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(18, 0)") * F.col(b).cast("decimal(18, 0)")

    compared = counted.join(months, ["year", "month"]).select(
        "*",
        F.when(F.lag("place").over(same_value) == F.col("place") - 1, F.lag("n").over(same_value)).alias("n_before"),
        F.lag("place").over(same_value).isNull().alias("new"),
    )
    overlap = F.when(F.col("n_before").isNotNull(), F.least(times("n", "rows_before"), times("n_before", "rows"))).otherwise(0)
    summed = compared.where("place > 1").groupBy("year", "month", "column", "rows", "rows_before").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("new"), F.col("n")).otherwise(0)).alias("fresh"),
        F.sum(overlap).alias("overlap"),
    )
    whole = times("rows", "rows_before")
    return summed.select(
        F.col("year").alias(year),
        F.col("month").alias(month),
        "column",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
        (F.col("fresh") / F.col("rows")).alias("new_value_share"),
        ((whole - F.col("overlap")).cast("double") / whole.cast("double")).alias("distance"),
    )
