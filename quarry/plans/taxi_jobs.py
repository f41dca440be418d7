"""Taxi-trip audit jobs over ``taxi_trips`` (19 columns, pickup and drop-off
times without time zone)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import profile
from quarry.operators.contracts import check_required_columns, check_schema_drift, schema_equal
from quarry.plans import screening
from quarry.sources.catalog import read_named, table_path
from quarry.sources.files import missing_paths, read_partitioned
from quarry.sources.sinks import write_partitioned
from quarry.sources.workspace import fresh_folder

PICKUP = "tpep_pickup_datetime"
# Columns the audit needs, plus the calendar columns a layout would use.
REQUIRED_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
    "YEAR",
    "MONTH",
)
TAXI_STATS = (
    ("min_pickup", "min", PICKUP),
    ("max_pickup", "max", PICKUP),
    ("distinct_vendors", "count_distinct", "VendorID"),
    ("min_trip_distance", "min", "trip_distance"),
    ("max_trip_distance", "max", "trip_distance"),
    ("avg_trip_distance", "avg", "trip_distance"),
    ("min_total_amount", "min", "total_amount"),
    ("max_total_amount", "max", "total_amount"),
    ("avg_total_amount", "avg", "total_amount"),
)


def trips(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "taxi_trips")


def taxi_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and stored bytes."""
    return profile.table_overview(trips(spark, root), table_path(root, "taxi_trips"))


def taxi_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column."""
    return profile.null_profile(trips(spark, root))


def taxi_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Pickup range, vendors, distance and amount statistics."""
    return profile.column_stats(trips(spark, root), TAXI_STATS)


def taxi_column_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per column."""
    return profile.approx_distinct_profile(trips(spark, root))


def taxi_monthly_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup year and month."""
    return profile.monthly_distribution(trips(spark, root), PICKUP)


def vendor_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Trips per vendor, most frequent first."""
    return profile.value_distribution(trips(spark, root), "VendorID", "count")


def taxi_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Whether each audited column exists, with its type."""
    return check_required_columns(spark, trips(spark, root), REQUIRED_COLUMNS)


def taxi_missingness_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Null passenger counts per vendor and payment type."""
    return profile.missingness_by_flags(
        trips(spark, root), "passenger_count", ["VendorID", "payment_type"], "null_passenger_count"
    )


def write_by_month(df: DataFrame, path: str, ts_col: str = PICKUP) -> None:
    """Writes ``df`` partitioned by the year and month of ``ts_col``."""
    write_partitioned(profile.with_year_month(df, ts_col), path, ("year", "month"))


def partition_rows(spark: SparkSession, path: str, by: Sequence[str] = ("year", "month")) -> DataFrame:
    """Rows stored per partition folder of a partitioned table."""
    return (
        read_partitioned(spark, path)
        .groupBy(*[F.col(c).cast("int").alias(c) for c in by])
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def taxi_write_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Trips written partitioned by pickup year and month; rows per folder."""
    path = f"{fresh_folder(spark, 'taxi_write_by_month')}/trips"
    write_by_month(trips(spark, root), path)
    return partition_rows(spark, path)


def file_checks(spark: SparkSession, files: Sequence[tuple[int, str]]) -> DataFrame:
    """Report rows for a list of ``(key, path)`` files: presence and whether
    each schema equals the first file's."""
    absent = set(missing_paths(spark, [p for _, p in files]))
    present = [(k, p) for k, p in files if p not in absent]
    rows = [("files", str(k), "present", str(p not in absent).lower()) for k, p in files]
    presence = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in screening.REPORT_COLUMNS))
    drift = check_schema_drift(spark, present, "file").select(
        F.lit("schema_drift").alias("section"),
        F.col("file").cast("string").alias("item"),
        F.lit("matches").alias("metric"),
        F.lower(F.col("matches").cast("string")).alias("value"),
    )
    return presence.unionByName(drift)


def screen_trips(spark: SparkSession, df: DataFrame, files: Sequence[tuple[int, str]], stored: Sequence[str]) -> DataFrame:
    """The whole audit of a table of trips that should come from ``files`` and is ``stored`` in those that exist."""
    months = profile.monthly_distribution(df, PICKUP).select(
        F.lit("distribution:pickup_month").alias("section"),
        F.format_string("%04d-%02d", "year", "month").alias("item"),
        F.lit("count").alias("metric"),
        F.col("count").cast("string").alias("value"),
    )
    return screening.screening_report(
        spark,
        df,
        stored,
        REQUIRED_COLUMNS,
        TAXI_STATS,
        [("VendorID", "count")],
        extra=[file_checks(spark, files), months],
    )


def read_months(spark: SparkSession, files: Sequence[tuple[int, str]], schema: StructType) -> DataFrame:
    """Monthly files with differing schemas as one table with the columns and types
    of ``schema``, and the ``file_month`` each row came from. A column that a file
    lacks is null. Fails before reading if files are missing, naming all of them."""
    absent = missing_paths(spark, [path for _, path in files])
    if absent:
        raise FileNotFoundError("missing monthly files: " + ", ".join(absent))

    def typed(month: int, path: str) -> DataFrame:
        own = spark.read.parquet(path)
        columns = [(F.col(f.name) if f.name in own.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        return own.select(*columns, F.lit(month).alias("file_month"))

    return reduce(DataFrame.unionByName, [typed(*file) for file in files])


def load_year(spark: SparkSession, files: Sequence[tuple[int, str]], schema: StructType, year: int, table: str, quarantine: str) -> DataFrame:
    """Loads monthly files into ``table``, partitioned by year and month of pickup,
    with trips of other years set aside in ``quarantine``.

    One row per file: ``month, schema_matches`` (equal to the first file's names,
    order and types), rows read, loaded and quarantined, and null passenger counts
    and airport fees among the loaded ones. Nothing else is changed or dropped.
    """
    trips = read_months(spark, files, schema)
    current = F.coalesce(F.year(PICKUP) == year, F.lit(False))
    write_by_month(trips.where(current).drop("file_month"), table)
    trips.where(~current).drop("file_month").write.parquet(quarantine)
    counted = trips.groupBy(F.col("file_month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(current).alias("rows_loaded"),
        F.count_if(~current).alias("rows_quarantined"),
        F.count_if(current & F.col("passenger_count").isNull()).alias("null_passenger_count"),
        F.count_if(current & F.col("Airport_fee").isNull()).alias("null_airport_fee"),
    )
    schemas = {month: spark.read.parquet(path).schema for month, path in files}
    first = schemas[files[0][0]]
    months = spark.createDataFrame([(m, schema_equal(s, first)) for m, s in schemas.items()], "month int, schema_matches boolean")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted.columns[1:]]
    return months.join(counted, "month", "left").select("month", "schema_matches", *counts)


def screen_months(spark: SparkSession, files: Sequence[tuple[int, str]], schema: StructType) -> DataFrame:
    """The whole audit of a year of monthly files. Missing files and differing
    schemas are rows of the report; the rest of it covers the files that exist."""
    absent = set(missing_paths(spark, [path for _, path in files]))
    present = [(month, path) for month, path in files if path not in absent]
    return screen_trips(spark, read_months(spark, present, schema).drop("file_month"), files, [path for _, path in present])
