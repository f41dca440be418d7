"""Flight-table jobs: canonical names, contract, audit and storage comparison.

The raw ``flights`` table carries ``YEAR, MONTH, AIRLINE, ARRIVAL_DELAY``;
the canonical table renames them ``Year, Month, Carrier, ArrDelay`` and keeps
everything else. ``carriers`` (``carrier_code, carrier_name``) names the
carriers. Jobs that write use fresh folders below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import consistency, profile
from quarry.operators.contracts import (
    audit_lookup,
    check_flights_contract,
    check_required_columns,
    compare_schema,
    load_schema,
    require_passed,
    save_schema,
)
from quarry.plans import screening, storage
from quarry.plans.flight_schema import CANONICAL_FLIGHTS_SCHEMA
from quarry.sources.catalog import read_named, table_path
from quarry.sources.files import FORMATS
from quarry.sources.sinks import materialize, write_table
from quarry.sources.workspace import fresh_folder

# Raw columns the comparison needs.
REQUIRED_RAW_COLUMNS = ("YEAR", "MONTH", "AIRLINE", "ARRIVAL_DELAY")
# Carrier codes: two upper-case ASCII letters or digits.
CARRIER_CODE = r"\A[A-Z0-9]{2}\z"
FLIGHT_STATS = (
    ("min_year", "min", "YEAR"),
    ("max_year", "max", "YEAR"),
    ("distinct_years", "count_distinct", "YEAR"),
    ("min_month", "min", "MONTH"),
    ("max_month", "max", "MONTH"),
    ("distinct_months", "count_distinct", "MONTH"),
    ("distinct_airlines", "count_distinct", "AIRLINE"),
    ("min_arrival_delay", "min", "ARRIVAL_DELAY"),
    ("max_arrival_delay", "max", "ARRIVAL_DELAY"),
    ("avg_arrival_delay", "avg", "ARRIVAL_DELAY"),
    ("null_arrival_delay", "null_count", "ARRIVAL_DELAY"),
)


# Minutes lost per cause, and what the punctuality report calls their sums.
DELAY_CAUSES = {
    "AIR_SYSTEM_DELAY": "air_system_minutes",
    "SECURITY_DELAY": "security_minutes",
    "AIRLINE_DELAY": "airline_minutes",
    "LATE_AIRCRAFT_DELAY": "late_aircraft_minutes",
    "WEATHER_DELAY": "weather_minutes",
}
LATE_MINUTES = 15


def raw_flights(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "flights")


def canonicalize_flights(spark: SparkSession, root: str) -> DataFrame:
    """The flights table under its canonical column names."""
    return profile.canonicalize_columns(raw_flights(spark, root))


def flights_contract_check(spark: SparkSession, root: str, **expected) -> DataFrame:
    """The contract report of the canonical table (expected rows and null
    delays default to the table's own). The report is saved to a fresh folder
    first; then the job fails if any check did."""
    path = fresh_folder(spark, "flights-contract")
    write_table(check_flights_contract(canonicalize_flights(spark, root), **expected), "parquet", path)
    report = spark.read.parquet(path)
    require_passed(report)
    return report


def punctuality(flights: DataFrame) -> DataFrame:
    """Per year, month and carrier: flights, cancelled and diverted ones, the
    share of arrivals less than 15 minutes late (null without arrivals), and the
    minutes lost to each cause. Null flags and null minutes count as none."""
    return flights.groupBy("Year", "Month", "Carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("CANCELLED") == 1).cast("long").alias("cancelled"),
        F.count_if(F.col("DIVERTED") == 1).cast("long").alias("diverted"),
        F.try_divide(F.count_if(F.col("ArrDelay") < LATE_MINUTES), F.count("ArrDelay")).alias("on_time_share"),
        *[F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(name) for column, name in DELAY_CAUSES.items()],
    )


def flight_checks() -> dict[str, tuple[Column, Column]]:
    """What must agree within one raw flight: for each check, the rows it applies to and what must hold."""
    def present(*names: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])

    def adds_up(parts: Sequence[str], total: str) -> tuple[Column, Column]:
        return present(*parts, total), reduce(lambda a, b: a + b, [F.col(p).cast("long") for p in parts]) == F.col(total)

    def on_the_clock(*names: str) -> tuple[Column, Column]:
        return present(*names), consistency.clock_agrees(*[F.col(n) for n in names])

    date = ("YEAR", "MONTH", "DAY", "DAY_OF_WEEK")
    cancelled, diverted = F.col("CANCELLED") == 1, F.col("DIVERTED") == 1
    return {
        "weekday": (present(*date), consistency.falls_on(*[F.col(n) for n in date])),
        "departure": on_the_clock("SCHEDULED_DEPARTURE", "DEPARTURE_DELAY", "DEPARTURE_TIME"),
        "arrival": on_the_clock("SCHEDULED_ARRIVAL", "ARRIVAL_DELAY", "ARRIVAL_TIME"),
        "elapsed": adds_up(("TAXI_OUT", "AIR_TIME", "TAXI_IN"), "ELAPSED_TIME"),
        "causes": adds_up(tuple(DELAY_CAUSES), "ARRIVAL_DELAY"),
        "missing_delay": (present("CANCELLED", "DIVERTED"), F.col("ARRIVAL_DELAY").isNull() == (cancelled | diverted)),
        "cancellation": (present("CANCELLED"), F.col("CANCELLATION_REASON").isNotNull() == cancelled),
    }


def audit_consistency(flights: DataFrame, table: str) -> DataFrame:
    """Counts, for every check of ``flight_checks``, the raw flights it applies to and
    those that break it. Each flight that breaks one is written to the new folder
    ``table``, with the names of its broken checks."""
    checks = flight_checks()
    consistency.with_broken_checks(flights, checks).where(F.size(consistency.BROKEN) > 0).write.parquet(table)
    return consistency.count_broken_checks(flights, checks)


def audit_flight_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Whether the columns of each flight agree; contradictory flights are set aside."""
    return audit_consistency(raw_flights(spark, root), f"{fresh_folder(spark, 'flight-consistency')}/contradictory_flights")


def monthly_value_drift(spark: SparkSession, root: str) -> DataFrame:
    """How the content of each flights column changes from month to month."""
    return consistency.monthly_drift(canonicalize_flights(spark, root))


def average_delay_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival delay per carrier."""
    return storage.carrier_delay_query(canonicalize_flights(spark, root))


def average_delay_by_carrier_name(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival delay per carrier with the carrier's name (null if unknown)."""
    names = read_named(spark, root, "carriers").select(F.col("carrier_code").alias("Carrier"), "carrier_name")
    means = storage.carrier_delay_query(canonicalize_flights(spark, root))
    return means.join(names, "Carrier", "left").select("Carrier", "carrier_name", "avg_arr_delay")


def audit_carrier_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the carrier lookup against the carriers flights use."""
    facts = raw_flights(spark, root).select(F.col("AIRLINE").alias("carrier_code"))
    return audit_lookup(read_named(spark, root, "carriers"), "carrier_code", "carrier_name", facts, CARRIER_CODE)


def preview_flights(spark: SparkSession, root: str) -> DataFrame:
    """The first five canonical rows ordered by every column."""
    return profile.preview_rows(canonicalize_flights(spark, root), 5)


def flights_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per raw column."""
    return profile.null_profile(raw_flights(spark, root))


def flights_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of year, month, carrier and arrival delay."""
    return profile.column_stats(raw_flights(spark, root), FLIGHT_STATS)


def flights_column_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per raw column."""
    return profile.approx_distinct_profile(raw_flights(spark, root))


def carrier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Flights per carrier, most frequent first."""
    return profile.value_distribution(raw_flights(spark, root), "AIRLINE", "count")


def month_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Flights per month in month order."""
    return profile.value_distribution(raw_flights(spark, root), "MONTH", "key")


def missingness_by_flags(spark: SparkSession, root: str) -> DataFrame:
    """Null arrival delays per cancelled and diverted flag combination."""
    return profile.missingness_by_flags(
        canonicalize_flights(spark, root), "ArrDelay", ["CANCELLED", "DIVERTED"], "null_arrdelay"
    )


def flights_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and stored bytes of the raw table."""
    return profile.table_overview(raw_flights(spark, root), table_path(root, "flights"))


def flights_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Whether each column the comparison needs exists, with its type."""
    return check_required_columns(spark, raw_flights(spark, root), REQUIRED_RAW_COLUMNS)


def flights_screening(spark: SparkSession, root: str) -> DataFrame:
    """The whole audit of the raw flights table as one report."""
    return screening.screening_report(
        spark,
        raw_flights(spark, root),
        table_path(root, "flights"),
        REQUIRED_RAW_COLUMNS,
        FLIGHT_STATS,
        [("MONTH", "key"), ("AIRLINE", "count")],
    )


def check_canonical_schema(spark: SparkSession, root: str) -> DataFrame:
    """The canonical table's schema against the stored schema contract."""
    path = f"{fresh_folder(spark, 'schema_contract')}/canonical_schema"
    save_schema(spark, CANONICAL_FLIGHTS_SCHEMA, path)
    contract = load_schema(spark, path)
    return compare_schema(spark, contract, canonicalize_flights(spark, root).schema)


def _checked_canonical(spark: SparkSession, root: str) -> DataFrame:
    canonical = canonicalize_flights(spark, root)
    require_passed(check_flights_contract(canonical))
    return canonical


def store_copies(spark: SparkSession, df: DataFrame, folder: str) -> None:
    """Writes one copy of ``df`` per format below ``folder``, computing ``df``
    once for all four writes."""
    with materialize(df) as kept:
        for fmt in FORMATS:
            write_table(kept, fmt, f"{folder}/{fmt}")


def format_write_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Timed writes of the checked canonical table in every format."""
    canonical = _checked_canonical(spark, root)
    return storage.compare_writes(spark, canonical, fresh_folder(spark, "format_write_benchmark"))


def format_read_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Timed carrier-delay query on every stored copy."""
    folder = fresh_folder(spark, "format_read_benchmark")
    store_copies(spark, _checked_canonical(spark, root), folder)
    return storage.compare_reads(spark, folder, CANONICAL_FLIGHTS_SCHEMA)


def layout_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Three layouts of the Parquet copy, timed and measured."""
    folder = fresh_folder(spark, "layout_benchmark")
    write_table(canonicalize_flights(spark, root), "parquet", f"{folder}/parquet")
    return storage.compare_layouts(spark, f"{folder}/parquet", f"{folder}/layouts")


def convert_table_format(spark: SparkSession, root: str) -> DataFrame:
    """Every format written and proven lossless on read-back."""
    return storage.convert_table_format(
        spark, canonicalize_flights(spark, root), fresh_folder(spark, "convert_table_format")
    )


def reconcile_formats(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the four stored copies with the CSV copy."""
    folder = fresh_folder(spark, "reconcile_formats")
    store_copies(spark, canonicalize_flights(spark, root), folder)
    return storage.reconcile_formats(spark, folder, CANONICAL_FLIGHTS_SCHEMA)


def reconcile_format_columns(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the four stored copies with the canonical table, column by column."""
    folder, canonical = fresh_folder(spark, "reconcile_format_columns"), canonicalize_flights(spark, root)
    store_copies(spark, canonical, folder)
    return storage.reconcile_columns(canonical, storage.stored_copies(spark, folder, CANONICAL_FLIGHTS_SCHEMA))


def partition_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """How flights would split by each column: number and size of the groups, and the hottest value."""
    return profile.partition_key_audit(canonicalize_flights(spark, root))


def on_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly punctuality of every carrier, with the minutes lost to each cause."""
    names = read_named(spark, root, "carriers").select(F.col("carrier_code").alias("Carrier"), "carrier_name")
    return punctuality(canonicalize_flights(spark, root)).join(names, "Carrier", "left").select(
        "Year", "Month", "Carrier", "carrier_name", "flights", "cancelled", "diverted", "on_time_share", *DELAY_CAUSES.values()
    )


def storage_study(spark: SparkSession, root: str) -> DataFrame:
    """The whole storage comparison of the checked canonical table, with all result tables saved."""
    return storage.storage_study(spark, _checked_canonical(spark, root), fresh_folder(spark, "storage_study"), CANONICAL_FLIGHTS_SCHEMA)


def filtered_read_benchmark(spark: SparkSession, root: str, year: int = 2025, month: int = 7) -> DataFrame:
    """What a one-month filter gains on each stored format and layout."""
    folder, canonical = fresh_folder(spark, "filtered_read_benchmark"), canonicalize_flights(spark, root)
    store_copies(spark, canonical, folder)
    layouts = storage.compare_layouts(spark, f"{folder}/parquet", f"{folder}/layouts")
    copies = {fmt: (fmt, f"{folder}/{fmt}") for fmt in FORMATS} | {r.experiment: ("parquet", r.output_path) for r in layouts.collect()}
    where = (F.col("Year") == year) & (F.col("Month") == month)
    return storage.compare_filtered_reads(spark, copies, CANONICAL_FLIGHTS_SCHEMA, where, folder)


def codec_benchmark(spark: SparkSession, root: str, input_partitions: int = 16) -> DataFrame:
    """The checked canonical table in every format, with and without compression, timed and measured."""
    return storage.compare_codecs(spark, _checked_canonical(spark, root), fresh_folder(spark, "codec_benchmark"), input_partitions=input_partitions)
