"""Reference SQL (DuckDB dialect) for the taxi audit jobs, over view ``taxi_trips``."""

from __future__ import annotations

from quarry.plans.flight_sql import nulls_per_column

_TAXI_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
]

TAXI_NULLS_PER_COLUMN = nulls_per_column("taxi_trips", _TAXI_COLUMNS)

TAXI_STATS = """SELECT min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       CAST(count(DISTINCT VendorID) AS BIGINT) AS distinct_vendors,
       min(trip_distance) AS min_trip_distance, max(trip_distance) AS max_trip_distance,
       avg(trip_distance) AS avg_trip_distance,
       min(total_amount) AS min_total_amount, max(total_amount) AS max_total_amount,
       avg(total_amount) AS avg_total_amount
FROM taxi_trips"""

TRIPS_PER_PICKUP_MONTH = """SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS "year",
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS "month", CAST(count(*) AS BIGINT) AS "count"
FROM taxi_trips GROUP BY 1, 2 ORDER BY 1, 2"""

TRIPS_PER_VENDOR = (
    'SELECT VendorID, CAST(count(*) AS BIGINT) AS "count" FROM taxi_trips GROUP BY VendorID '
    'ORDER BY "count" DESC, VendorID NULLS FIRST'
)

REQUIRED_TAXI_COLUMNS = """SELECT * FROM (VALUES ('VendorID', true, 'int'), ('tpep_pickup_datetime', true, 'timestamp_ntz'),
    ('tpep_dropoff_datetime', true, 'timestamp_ntz'), ('trip_distance', true, 'double'),
    ('total_amount', true, 'double'), ('YEAR', false, NULL), ('MONTH', false, NULL)) AS t("column", found, data_type)"""

NULL_PASSENGERS_PER_VENDOR_PAYMENT = """WITH g AS (
    SELECT VendorID, payment_type, count(*) AS total, count(*) - count(passenger_count) AS nulls
    FROM taxi_trips GROUP BY VendorID, payment_type)
SELECT VendorID, payment_type, CAST(total AS BIGINT) AS "rows", CAST(nulls AS BIGINT) AS null_passenger_count,
       CASE WHEN sum(nulls) OVER () > 0 THEN nulls / sum(nulls) OVER () END AS share_of_nulls
FROM g"""

TRIPS_PER_YEAR_MONTH_FOLDER = """SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS "year",
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS "month", CAST(count(*) AS BIGINT) AS "rows"
FROM taxi_trips GROUP BY 1, 2"""
