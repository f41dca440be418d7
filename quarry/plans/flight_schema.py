"""Columns of the flights table: raw names in stored order, canonical names,
and the canonical schema."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Raw flight columns in stored order, each with its canonical name.
RAW_TO_CANONICAL = [
    ("YEAR", "Year"), ("MONTH", "Month"), ("DAY", "DAY"), ("DAY_OF_WEEK", "DAY_OF_WEEK"),
    ("AIRLINE", "Carrier"), ("FLIGHT_NUMBER", "FLIGHT_NUMBER"), ("TAIL_NUMBER", "TAIL_NUMBER"),
    ("ORIGIN_AIRPORT", "ORIGIN_AIRPORT"), ("DESTINATION_AIRPORT", "DESTINATION_AIRPORT"),
    ("SCHEDULED_DEPARTURE", "SCHEDULED_DEPARTURE"), ("DEPARTURE_TIME", "DEPARTURE_TIME"),
    ("DEPARTURE_DELAY", "DEPARTURE_DELAY"), ("TAXI_OUT", "TAXI_OUT"), ("WHEELS_OFF", "WHEELS_OFF"),
    ("SCHEDULED_TIME", "SCHEDULED_TIME"), ("ELAPSED_TIME", "ELAPSED_TIME"), ("AIR_TIME", "AIR_TIME"),
    ("DISTANCE", "DISTANCE"), ("WHEELS_ON", "WHEELS_ON"), ("TAXI_IN", "TAXI_IN"),
    ("SCHEDULED_ARRIVAL", "SCHEDULED_ARRIVAL"), ("ARRIVAL_TIME", "ARRIVAL_TIME"),
    ("ARRIVAL_DELAY", "ArrDelay"), ("DIVERTED", "DIVERTED"), ("CANCELLED", "CANCELLED"),
    ("CANCELLATION_REASON", "CANCELLATION_REASON"), ("AIR_SYSTEM_DELAY", "AIR_SYSTEM_DELAY"),
    ("SECURITY_DELAY", "SECURITY_DELAY"), ("AIRLINE_DELAY", "AIRLINE_DELAY"),
    ("LATE_AIRCRAFT_DELAY", "LATE_AIRCRAFT_DELAY"), ("WEATHER_DELAY", "WEATHER_DELAY"),
]
# The text columns; every other flight column is a 32-bit integer.
TEXT_COLUMNS = {"AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLATION_REASON"}

CANONICAL_FLIGHTS_SCHEMA = StructType(
    [
        StructField(canon, StringType() if raw in TEXT_COLUMNS else IntegerType(), True)
        for raw, canon in RAW_TO_CANONICAL
    ]
)
