"""Reference SQL (DuckDB dialect) for the flight jobs, over views ``flights``
and ``carriers``. The tests compare each Spark job with its SQL."""

from __future__ import annotations

from quarry.plans.flight_schema import RAW_TO_CANONICAL, TEXT_COLUMNS

_CANONICAL_SELECT = ", ".join(f'"{raw}" AS "{canon}"' for raw, canon in RAW_TO_CANONICAL)

CANONICAL_FLIGHTS = f"SELECT {_CANONICAL_SELECT} FROM flights"


def nulls_per_column(table: str, columns: list[str]) -> str:
    """``column, null_count, null_percentage`` (half up, 4 decimals) of a table."""
    counts = ", ".join(f'count(*) - count("{c}") AS "{c}"' for c in columns)
    names = ", ".join(f'"{c}"' for c in columns)
    return f"""WITH wide AS (SELECT count(*) AS total_rows, {counts} FROM {table}),
long AS (UNPIVOT wide ON {names} INTO NAME "column" VALUE null_count)
SELECT "column", CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN total_rows > 0 THEN ((null_count * 2000000 + total_rows) // (2 * total_rows)) / 10000.0 END
       AS null_percentage
FROM long ORDER BY null_count DESC, "column\""""


FLIGHT_NULLS_PER_COLUMN = nulls_per_column("flights", [raw for raw, _ in RAW_TO_CANONICAL])

MEAN_DELAY_PER_CARRIER = 'SELECT AIRLINE AS "Carrier", avg(ARRIVAL_DELAY) AS avg_arr_delay FROM flights GROUP BY AIRLINE'

MEAN_DELAY_PER_NAMED_CARRIER = f"""WITH means AS ({MEAN_DELAY_PER_CARRIER})
SELECT m."Carrier", c.carrier_name, m.avg_arr_delay FROM means m LEFT JOIN carriers c ON c.carrier_code = m."Carrier\""""

FIRST_FIVE_FLIGHTS = (
    f"SELECT * FROM ({CANONICAL_FLIGHTS}) ORDER BY "
    + ", ".join(f'"{canon}" ASC NULLS FIRST' for _, canon in RAW_TO_CANONICAL)
    + " LIMIT 5"
)

FLIGHT_CRITICAL_STATS = """SELECT min(YEAR) AS min_year, max(YEAR) AS max_year,
       CAST(count(DISTINCT YEAR) AS BIGINT) AS distinct_years,
       min(MONTH) AS min_month, max(MONTH) AS max_month, CAST(count(DISTINCT MONTH) AS BIGINT) AS distinct_months,
       CAST(count(DISTINCT AIRLINE) AS BIGINT) AS distinct_airlines,
       min(ARRIVAL_DELAY) AS min_arrival_delay, max(ARRIVAL_DELAY) AS max_arrival_delay,
       avg(ARRIVAL_DELAY) AS avg_arrival_delay,
       CAST(count(*) - count(ARRIVAL_DELAY) AS BIGINT) AS null_arrival_delay
FROM flights"""

FLIGHTS_PER_CARRIER = (
    'SELECT AIRLINE, CAST(count(*) AS BIGINT) AS "count" FROM flights GROUP BY AIRLINE '
    'ORDER BY "count" DESC, AIRLINE ASC NULLS FIRST'
)

FLIGHTS_PER_MONTH = 'SELECT MONTH, CAST(count(*) AS BIGINT) AS "count" FROM flights GROUP BY MONTH ORDER BY MONTH NULLS FIRST'

NULL_DELAYS_PER_FLAGS = """WITH g AS (
    SELECT CANCELLED, DIVERTED, count(*) AS total, count(*) - count(ARRIVAL_DELAY) AS nulls
    FROM flights GROUP BY CANCELLED, DIVERTED)
SELECT CANCELLED, DIVERTED, CAST(total AS BIGINT) AS "rows", CAST(nulls AS BIGINT) AS null_arrdelay,
       CASE WHEN sum(nulls) OVER () > 0 THEN nulls / sum(nulls) OVER () END AS share_of_nulls
FROM g"""

REQUIRED_FLIGHT_COLUMNS = """SELECT * FROM (VALUES ('YEAR', true, 'int'), ('MONTH', true, 'int'),
    ('AIRLINE', true, 'string'), ('ARRIVAL_DELAY', true, 'int')) AS t("column", found, data_type)"""

_CANONICAL_ROWS = ", ".join(
    f"({i + 1}, '{canon}', '{'string' if raw in TEXT_COLUMNS else 'int'}')"
    for i, (raw, canon) in enumerate(RAW_TO_CANONICAL)
)

CANONICAL_SCHEMA_MATCH = f"""SELECT CAST(position AS INTEGER) AS position, name AS expected_name, dtype AS expected_type,
       name AS actual_name, dtype AS actual_type, true AS matches
FROM (VALUES {_CANONICAL_ROWS}) AS t(position, name, dtype)"""

FLIGHTS_CONTRACT_REPORT = """WITH m AS (
    SELECT count(*) AS n, min(YEAR) AS min_year, max(YEAR) AS max_year, count(DISTINCT YEAR) AS years,
           min(MONTH) AS min_month, max(MONTH) AS max_month, count(DISTINCT MONTH) AS months,
           count(DISTINCT AIRLINE) AS carriers, count(*) - count(ARRIVAL_DELAY) AS nulls
    FROM flights),
checks("check", expected, actual, ord) AS (
    SELECT 'row_count', n, n, 1 FROM m
    UNION ALL SELECT 'column_count', 31, 31, 2
    UNION ALL SELECT 'min_year', 2025, min_year, 3 FROM m
    UNION ALL SELECT 'max_year', 2025, max_year, 4 FROM m
    UNION ALL SELECT 'distinct_years', 1, years, 5 FROM m
    UNION ALL SELECT 'min_month', 1, min_month, 6 FROM m
    UNION ALL SELECT 'max_month', 12, max_month, 7 FROM m
    UNION ALL SELECT 'distinct_months', 12, months, 8 FROM m
    UNION ALL SELECT 'distinct_carriers', 14, carriers, 9 FROM m
    UNION ALL SELECT 'null_arrdelay', nulls, nulls, 10 FROM m
    UNION ALL SELECT 'arrdelay_numeric', 1, 1, 11)
SELECT "check", CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       coalesce(expected = actual, false) AS passed
FROM checks ORDER BY ord"""

_CARRIER_WS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_CARRIER_WS}+|{_CARRIER_WS}+$', '', 'g')"


CARRIER_LOOKUP_AUDIT = f"""WITH facts AS (SELECT DISTINCT AIRLINE AS code FROM flights WHERE AIRLINE IS NOT NULL),
dims AS (SELECT DISTINCT carrier_code AS code FROM carriers WHERE carrier_code IS NOT NULL),
checks(check_name, actual, ord) AS (
    SELECT 'blank_values', (SELECT count(*) FROM carriers
                            WHERE carrier_name IS NULL OR {_trim('carrier_name')} = ''), 1
    UNION ALL SELECT 'padded_values', (SELECT count(*) FROM carriers
                            WHERE carrier_code <> {_trim('carrier_code')} OR carrier_name <> {_trim('carrier_name')}), 2
    UNION ALL SELECT 'bad_keys', (SELECT count(*) FROM carriers
                            WHERE carrier_code IS NULL OR NOT regexp_matches(carrier_code, '^[A-Z0-9]{{2}}$')), 3
    UNION ALL SELECT 'duplicate_keys', (SELECT count(*) - count(DISTINCT carrier_code) FROM carriers), 4
    UNION ALL SELECT 'unmapped_fact_keys', (SELECT count(*) FROM facts WHERE code NOT IN (SELECT code FROM dims)), 5
    UNION ALL SELECT 'unused_lookup_keys', (SELECT count(*) FROM dims WHERE code NOT IN (SELECT code FROM facts)), 6
)
SELECT check_name AS "check", CAST(0 AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, actual = 0 AS passed
FROM checks ORDER BY ord"""

LOSSLESS_COPIES = """SELECT fmt AS format, CAST(n AS BIGINT) AS rows_written, CAST(n AS BIGINT) AS rows_read, true AS lossless
FROM (VALUES ('csv', 1), ('json', 2), ('parquet', 3), ('orc', 4)) AS f(fmt, ord), (SELECT count(*) AS n FROM flights)
ORDER BY ord"""

RECONCILED_COPIES = """SELECT fmt AS format, CAST(n AS BIGINT) AS row_count, CAST(nulls AS BIGINT) AS null_arrdelay,
       CAST(carriers AS BIGINT) AS carriers, true AS schema_match, true AS aggregates_match, true AS passed
FROM (VALUES ('csv', 1), ('json', 2), ('parquet', 3), ('orc', 4)) AS f(fmt, ord),
     (SELECT count(*) AS n, count(*) - count(ARRIVAL_DELAY) AS nulls, count(DISTINCT AIRLINE) AS carriers FROM flights)
ORDER BY ord"""

_COLUMN_NAMES = [canon for _, canon in RAW_TO_CANONICAL]
_IN_TEXT = {canon for raw, canon in RAW_TO_CANONICAL if raw in TEXT_COLUMNS}

COLUMNS_OF_FAITHFUL_COPIES = f"""WITH canonical AS ({CANONICAL_FLIGHTS}), nulls AS (
{" UNION ALL ".join(f"""SELECT '{c}' AS "column", CAST(count(*) - count("{c}") AS BIGINT) AS n FROM canonical""" for c in _COLUMN_NAMES)})
SELECT format, "column", n AS expected_nulls, n AS null_count, true AS values_match, true AS passed
FROM nulls, (VALUES ('csv'), ('json'), ('parquet'), ('orc')) AS formats(format)"""


def _groups_of(column: str) -> str:
    number = "NULL" if column in _IN_TEXT else f'"{column}"'
    return f"""SELECT '{column}' AS "column", CAST({number} AS BIGINT) AS number, CAST("{column}" AS VARCHAR) AS value, count(*) AS n
FROM canonical GROUP BY "{column}\""""


GROUPS_PER_COLUMN = f"""WITH canonical AS ({CANONICAL_FLIGHTS}), counted AS ({" UNION ALL ".join(map(_groups_of, _COLUMN_NAMES))}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value IS NULL, number, value) AS place FROM counted)
SELECT "column", CAST(count(*) AS BIGINT) AS groups, CAST(min(n) AS BIGINT) AS smallest_group_rows,
       CAST(max(n) AS BIGINT) AS largest_group_rows, max(n) / sum(n) AS largest_share,
       max(value) FILTER (WHERE place = 1) AS hottest_value
FROM ranked GROUP BY "column\""""

MONTHLY_PUNCTUALITY = f"""SELECT "Year", "Month", "Carrier", carrier_name, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE CANCELLED = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE DIVERTED = 1) AS BIGINT) AS diverted,
       count(*) FILTER (WHERE "ArrDelay" < 15) / nullif(count("ArrDelay"), 0) AS on_time_share,
       CAST(coalesce(sum(AIR_SYSTEM_DELAY), 0) AS BIGINT) AS air_system_minutes,
       CAST(coalesce(sum(SECURITY_DELAY), 0) AS BIGINT) AS security_minutes,
       CAST(coalesce(sum(AIRLINE_DELAY), 0) AS BIGINT) AS airline_minutes,
       CAST(coalesce(sum(LATE_AIRCRAFT_DELAY), 0) AS BIGINT) AS late_aircraft_minutes,
       CAST(coalesce(sum(WEATHER_DELAY), 0) AS BIGINT) AS weather_minutes
FROM ({CANONICAL_FLIGHTS}) f LEFT JOIN carriers ON carrier_code = "Carrier"
GROUP BY "Year", "Month", "Carrier", carrier_name"""


def _minutes(clock: str) -> str:
    return f"CASE WHEN {clock} BETWEEN 0 AND 2400 AND {clock} % 100 < 60 THEN {clock} // 100 * 60 + {clock} % 100 END"


def _off_the_clock(planned: str, delay: str, actual: str) -> str:
    return f"coalesce(({_minutes(planned)} + {delay} - {_minutes(actual)}) % 1440 <> 0, true)"


# Each check with the rows it applies to and the rows that break it.
_BROKEN_WHEN = [
    ("weekday", "DAY_OF_WEEK IS NOT NULL AND DAY IS NOT NULL AND MONTH IS NOT NULL AND YEAR IS NOT NULL",
     "coalesce(isodow(try_strptime(format('{:04d}-{:02d}-{:02d}', YEAR, MONTH, DAY), '%Y-%m-%d')) <> DAY_OF_WEEK, true)"),
    ("departure", "SCHEDULED_DEPARTURE + DEPARTURE_DELAY + DEPARTURE_TIME IS NOT NULL",
     _off_the_clock("SCHEDULED_DEPARTURE", "DEPARTURE_DELAY", "DEPARTURE_TIME")),
    ("arrival", "SCHEDULED_ARRIVAL + ARRIVAL_DELAY + ARRIVAL_TIME IS NOT NULL",
     _off_the_clock("SCHEDULED_ARRIVAL", "ARRIVAL_DELAY", "ARRIVAL_TIME")),
    ("elapsed", "TAXI_OUT + AIR_TIME + TAXI_IN + ELAPSED_TIME IS NOT NULL", "TAXI_OUT + AIR_TIME + TAXI_IN <> ELAPSED_TIME"),
    ("causes", "AIR_SYSTEM_DELAY + SECURITY_DELAY + AIRLINE_DELAY + LATE_AIRCRAFT_DELAY + WEATHER_DELAY + ARRIVAL_DELAY IS NOT NULL",
     "AIR_SYSTEM_DELAY + SECURITY_DELAY + AIRLINE_DELAY + LATE_AIRCRAFT_DELAY + WEATHER_DELAY <> ARRIVAL_DELAY"),
    ("missing_delay", "CANCELLED + DIVERTED IS NOT NULL", "(ARRIVAL_DELAY IS NULL) <> (CANCELLED = 1 OR DIVERTED = 1)"),
    ("cancellation", "CANCELLED IS NOT NULL", "(CANCELLATION_REASON IS NOT NULL) <> (CANCELLED = 1)"),
]

CONTRADICTIONS_PER_CHECK = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS "check", CAST(count(*) FILTER (WHERE {applies}) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE ({applies}) AND {broken}) AS BIGINT) AS violations FROM flights"""
    for name, applies, broken in _BROKEN_WHEN
)

_VALUES_PER_MONTH = "\n    UNION ALL ".join(
    f"""SELECT YEAR * 100 + MONTH AS m, '{canon}' AS "column", CAST("{raw}" AS VARCHAR) AS v, count(*) AS n FROM flights GROUP BY ALL"""
    for raw, canon in RAW_TO_CANONICAL if canon not in ("Year", "Month")
)

MONTHLY_DRIFT = f"""WITH counted AS (
    {_VALUES_PER_MONTH}
),
months AS (
    SELECT m, size, lag(m) OVER (ORDER BY m) AS m0, lag(size) OVER (ORDER BY m) AS size0
    FROM (SELECT YEAR * 100 + MONTH AS m, count(*) AS size FROM flights GROUP BY ALL)
),
firsts AS (SELECT "column", v, min(m) AS first_m FROM counted GROUP BY ALL),
fresh AS (SELECT first_m AS m, "column", sum(n) AS n FROM firsts JOIN counted USING ("column", v) WHERE m = first_m GROUP BY ALL),
nulls AS (SELECT m, "column", n FROM counted WHERE v IS NULL),
shares AS (
    SELECT months.m, "column", v, n / size AS now, 0 AS before FROM counted JOIN months USING (m) WHERE m0 IS NOT NULL
    UNION ALL SELECT months.m, "column", v, 0, n / size0 FROM counted JOIN months ON counted.m = m0
),
distances AS (SELECT m, "column", sum(abs(d)) / 2 AS distance FROM (SELECT m, "column", v, sum(now) - sum(before) AS d FROM shares GROUP BY ALL) GROUP BY ALL)
SELECT CAST(m // 100 AS INTEGER) AS "Year", CAST(m % 100 AS INTEGER) AS "Month", "column", coalesce(nulls.n, 0) / size AS null_share,
       coalesce(fresh.n, 0) / size AS new_value_share, distance
FROM distances JOIN months USING (m) LEFT JOIN nulls USING (m, "column") LEFT JOIN fresh USING (m, "column")"""
