"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from quarry.plans import flight_jobs, flight_sql, log_jobs, log_sql, run_jobs, run_sql, taxi_jobs, taxi_sql

from compare import assert_same, duck_over

TABLES = ["access_log", "ip_prefixes", "flights", "carriers", "taxi_trips", "write_runs", "read_runs"]

PAIRS = [
    (log_jobs.classify_log_lines, log_sql.LINE_LABELS),
    (log_jobs.parse_access_log, log_sql.PARSED_RECORDS),
    (log_jobs.count_rejects, log_sql.REJECTED_LINES),
    (log_jobs.label_counts, log_sql.LINES_PER_LABEL),
    (log_jobs.label_counts_by_file, log_sql.LINES_PER_FILE_AND_LABEL),
    (log_jobs.status_distribution, log_sql.RECORDS_PER_STATUS),
    (log_jobs.endpoint_distribution, log_sql.RECORDS_PER_PATH),
    (log_jobs.hourly_traffic, log_sql.RECORDS_PER_UTC_HOUR),
    (log_jobs.enrich_with_country, log_sql.RECORDS_WITH_COUNTRY),
    (log_jobs.count_by_country, log_sql.HITS_PER_COUNTRY),
    (log_jobs.top_countries, log_sql.TOP_TEN_COUNTRIES),
    (log_jobs.country_report, log_sql.COUNTRY_REPORT_ROWS),
    (log_jobs.log_funnel, log_sql.LOG_FUNNEL_ROW),
    (log_jobs.uncovered_prefixes, log_sql.UNCOVERED_PREFIXES),
    (log_jobs.audit_ip_prefixes, log_sql.PREFIX_LOOKUP_AUDIT),
    (log_jobs.render_access_log, log_sql.RENDERED_VALID_LINES),
    (flight_jobs.canonicalize_flights, flight_sql.CANONICAL_FLIGHTS),
    (flight_jobs.flights_contract_check, flight_sql.FLIGHTS_CONTRACT_REPORT),
    (flight_jobs.average_delay_by_carrier, flight_sql.MEAN_DELAY_PER_CARRIER),
    (flight_jobs.average_delay_by_carrier_name, flight_sql.MEAN_DELAY_PER_NAMED_CARRIER),
    (flight_jobs.audit_carrier_lookup, flight_sql.CARRIER_LOOKUP_AUDIT),
    (flight_jobs.preview_flights, flight_sql.FIRST_FIVE_FLIGHTS),
    (flight_jobs.flights_null_profile, flight_sql.FLIGHT_NULLS_PER_COLUMN),
    (flight_jobs.flights_column_stats, flight_sql.FLIGHT_CRITICAL_STATS),
    (flight_jobs.carrier_distribution, flight_sql.FLIGHTS_PER_CARRIER),
    (flight_jobs.month_distribution, flight_sql.FLIGHTS_PER_MONTH),
    (flight_jobs.missingness_by_flags, flight_sql.NULL_DELAYS_PER_FLAGS),
    (flight_jobs.flights_required_columns, flight_sql.REQUIRED_FLIGHT_COLUMNS),
    (flight_jobs.check_canonical_schema, flight_sql.CANONICAL_SCHEMA_MATCH),
    (flight_jobs.convert_table_format, flight_sql.LOSSLESS_COPIES),
    (flight_jobs.reconcile_formats, flight_sql.RECONCILED_COPIES),
    (flight_jobs.reconcile_format_columns, flight_sql.COLUMNS_OF_FAITHFUL_COPIES),
    (flight_jobs.partition_key_audit, flight_sql.GROUPS_PER_COLUMN),
    (flight_jobs.on_time_report, flight_sql.MONTHLY_PUNCTUALITY),
    (run_jobs.summarize_write_runs, run_sql.WRITE_RUN_SUMMARY),
    (run_jobs.summarize_read_runs, run_sql.READ_RUN_SUMMARY),
    (run_jobs.check_write_runs, run_sql.WRITE_RUN_CHECKS),
    (run_jobs.check_read_runs, run_sql.READ_RUN_CHECKS),
    (run_jobs.output_manifest, run_sql.STORED_COPY_MANIFEST),
    (run_jobs.format_ratios, run_sql.FORMAT_RATIOS_PER_SESSION),
    (run_jobs.format_findings, run_sql.FINDINGS_PER_TABLE_SIZE),
    (taxi_jobs.taxi_null_profile, taxi_sql.TAXI_NULLS_PER_COLUMN),
    (taxi_jobs.taxi_column_stats, taxi_sql.TAXI_STATS),
    (taxi_jobs.taxi_monthly_distribution, taxi_sql.TRIPS_PER_PICKUP_MONTH),
    (taxi_jobs.vendor_distribution, taxi_sql.TRIPS_PER_VENDOR),
    (taxi_jobs.taxi_required_columns, taxi_sql.REQUIRED_TAXI_COLUMNS),
    (taxi_jobs.taxi_missingness_by_vendor, taxi_sql.NULL_PASSENGERS_PER_VENDOR_PAYMENT),
    (taxi_jobs.taxi_write_by_month, taxi_sql.TRIPS_PER_YEAR_MONTH_FOLDER),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, root), duck_over(root, TABLES).sql(sql))
