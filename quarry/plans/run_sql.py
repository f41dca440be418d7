"""Reference SQL (DuckDB dialect) for the measurement-table jobs, over views
``write_runs`` and ``read_runs``."""

from __future__ import annotations

_WRITE_RUNS = """write_run AS (
    SELECT session_id, lower(format) AS format, run_number,
           min(compression) AS compression, min(row_count) AS row_count, min(input_partitions) AS input_partitions,
           min(write_time_sec) AS write_time_sec, min(part_file_count) AS part_file_count,
           min(size_bytes) AS size_bytes, min(size_mb) AS size_mb, min(output_path) AS output_path
    FROM write_runs GROUP BY session_id, lower(format), run_number)"""

_READ_RUNS = """read_run AS (
    SELECT session_id, lower(format) AS format, run_number,
           min(read_time_sec) AS read_time_sec, min(result_rows) AS result_rows
    FROM read_runs GROUP BY session_id, lower(format), run_number)"""

# The highest-numbered run of each session and format, nulls included.
_LAST_WRITE = """last_run AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id, format ORDER BY run_number DESC) AS rk
        FROM write_run)
    WHERE rk = 1)"""

WRITE_RUN_SUMMARY = f"""WITH {_WRITE_RUNS}, {_LAST_WRITE},
stats AS (
    SELECT session_id, format, count(*) AS official_runs, median(write_time_sec) AS median_write_time_sec,
           min(write_time_sec) AS min_write_time_sec, max(write_time_sec) AS max_write_time_sec
    FROM write_run GROUP BY session_id, format)
SELECT s.session_id, s.format, l.compression, CAST(s.official_runs AS BIGINT) AS official_runs,
       s.median_write_time_sec, s.min_write_time_sec, s.max_write_time_sec,
       s.max_write_time_sec - s.min_write_time_sec AS range_sec,
       l.part_file_count, l.size_bytes, l.size_mb, l.output_path
FROM stats s JOIN last_run l USING (session_id, format)"""

READ_RUN_SUMMARY = f"""WITH {_READ_RUNS}
SELECT session_id, format, CAST(count(*) AS BIGINT) AS official_runs, median(read_time_sec) AS median_read_time_sec
FROM read_run GROUP BY session_id, format"""

WRITE_RUN_CHECKS = f"""WITH {_WRITE_RUNS},
g AS (SELECT session_id, format, count(*) AS runs,
             count(DISTINCT row_count) = 1 AS constant_rows,
             count(DISTINCT input_partitions) = 1 AS constant_partitions,
             bool_and(part_file_count > 0 AND size_bytes > 0) AS nonempty,
             count(DISTINCT size_bytes) = 1 AS size_stable
      FROM write_run GROUP BY session_id, format)
SELECT session_id, format, CAST(runs AS BIGINT) AS runs, constant_rows, constant_partitions, nonempty, size_stable,
       runs = 3 AND constant_rows AND constant_partitions AND coalesce(nonempty, false) AS passed
FROM g"""

READ_RUN_CHECKS = f"""WITH {_READ_RUNS},
g AS (SELECT session_id, count(DISTINCT format) AS formats, count(*) AS runs,
             count(DISTINCT result_rows) AS distinct_result_rows,
             count(*) FILTER (WHERE result_rows = 0) AS zero_result_runs
      FROM read_run GROUP BY session_id)
SELECT session_id, CAST(formats AS BIGINT) AS formats, CAST(runs AS BIGINT) AS runs,
       CAST(distinct_result_rows AS BIGINT) AS distinct_result_rows, CAST(zero_result_runs AS BIGINT) AS zero_result_runs,
       formats = 4 AND runs = 12 AND distinct_result_rows = 1 AND zero_result_runs = 0 AS passed
FROM g"""

STORED_COPY_MANIFEST = f"""WITH {_WRITE_RUNS}, {_LAST_WRITE},
medians AS (SELECT session_id, format, median(write_time_sec) AS median_write_time_sec
            FROM write_run GROUP BY session_id, format)
SELECT l.session_id, l.format, l.compression, l.row_count, l.input_partitions, l.part_file_count, l.size_bytes,
       l.size_mb, m.median_write_time_sec, l.output_path
FROM last_run l JOIN medians m USING (session_id, format)"""

FORMAT_RATIOS_PER_SESSION = f"""WITH {_WRITE_RUNS}, {_READ_RUNS}, {_LAST_WRITE},
sizes AS (SELECT session_id, format, size_bytes AS size FROM last_run),
times AS (SELECT session_id, format, median(read_time_sec) AS t FROM read_run GROUP BY 1, 2),
s AS (SELECT session_id,
             max(size) FILTER (WHERE format = 'csv') AS csv, max(size) FILTER (WHERE format = 'json') AS json,
             max(size) FILTER (WHERE format = 'parquet') AS parquet, max(size) FILTER (WHERE format = 'orc') AS orc
      FROM sizes GROUP BY session_id),
t AS (SELECT session_id,
             max(t) FILTER (WHERE format = 'csv') AS csv, max(t) FILTER (WHERE format = 'json') AS json,
             max(t) FILTER (WHERE format = 'parquet') AS parquet, max(t) FILTER (WHERE format = 'orc') AS orc
      FROM times GROUP BY session_id)
SELECT coalesce(s.session_id, t.session_id) AS session_id,
       CASE WHEN t.parquet <> 0 THEN t.csv / t.parquet END AS parquet_speedup_vs_csv,
       CASE WHEN t.parquet <> 0 THEN t.json / t.parquet END AS parquet_speedup_vs_json,
       CASE WHEN t.orc <> 0 THEN t.csv / t.orc END AS orc_speedup_vs_csv,
       CASE WHEN s.csv <> 0 THEN 1 - s.parquet::DOUBLE / s.csv END AS parquet_size_reduction,
       CASE WHEN s.csv <> 0 THEN 1 - s.orc::DOUBLE / s.csv END AS orc_size_reduction,
       CASE WHEN s.csv <> 0 THEN s.json::DOUBLE / s.csv END AS json_size_factor
FROM s FULL OUTER JOIN t ON s.session_id = t.session_id"""


FINDINGS_PER_TABLE_SIZE = f"""WITH manifest AS ({STORED_COPY_MANIFEST}), wrote AS ({WRITE_RUN_CHECKS}), readable AS ({READ_RUN_CHECKS}),
times AS ({READ_RUN_SUMMARY}),
sound AS (
    SELECT session_id, max(row_count) AS n FROM manifest JOIN wrote USING (session_id, format) JOIN readable USING (session_id)
    WHERE format IN ('csv', 'json', 'parquet', 'orc') AND wrote.passed AND readable.passed
    GROUP BY session_id HAVING count(*) = 4 AND min(row_count) = max(row_count) AND min(row_count) > 0
),
measured AS (
    SELECT session_id, n, format, size_bytes AS size, median_write_time_sec AS w, median_read_time_sec AS r
    FROM sound JOIN manifest USING (session_id) LEFT JOIN times USING (session_id, format)
    WHERE format IN ('csv', 'json', 'parquet', 'orc')
),
best AS (SELECT session_id, min(size) AS size, min(w) AS w, min(r) AS r FROM measured GROUP BY session_id)
SELECT n AS row_count, format, CAST(count(*) AS BIGINT) AS sessions, median(m.size / n) AS bytes_per_row,
       median(m.w) AS write_time_sec, median(m.r) AS read_time_sec,
       CAST(count(*) FILTER (WHERE m.size = best.size) AS BIGINT) AS smallest,
       CAST(count(*) FILTER (WHERE m.w = best.w) AS BIGINT) AS fastest_writes,
       CAST(count(*) FILTER (WHERE m.r = best.r) AS BIGINT) AS fastest_reads
FROM measured m JOIN best USING (session_id) GROUP BY n, format"""
