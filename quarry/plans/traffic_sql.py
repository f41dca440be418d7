"""Reference SQL (DuckDB dialect) for the request, visit and daily-traffic jobs,
over views ``access_log`` and ``ip_prefixes``."""

from __future__ import annotations

from quarry.plans.log_sql import _LOGICAL

_TIME = (
    "^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] "
    "[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)$"
)

_REQUESTS = f"""once AS (SELECT file_name, line_no, min(line) AS line FROM access_log GROUP BY ALL),
{_LOGICAL.replace("FROM access_log", "FROM once")},
requests AS (
    SELECT e.file_name, e.line_no, CAST(e.seq AS INTEGER) AS seq,
           CASE WHEN regexp_matches(ts, '{_TIME}')
                THEN make_timestamp(CAST(epoch(try_strptime(ts, '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) * 1000000) END AS event_time,
           e.ip, country, method, endpoint, status_code,
           CASE WHEN regexp_matches(nbytes, '^[0-9]+$') THEN TRY_CAST(nbytes AS BIGINT) END AS bytes,
           CASE WHEN length(agent_q) >= 2 THEN substr(agent_q, 2, length(agent_q) - 2) END AS user_agent
    FROM enriched e JOIN labelled USING (file_name, line_no, seq)
)"""

CLEAN_REQUESTS = f"WITH {_REQUESTS}\nSELECT * FROM requests"

CLIENT_VISITS = f"""WITH {_REQUESTS},
marked AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS begins
    FROM requests WHERE event_time IS NOT NULL
    WINDOW w AS (PARTITION BY ip, user_agent ORDER BY event_time, file_name, line_no, seq)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY ip, user_agent ORDER BY event_time, file_name, line_no, seq) AS visit FROM marked
)
SELECT ip, user_agent, any_value(country) AS country, min(event_time) AS visit_start, max(event_time) AS visit_end,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS failed_requests,
       first(endpoint ORDER BY event_time, file_name, line_no, seq) AS entry_endpoint,
       last(endpoint ORDER BY event_time, file_name, line_no, seq) AS exit_endpoint
FROM numbered GROUP BY ip, user_agent, visit"""

TRAFFIC_PER_DAY = f"""WITH {_REQUESTS}
SELECT CAST(event_time AS DATE) AS "date", country, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT ip) AS BIGINT) AS clients
FROM requests WHERE event_time IS NOT NULL GROUP BY ALL"""

_DATED = f"""{_REQUESTS},
dated AS (
    SELECT r.*, CASE WHEN length(referer_q) > 2 AND referer_q <> '"-"' THEN substr(referer_q, 2, length(referer_q) - 2) END AS referer
    FROM requests r JOIN labelled USING (file_name, line_no, seq) WHERE event_time IS NOT NULL
)"""

BROKEN_LINKS = f"""WITH {_DATED},
latest AS (
    SELECT endpoint, last(status_code = 404 ORDER BY event_time, file_name, line_no, seq) AS still_missing FROM dated GROUP BY endpoint
)
SELECT endpoint, referer, CAST(count(*) AS BIGINT) AS failed_requests, CAST(count(DISTINCT ip) AS BIGINT) AS clients,
       min(event_time) AS first_failure, max(event_time) AS last_failure, any_value(still_missing) AS still_missing
FROM dated JOIN latest USING (endpoint) WHERE status_code = 404 GROUP BY endpoint, referer"""

BUSIEST_HOURS = f"""WITH {_DATED},
spans AS (
    SELECT ip, event_time, count(*) OVER (
        PARTITION BY ip ORDER BY event_time RANGE BETWEEN CURRENT ROW AND INTERVAL '59 minutes 59 seconds' FOLLOWING) AS held
    FROM dated
),
peaks AS (
    SELECT ip, count(*) AS requests, max(held) AS peak_requests, first(event_time ORDER BY held DESC, event_time) AS peak_start
    FROM spans GROUP BY ip
)
SELECT ip, any_value(country) AS country, CAST(any_value(requests) AS BIGINT) AS requests,
       CAST(any_value(peak_requests) AS BIGINT) AS peak_requests, any_value(peak_start) AS peak_start,
       CAST(count(DISTINCT endpoint) FILTER (WHERE event_time >= peak_start AND event_time < peak_start + INTERVAL 1 HOUR) AS BIGINT) AS peak_endpoints
FROM dated JOIN peaks USING (ip) GROUP BY ip"""

SERVER_INCIDENTS = f"""WITH {_DATED},
placed AS (
    SELECT split_part(file_name, '/', 1) AS server, date_trunc('hour', event_time) AS hour, endpoint, status_code BETWEEN 500 AND 599 AS failed FROM dated
),
hours AS (SELECT server, hour, count(*) AS n, count(*) FILTER (WHERE failed) AS errors FROM placed GROUP BY server, hour),
shares AS (SELECT *, sum(n) OVER (PARTITION BY server) AS all_n, sum(errors) OVER (PARTITION BY server) AS all_errors FROM hours),
failing AS (
    SELECT server, hour, hour - row_number() OVER (PARTITION BY server ORDER BY hour) * INTERVAL 1 HOUR AS incident
    FROM shares WHERE errors >= 2 AND errors * all_n > 2 * all_errors * n
),
per_endpoint AS (
    SELECT server, incident, endpoint, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n, count(*) FILTER (WHERE failed) AS errors
    FROM placed JOIN failing USING (server, hour) GROUP BY server, incident, endpoint
)
SELECT server, min(first_hour) AS incident_start, max(last_hour) + INTERVAL 1 HOUR AS incident_end,
       CAST(sum(n) AS BIGINT) AS requests, CAST(sum(errors) AS BIGINT) AS server_errors,
       first(endpoint ORDER BY errors DESC, endpoint) AS worst_endpoint
FROM per_endpoint GROUP BY server, incident"""
