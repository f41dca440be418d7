"""Reference SQL (DuckDB dialect, RE2 regular expressions) for the access-log
jobs, over views ``access_log`` and ``ip_prefixes``. The tests run these next
to the Spark jobs and compare results row for row.
"""

from __future__ import annotations

from quarry.functions.text import digit_translation

# Python's str.isspace() set and str.splitlines() boundaries, in RE2 syntax.
_WS_CHARS = r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_WS = f"[{_WS_CHARS}]"
_NWS = f"[^{_WS_CHARS}]"
_BREAK = r"(\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}])"
_SHAPE = (
    rf"^{_WS}*({_NWS}+){_WS}+({_NWS}+){_WS}+({_NWS}+){_WS}+\[([^\]]+)\]{_WS}+"
    rf'"([^"]*)"{_WS}+({_NWS}+){_WS}+({_NWS}+)(?:{_WS}+("[^"]*"){_WS}+("[^"]*"))?{_WS}*$'
)
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
_PREFIX = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}$"
_STATUS = r"^[+-]?\p{Nd}(_?\p{Nd})*$"
_REQUEST = rf"^[A-Z]+{_WS}+{_NWS}+{_WS}+HTTP/\p{{Nd}}+(\.\p{{Nd}}+)?$"
_FROM, _TO = digit_translation()

_LOGICAL = f"""
logical AS (
    SELECT file_name, line_no,
           unnest(generate_series(0, len(parts) - 1)) AS seq,
           unnest(parts) AS line
    FROM (
        SELECT file_name, line_no,
               CASE WHEN line IS NULL THEN [NULL::VARCHAR]
                    ELSE regexp_split_to_array(regexp_replace(line, '{_BREAK}$', ''), '{_BREAK}')
               END AS parts
        FROM access_log
    )
),
fields AS (
    SELECT file_name, line_no, seq, line,
           line IS NOT NULL AND regexp_matches(line, '{_SHAPE}') AS shaped,
           regexp_extract(line, '{_SHAPE}', 1) AS ip,
           regexp_extract(line, '{_SHAPE}', 2) AS ident,
           regexp_extract(line, '{_SHAPE}', 3) AS usr,
           regexp_extract(line, '{_SHAPE}', 4) AS ts,
           regexp_extract(line, '{_SHAPE}', 5) AS request,
           regexp_extract(line, '{_SHAPE}', 6) AS status,
           regexp_extract(line, '{_SHAPE}', 7) AS nbytes,
           regexp_extract(line, '{_SHAPE}', 8) AS referer_q,
           regexp_extract(line, '{_SHAPE}', 9) AS agent_q
    FROM logical
),
labelled AS (
    SELECT *,
           CASE WHEN NOT shaped THEN 'missing_field'
                WHEN NOT regexp_matches(ip, '{_IPV4}') THEN 'invalid_ipv4'
                WHEN NOT regexp_matches(status, '{_STATUS}') THEN 'non_numeric_status'
                WHEN starts_with(status, '-') OR length(magnitude) <> 3
                     OR magnitude < '100' OR magnitude > '599' THEN 'status_out_of_range'
                WHEN NOT regexp_matches(request, '{_REQUEST}') THEN 'malformed_request'
                ELSE 'valid'
           END AS label
    FROM (
        SELECT *,
               regexp_replace(translate(regexp_replace(status, '[+_-]', '', 'g'), '{_FROM}', '{_TO}'),
                              '^0+([0-9])', '\\1') AS magnitude
        FROM fields
    )
),
records AS (
    SELECT file_name, line_no, seq, ip,
           ts AS "timestamp",
           regexp_extract(request, '^([A-Z]+)', 1) AS method,
           regexp_extract(request, '^[A-Z]+{_WS}+({_NWS}+)', 1) AS endpoint,
           CAST(magnitude AS INTEGER) AS status_code,
           regexp_extract(ip, '^(.*)\\.', 1) AS prefix
    FROM labelled WHERE label = 'valid'
),
enriched AS (
    SELECT r.*, p.country FROM records r LEFT JOIN ip_prefixes p ON p.prefix = r.prefix
)"""

_LABELS = """
labels(label, ord) AS (VALUES ('valid', 1), ('missing_field', 2), ('invalid_ipv4', 3),
    ('non_numeric_status', 4), ('status_out_of_range', 5), ('malformed_request', 6))"""

LINE_LABELS = f"WITH {_LOGICAL}\nSELECT file_name, line_no, CAST(seq AS INTEGER) AS seq, line, label FROM labelled"

PARSED_RECORDS = f'WITH {_LOGICAL}\nSELECT ip, "timestamp", method, endpoint, status_code FROM records'

PARSED_RECORDS_WITH_SOURCE = (
    f'WITH {_LOGICAL}\nSELECT file_name, line_no, ip, "timestamp", method, endpoint, status_code FROM records'
)

REJECTED_LINES = f"WITH {_LOGICAL}\nSELECT CAST(count(*) FILTER (WHERE label <> 'valid') AS BIGINT) AS rejected FROM labelled"

LINES_PER_LABEL = f"""WITH {_LOGICAL}, {_LABELS},
counted AS (SELECT label, count(*) AS n FROM labelled GROUP BY label),
total AS (SELECT count(*) AS t FROM labelled)
SELECT l.label, CAST(coalesce(c.n, 0) AS BIGINT) AS lines,
       CASE WHEN t > 0 THEN coalesce(c.n, 0) / t END AS share
FROM labels l LEFT JOIN counted c USING (label), total
ORDER BY l.ord"""

LINES_PER_FILE_AND_LABEL = f"""WITH {_LOGICAL}
SELECT file_name, label, CAST(count(*) AS BIGINT) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM labelled GROUP BY file_name, label"""

RECORDS_PER_STATUS = f"""WITH {_LOGICAL}
SELECT status_code, CAST(count(*) AS BIGINT) AS records FROM records
GROUP BY status_code ORDER BY records DESC, status_code"""

RECORDS_WITH_COUNTRY = f'WITH {_LOGICAL}\nSELECT ip, "timestamp", method, endpoint, status_code, country FROM enriched'

HITS_PER_COUNTRY = f"""WITH {_LOGICAL}
SELECT country, CAST(count(*) AS BIGINT) AS access_count FROM enriched
WHERE country IS NOT NULL AND country <> '' GROUP BY country"""

TOP_TEN_COUNTRIES = f"""WITH {_LOGICAL},
counts AS (SELECT country, count(*) AS access_count FROM enriched
           WHERE country IS NOT NULL AND country <> '' GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY access_count DESC, country) AS INTEGER) AS rank,
       country, CAST(access_count AS BIGINT) AS access_count
FROM counts ORDER BY access_count DESC, country LIMIT 10"""

COUNTRY_REPORT_ROWS = f"""WITH {_LOGICAL},
counts AS (SELECT country, count(*) AS access_count FROM enriched
           WHERE country IS NOT NULL AND country <> '' GROUP BY country),
top AS (SELECT CAST(row_number() OVER (ORDER BY access_count DESC, country) AS INTEGER) AS rank,
               country, CAST(access_count AS BIGINT) AS count
        FROM counts ORDER BY access_count DESC, country LIMIT 10)
SELECT rank, country, count FROM top
UNION ALL
SELECT CAST((SELECT count(*) FROM top) + 1 AS INTEGER), 'invalid_records',
       CAST((SELECT count(*) FROM labelled WHERE label <> 'valid') AS BIGINT)
ORDER BY rank"""

LOG_FUNNEL_ROW = f"""WITH {_LOGICAL},
resolved AS (SELECT * FROM enriched WHERE country IS NOT NULL AND country <> '')
SELECT CAST((SELECT count(*) FROM access_log) AS BIGINT) AS input_lines,
       CAST((SELECT count(*) FROM labelled) AS BIGINT) AS logical_lines,
       CAST((SELECT count(*) FROM labelled WHERE label = 'valid') AS BIGINT) AS valid_lines,
       CAST((SELECT count(*) FROM labelled WHERE label <> 'valid') AS BIGINT) AS rejected_lines,
       CAST((SELECT count(*) FROM resolved) AS BIGINT) AS resolved_lines,
       CAST((SELECT count(*) FROM enriched) - (SELECT count(*) FROM resolved) AS BIGINT) AS unresolved_lines,
       CAST((SELECT count(DISTINCT country) FROM resolved) AS BIGINT) AS distinct_countries,
       CAST((SELECT count(*) FROM resolved) AS BIGINT) AS aggregated_total"""

UNCOVERED_PREFIXES = f"""WITH {_LOGICAL}
SELECT DISTINCT regexp_extract(ip, '^(.*)\\.', 1) AS prefix FROM labelled
WHERE label NOT IN ('missing_field', 'invalid_ipv4')
  AND regexp_extract(ip, '^(.*)\\.', 1) NOT IN (SELECT prefix FROM ip_prefixes WHERE prefix IS NOT NULL)
ORDER BY prefix"""



def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


PREFIX_LOOKUP_AUDIT = f"""WITH {_LOGICAL},
facts AS (SELECT DISTINCT prefix FROM records),
dims AS (SELECT DISTINCT prefix FROM ip_prefixes WHERE prefix IS NOT NULL),
checks(check_name, actual, ord) AS (
    SELECT 'blank_values', (SELECT count(*) FROM ip_prefixes
                            WHERE country IS NULL OR {_trim('country')} = ''), 1
    UNION ALL SELECT 'padded_values', (SELECT count(*) FROM ip_prefixes
                            WHERE prefix <> {_trim('prefix')} OR country <> {_trim('country')}), 2
    UNION ALL SELECT 'bad_keys', (SELECT count(*) FROM ip_prefixes
                            WHERE prefix IS NULL OR NOT regexp_matches(prefix, '{_PREFIX}')), 3
    UNION ALL SELECT 'duplicate_keys', (SELECT count(*) - count(DISTINCT prefix) FROM ip_prefixes), 4
    UNION ALL SELECT 'unmapped_fact_keys', (SELECT count(*) FROM facts WHERE prefix NOT IN (SELECT prefix FROM dims)), 5
    UNION ALL SELECT 'unused_lookup_keys', (SELECT count(*) FROM dims WHERE prefix NOT IN (SELECT prefix FROM facts)), 6
)
SELECT check_name AS "check", CAST(0 AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, actual = 0 AS passed
FROM checks ORDER BY ord"""

RENDERED_VALID_LINES = f"""WITH {_LOGICAL}
SELECT file_name, line_no, CAST(seq AS INTEGER) AS seq,
       concat_ws(' ', ip, ident, usr, '[' || ts || ']', '"' || request || '"', status, nbytes)
       || CASE WHEN length(referer_q) >= 2 AND length(agent_q) >= 2 THEN ' ' || referer_q || ' ' || agent_q ELSE '' END
       AS line
FROM labelled WHERE label = 'valid'"""

RECORDS_PER_PATH = f"""WITH {_LOGICAL}
SELECT split_part(endpoint, '?', 1) AS path, CAST(count(*) AS BIGINT) AS records FROM records
GROUP BY 1 ORDER BY records DESC, path"""

RECORDS_PER_UTC_HOUR = f"""WITH {_LOGICAL},
stamped AS (SELECT epoch(try_strptime("timestamp", '%d/%b/%Y:%H:%M:%S %z')) AS s FROM records)
SELECT CAST(DATE '1970-01-01' + CAST(floor(s / 86400) AS INTEGER) AS DATE) AS "date",
       CAST(floor((s - floor(s / 86400) * 86400) / 3600) AS INTEGER) AS "hour",
       CAST(count(*) AS BIGINT) AS records
FROM stamped GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
