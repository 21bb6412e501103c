"""Reference SQL for the CSV export checks, run against the table of raw export lines."""

from loopwatch.plans.fragments_sql import finite_or_null

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_LINE_PATTERN = f"'^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}$'"

_PARSED_RECORDS = rf"""
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, {_LINE_PATTERN}) THEN list_transform(
        [regexp_extract(line, {_LINE_PATTERN}, 1), regexp_extract(line, {_LINE_PATTERN}, 2), regexp_extract(line, {_LINE_PATTERN}, 3)],
        lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
    FROM export_lines
), headers AS (
    SELECT file_name, fields AS header FROM lines
    WHERE line_no = 1 AND list_sort(fields) = ['Timestamp', 'Value', 'Variable']
)
SELECT file_name, line_no, header IS NOT NULL AS header_ok, line_no <> 1 AND line <> '' AS is_data,
       fields[list_position(header, 'Timestamp')] AS time_text,
       fields[list_position(header, 'Variable')] AS variable_text,
       fields[list_position(header, 'Value')] AS value_text,
       NOT coalesce(regexp_full_match(time_text, '\d{{1,14}}')
                    AND regexp_full_match(value_text, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false) AS is_bad
FROM lines LEFT JOIN headers USING (file_name)
"""

VALIDATE_CSV_EXPORTS = f"""
SELECT *, coalesce(n_bad = 0, false) AS accepted
FROM (SELECT file_name, header_ok, count(*) FILTER (is_data) AS n_lines,
             CASE WHEN header_ok THEN count(*) FILTER (is_data AND is_bad) END AS n_bad,
             min(line_no) FILTER (header_ok AND is_data AND is_bad) AS first_bad_line
      FROM ({_PARSED_RECORDS}) GROUP BY file_name, header_ok)
"""

ACCEPTED_LINES = f"""
SELECT file_name, line_no, TRY_CAST(time_text AS BIGINT) AS epoch_ms, nullif(variable_text, '') AS variable,
       {finite_or_null("TRY_CAST(value_text AS DOUBLE)")} AS value
FROM ({_PARSED_RECORDS}) WHERE is_data QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_name)
"""

PIVOT_DUPLICATE_KEYS = f"""
SELECT file_name, epoch_ms, variable, count(*) AS n_lines, count(DISTINCT value) AS n_values, min(line_no) AS first_line
FROM ({ACCEPTED_LINES}) WHERE variable IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""
