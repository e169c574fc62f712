"""DuckDB reference SQL for schema inference on the raw CSV files."""

from tabgrove.sources.csv_lines_sql import (
    NUMBER_PATTERNS,
    SPLIT_PASSENGER_LINES_SQL,
    SPLIT_RETAIL_LINES_SQL,
)

INFERRED_SCHEMAS_SQL = f"""
WITH lines AS (
    SELECT *, first_value(fields) OVER (PARTITION BY source, file_name ORDER BY line_no, line_id) AS headings
    FROM (
        SELECT 'passenger' AS source, * FROM ({SPLIT_PASSENGER_LINES_SQL})
        UNION ALL SELECT 'retail', * FROM ({SPLIT_RETAIL_LINES_SQL})
    ) WHERE fields IS NOT NULL
),
cells AS (
    SELECT source, file_name, ordinal, nullif(nullif(headings[ordinal], ''), 'NA') AS column_name,
        if(len(fields) = len(headings) AND fields <> headings, nullif(nullif(fields[ordinal], ''), 'NA'), NULL) AS v
    FROM (SELECT *, generate_subscripts(headings, 1)::INT AS ordinal FROM lines)
)
SELECT source, file_name, ordinal, column_name, count(v) AS n_values,
    count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '{NUMBER_PATTERNS["bigint"]}')) AS n_integer,
    count(*) FILTER (regexp_full_match(v, '{NUMBER_PATTERNS["double"]}') AND isfinite(try_cast(v AS DOUBLE))) AS n_numeric,
    CASE n_values WHEN 0 THEN 'string' WHEN n_integer THEN 'bigint' WHEN n_numeric THEN 'double' ELSE 'string' END
        AS inferred_type
FROM cells GROUP BY source, file_name, ordinal, column_name
"""
