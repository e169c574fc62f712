"""DuckDB SQL for ingested, merged and corrected passengers."""

from tabgrove.sources.csv_lines_sql import PARSED_PASSENGER_LINES_SQL
from tabgrove.sources.tables_sql import PASSENGERS_SQL

INGESTED_LINES_SQL = (
    f"SELECT * EXCLUDE (file_name, exported_at) FROM ({PARSED_PASSENGER_LINES_SQL})"
)

LATEST_RECORDS_SQL = f"""
SELECT * EXCLUDE (line_id, file_name, exported_at, status), line_id,
    count(*) OVER (PARTITION BY split, passenger_id) AS n_versions
FROM ({PARSED_PASSENGER_LINES_SQL}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY split, passenger_id ORDER BY exported_at DESC, line_id DESC) = 1
"""

MERGED_PASSENGERS_SQL = f"""
WITH held AS ({PASSENGERS_SQL}), newest AS ({LATEST_RECORDS_SQL})
SELECT newest.* EXCLUDE (line_id, n_versions), if(held.split IS NULL, 'inserted', 'updated') AS action, line_id
FROM newest LEFT JOIN held ON held.split = newest.split AND held.passenger_id = newest.passenger_id
UNION ALL
SELECT *, 'kept', NULL FROM held ANTI JOIN newest USING (split, passenger_id)
"""

_ORDER_BY_LATEST = "ORDER BY issued_at DESC, correction_id DESC"
LATEST_CORRECTIONS_SQL = f"""
SELECT passenger_id,
    first(embarked {_ORDER_BY_LATEST}) FILTER (embarked <> '') AS embarked,
    first(fare {_ORDER_BY_LATEST}) FILTER (NOT isnan(fare)) AS fare,
    first(age {_ORDER_BY_LATEST}) FILTER (NOT isnan(age)) AS age,
    first(correction_id {_ORDER_BY_LATEST}) AS last_correction_id, count(*) AS n_corrections
FROM (SELECT DISTINCT * FROM passenger_corrections) GROUP BY passenger_id
"""

CORRECTED_PASSENGERS_SQL = f"""
SELECT split, passenger_id, coalesce(c.embarked, p.embarked) AS embarked, coalesce(c.fare, p.fare) AS fare,
    coalesce(c.age, p.age) AS age, coalesce(n_corrections, 0) AS n_corrections
FROM ({PASSENGERS_SQL}) p LEFT JOIN ({LATEST_CORRECTIONS_SQL}) c USING (passenger_id)
"""
