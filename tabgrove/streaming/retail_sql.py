"""DuckDB SQL for the output of the retail streams after all input is processed."""

from tabgrove.sources.csv_lines_sql import PARSED_RETAIL_LINES_SQL
from tabgrove.sources.tables_sql import LISTINGS_SQL

DAILY_QUALITY_SQL = f"""
SELECT exported_at::DATE AS export_day, split, count(*) AS n_lines, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status NOT IN ('ok', 'blank', 'header')) AS n_rejected,
    n_ok - count(item_weight) AS n_missing_weight, n_ok - count(outlet_size) AS n_missing_size,
    count(*) FILTER (item_visibility = 0) AS n_zero_visibility
FROM ({PARSED_RETAIL_LINES_SQL}) GROUP BY export_day, split
"""

ITEM_MEANS_SQL = f"""
SELECT item_identifier, count(*) AS n_rows, count(item_weight) AS n_weights, avg(item_weight) AS avg_weight,
    count(item_visibility) AS n_visibilities, avg(item_visibility) AS avg_visibility
FROM ({LISTINGS_SQL}) WHERE split = 'train' GROUP BY item_identifier
"""
