"""DuckDB SQL for the audit ledger of ingested retail files."""

from tabgrove.sources.csv_lines_sql import PARSED_RETAIL_LINES_SQL

LEDGER_SQL = f"""
SELECT file_name, split, count(*) AS n_lines, count(*) FILTER (status IN ('blank', 'header')) AS n_skipped,
    count(*) FILTER (status = 'ok') AS n_loaded, n_lines - n_skipped - n_loaded AS n_rejected,
    count(DISTINCT item_identifier) AS n_items, sum(item_mrp) AS sum_mrp, sum(item_outlet_sales) AS sum_sales
FROM ({PARSED_RETAIL_LINES_SQL}) GROUP BY file_name, split
"""
