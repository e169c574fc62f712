"""DuckDB SQL for profiling the retail tables."""

from tabgrove.sources.schemas import RETAIL_TRAIN_LAYOUT
from tabgrove.sources.tables_sql import LISTINGS_SQL

_FIELDS = RETAIL_TRAIN_LAYOUT.without("row_id").fields

MISSING_AND_DISTINCT_SQL = f"WITH l AS ({LISTINGS_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
        count(DISTINCT {name}) + least(n_missing, 1) AS n_distinct FROM l"""
    for name, _, _ in _FIELDS
)

VALUE_FREQUENCIES_SQL = f"WITH l AS ({LISTINGS_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name if dtype == "string" else "NULL"}::TEXT AS text_value,
        {"NULL" if dtype == "string" else name}::DOUBLE AS number_value, count(*) AS n
        FROM l WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name, dtype, _ in _FIELDS
)

GROUP_MODES_SQL = f"""
WITH pairs AS (
    SELECT place, unnest(['outlet_size', 'item_fat_content']) AS column_name,
        unnest([outlet_type, item_identifier]) AS group_key, unnest([outlet_size, item_fat_content]) AS v
    FROM (SELECT *, row_number() OVER (ORDER BY split DESC, row_id) AS place FROM ({LISTINGS_SQL}))
),
counts AS (
    SELECT column_name, group_key, v, count(*) AS n, min(place) AS first_place
    FROM pairs WHERE group_key IS NOT NULL AND v IS NOT NULL GROUP BY ALL
)
SELECT column_name, group_key, v AS mode_value, n AS n_mode,
    (sum(n) OVER (PARTITION BY column_name, group_key))::BIGINT AS n_known,
    count(*) OVER (PARTITION BY column_name, group_key, n) AS n_tied
FROM counts QUALIFY row_number() OVER (PARTITION BY column_name, group_key ORDER BY n DESC, first_place) = 1
"""

RANKED_ITEMS_SQL = """
WITH totals AS (
    SELECT item_identifier, count(*) AS n, sum((item_outlet_sales * 100)::BIGINT) AS cents,
        abs(cents) // n AS whole, 2 * (abs(cents) % n) AS rest
    FROM retail_train GROUP BY item_identifier
),
means AS (
    SELECT item_identifier, n, sign(cents) * (whole + (rest > n OR rest = n AND whole % 2 = 1)::INT) / 100 AS mean_sales
    FROM totals
)
SELECT *, row_number() OVER (ORDER BY mean_sales, item_identifier) AS level_order,
    '#' || dense_rank() OVER (ORDER BY mean_sales DESC) AS rank_label
FROM means
"""
