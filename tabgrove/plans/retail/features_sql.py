"""DuckDB SQL for the sales features and their encodings."""

from tabgrove.plans.retail.features import SALES_FORMULA
from tabgrove.sources.tables_sql import LISTINGS_SQL


def _features(stats_filter: str) -> str:
    """Build the feature query for all listings, with imputation statistics from rows matching ``stats_filter``."""
    return f"""
    WITH l AS (
        SELECT *, row_number() OVER (ORDER BY split DESC, row_id) AS place,
            avg(item_weight) FILTER ({stats_filter}) OVER item AS weight,
            avg(item_visibility) FILTER ({stats_filter}) OVER item AS m,
            if(item_visibility = 0, m, item_visibility) AS visibility
        FROM ({LISTINGS_SQL}) WINDOW item AS (PARTITION BY item_identifier)
    ),
    sizes AS (
        SELECT outlet_type, outlet_size AS commonest FROM l WHERE {stats_filter} AND outlet_size IS NOT NULL
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY outlet_type ORDER BY count(*) DESC, min(place)) = 1
    )
    SELECT split, row_id, item_identifier,
        CASE WHEN item_identifier[:2] = 'NC' THEN 'NC' WHEN item_fat_content IN ('low fat', 'LF') THEN 'Low Fat'
             WHEN item_fat_content = 'reg' THEN 'Regular' ELSE item_fat_content END AS item_fat_content,
        visibility AS item_visibility, coalesce(item_weight, weight) AS item_weight, item_type, item_mrp,
        outlet_identifier, coalesce(outlet_size, commonest, 'Small') AS outlet_size, outlet_location_type, outlet_type,
        visibility / nullif(m, 0) AS mean_visibility, item_identifier[:2] AS general_type,
        2013 - outlet_establishment_year AS open_years, item_outlet_sales
    FROM l LEFT JOIN sizes USING (outlet_type)
    """


SALES_FEATURES_SQL = _features("true")
FEATURES_FROM_TRAINING_SQL = _features("split = 'train'")

POSITIONAL_SPLIT_SQL = f"""
SELECT row_number() OVER (ORDER BY split DESC, row_id) AS row_position, split,
    row_number() OVER (PARTITION BY split ORDER BY row_id) AS split_position,
    row_id, item_identifier, outlet_identifier, item_outlet_sales
FROM ({LISTINGS_SQL})
"""

FACTOR_LEVELS_SQL = f"""
WITH levels AS (
    SELECT column_name, level, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM ({SALES_FEATURES_SQL}) UNPIVOT (level FOR column_name IN ({", ".join(SALES_FORMULA.categories)})) GROUP BY ALL
)
SELECT column_name, level, (
        SELECT count(*) FROM levels other
        WHERE other.column_name = l.column_name AND other.n_train > 0 AND (other.level < l.level OR l.n_train = 0)
    )::INT AS code, n_train, n_test
FROM levels l
"""

DESIGN_MATRIX_SQL = f"""
WITH features AS ({SALES_FEATURES_SQL}),
numbers AS (
    SELECT split, row_id, term, v FROM features UNPIVOT INCLUDE NULLS (v FOR term IN ({", ".join(SALES_FORMULA.numbers)}))
),
levels AS (
    SELECT split, row_id, name, coalesce(v, '(missing)') AS level
    FROM features UNPIVOT INCLUDE NULLS (v FOR name IN ({", ".join(SALES_FORMULA.categories)}))
)
SELECT split, row_id, term, coalesce(v, avg(v) FILTER (split = 'train') OVER (PARTITION BY term), 0) AS term_value
FROM numbers
UNION ALL
SELECT split, row_id, name || '=' || level, 1 FROM levels
QUALIFY bool_or(split = 'train') OVER (PARTITION BY name, level)
    AND level <> min(level) FILTER (split = 'train') OVER (PARTITION BY name)
"""

TERM_CORRELATIONS_SQL = f"""
WITH train AS (FROM ({SALES_FEATURES_SQL}) WHERE split = 'train'),
labelled AS (
    UNPIVOT (SELECT row_id, {", ".join(SALES_FORMULA.categories)} FROM train) ON COLUMNS(* EXCLUDE row_id)
),
common AS (SELECT name, value FROM labelled GROUP BY ALL HAVING count(*) >= 0.001 * (SELECT count(*) FROM train)),
terms AS (
    UNPIVOT (SELECT row_id, COLUMNS({[SALES_FORMULA.label, *SALES_FORMULA.numbers]})::DOUBLE FROM train) ON COLUMNS(* EXCLUDE row_id)
    UNION ALL
    SELECT row_id, name || '=' || common.value, (labelled.value = common.value)::DOUBLE
    FROM labelled JOIN common USING (name)
),
pairs AS (
    SELECT x.name AS column_x, y.name AS column_y, count(*) AS n,
        CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value) THEN corr(x.value, y.value) END AS r
    FROM terms AS x JOIN terms AS y USING (row_id) GROUP BY ALL
),
names AS (SELECT unnest({[SALES_FORMULA.label, *SALES_FORMULA.numbers]}) UNION ALL SELECT name || '=' || value FROM common)
SELECT column_x, column_y, coalesce(n, 0) AS n, r AS correlation
FROM names AS x (column_x) CROSS JOIN names AS y (column_y) LEFT JOIN pairs USING (column_x, column_y)
"""
