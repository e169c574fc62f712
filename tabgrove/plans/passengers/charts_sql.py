"""DuckDB SQL for the passenger chart tables."""

from tabgrove.plans.passengers.features_sql import (
    ENCODED_PASSENGERS_SQL,
    NUMERIC_FEATURES_AND_TICKETS_SQL,
)
from tabgrove.sources.tables_sql import PASSENGERS_SQL, TRAIN_PASSENGERS_SQL


def _cells(source_sql: str) -> str:
    """Build SQL that cross-tabulates each variable's observed levels and outcomes, with marginal totals."""
    return f"""
    WITH known AS (SELECT * FROM ({source_sql}) WHERE level IS NOT NULL),
    levels AS (SELECT variable, level, count(*) AS of_level FROM known GROUP BY ALL),
    outcomes AS (SELECT variable, survived, count(*) AS of_outcome FROM known GROUP BY ALL),
    seen AS (SELECT variable, level, survived, count(*) AS n FROM known GROUP BY ALL)
    SELECT variable, level, survived, coalesce(n, 0) AS n, of_level, of_outcome
    FROM levels JOIN outcomes USING (variable) LEFT JOIN seen USING (variable, level, survived)
    """


def _build_box_stats_sql(source_sql: str, group_keys: str) -> str:
    """Build SQL that computes box plot statistics of column ``v`` for each group."""
    return f"""
    WITH known AS ({source_sql}),
    boxes AS (
        SELECT {group_keys}, count(*) AS n, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3
        FROM known GROUP BY {group_keys}
    ),
    marked AS (
        SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM known JOIN boxes USING ({group_keys})
    )
    SELECT {group_keys}, n, q1, median, q3, min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
        count(*) FILTER (NOT inside) AS n_outliers
    FROM marked GROUP BY ALL
    """


def _build_binning_sql(source_sql: str, num_bins: int) -> str:
    """Build SQL that assigns column ``x`` to equal-width bins."""
    return f"""
    SELECT *, if(hi = lo, 1, least(greatest(ceil({num_bins} * (x - lo) / (hi - lo)), 1), {num_bins}))::INT AS bin,
        lo + (hi - lo) * (bin - 1) / {num_bins} AS bin_low, lo + (hi - lo) * bin / {num_bins} AS bin_high
    FROM (SELECT *, min(x) OVER () AS lo, max(x) OVER () AS hi FROM ({source_sql}) WHERE COLUMNS(*) IS NOT NULL)
    """


_CROSSTAB_ROWS_SQL = f"""
SELECT survived, unnest(['sex', 'pclass', 'embarked', 'parch', 'child']) AS variable,
    unnest([sex, pclass::TEXT, embarked, parch::TEXT, if(age < 8, '1', '0')]) AS level
FROM ({TRAIN_PASSENGERS_SQL})
"""
OUTCOME_CROSSTABS_SQL = f"""
SELECT variable, level, survived, n, n / of_outcome AS share_of_outcome, n / of_level AS share_of_level
FROM ({_cells(_CROSSTAB_ROWS_SQL)})
"""

FAMILY_SIZE_COUNTS_SQL = """
SELECT sib_sp + parch + 1 AS family_size, survived, count(*) AS n
FROM passenger_train WHERE family_size IS NOT NULL GROUP BY ALL
"""

_BAND_ROWS_SQL = """
SELECT 'band' AS variable, survived,
    CASE WHEN sib_sp + parch >= 4 THEN 'large' WHEN sib_sp + parch > 0 THEN 'small'
         WHEN sib_sp + parch = 0 THEN 'single' END AS level
FROM passenger_train
"""
FAMILY_MOSAIC_SQL = f"""
SELECT level AS family_band, survived, n, n / total AS share, n / of_level AS share_of_band,
    of_level * of_outcome / total AS expected, (n - expected) / sqrt(expected) AS residual
FROM (SELECT *, sum(n) OVER () AS total FROM ({_cells(_BAND_ROWS_SQL)}))
"""

FARE_BOX_STATS_SQL = _build_box_stats_sql(
    f"SELECT * FROM (SELECT embarked, pclass, fare AS v FROM ({PASSENGERS_SQL})) WHERE COLUMNS(*) IS NOT NULL",
    "embarked, pclass",
)

_PANEL_ROWS_SQL = f"""
WITH complete AS (
    SELECT * EXCLUDE (split, passenger_id, survived) FROM ({ENCODED_PASSENGERS_SQL})
    WHERE split = 'train' AND COLUMNS(*) IS NOT NULL
),
measured AS (
    SELECT 'age' AS measure, age AS v, * FROM complete
    UNION ALL SELECT 'fare', fare, * FROM complete WHERE fare < 300
)
SELECT * FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (measure, v)) INTO NAME variable VALUE level)
WHERE variable <> measure
"""
BOX_PANELS_SQL = _build_box_stats_sql(_PANEL_ROWS_SQL, "measure, variable, level")

_FILLED_PANEL_ROWS_SQL = f"""
WITH complete AS (
    SELECT * FROM (
        SELECT f.pclass, f.sex, f.age, f.fare, f.cabin, f.embarked, title, family, sib_sp, parch, ticket_number
        FROM ({NUMERIC_FEATURES_AND_TICKETS_SQL}) f JOIN passenger_train USING (passenger_id)
        WHERE split = 'train' AND name <> ''
    ) WHERE COLUMNS(*) IS NOT NULL
),
measured AS (
    SELECT * REPLACE (round_even(age, 6) AS age, round_even(fare, 6) AS fare) FROM (
        SELECT 'age' AS measure, age AS v, * FROM complete
        UNION ALL SELECT 'fare', fare, * FROM complete WHERE fare < 300
    )
)
SELECT * FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (measure, v)) INTO NAME variable VALUE level)
WHERE variable <> measure
"""
FILLED_BOX_PANELS_SQL = _build_box_stats_sql(
    _FILLED_PANEL_ROWS_SQL, "measure, variable, level"
)

BINNED_BOX_STATS_SQL = _build_box_stats_sql(
    " UNION ALL ".join(
        _build_binning_sql(
            f"SELECT '{x}' x_column, '{y}' y_column, {x}::DOUBLE x, {y} v FROM ({TRAIN_PASSENGERS_SQL})",
            10,
        )
        for x, y in (("survived", "age"), ("survived", "fare"), ("age", "fare"))
    ),
    "x_column, y_column, bin, bin_low, bin_high",
)

AGE_HISTOGRAM_SQL = f"""
SELECT sex, survived, bin, bin_low, bin_high, count(*) AS n
FROM ({_build_binning_sql(f"SELECT sex, survived, age AS x FROM ({TRAIN_PASSENGERS_SQL})", 30)}) GROUP BY ALL
"""
