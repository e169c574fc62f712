"""DuckDB SQL for the passenger profiles."""

from tabgrove.plans.passengers.features_sql import (
    ENCODED_PASSENGERS_SQL,
    NUMERIC_FEATURES_AND_TICKETS_SQL,
    TICKET_GROUPS_SQL,
)
from tabgrove.plans.passengers.profiles import NUMERIC_COLUMNS, PROFILED_COLUMNS
from tabgrove.sources.schemas import PASSENGER_TEST_LAYOUT, PASSENGER_TRAIN_LAYOUT
from tabgrove.sources.tables_sql import PASSENGERS_SQL, TRAIN_PASSENGERS_SQL


def _summary(source_sql: str) -> str:
    return f"""
    SELECT column_name, count(v) AS n, count(*) - count(v) AS n_missing, avg(v) AS mean, stddev_samp(v) AS sd,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
        max(v) AS max_value
    FROM ({source_sql}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
    """


def _build_correlations_sql(source_sql: str) -> str:
    return f"""
    WITH cells AS (
        SELECT passenger_id, variable, v FROM (SELECT * FROM ({source_sql}) WHERE split = 'train')
        UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (split, passenger_id))))
    )
    SELECT x.variable AS column_x, y.variable AS column_y, count(x.v + y.v) AS n,
        if(
            count(DISTINCT x.v) FILTER (y.v IS NOT NULL) > 1 AND count(DISTINCT y.v) FILTER (x.v IS NOT NULL) > 1,
            corr(x.v, y.v), NULL
        ) AS correlation
    FROM cells x JOIN cells y USING (passenger_id) GROUP BY 1, 2
    """


TABLE_HEADS_SQL = f"""
SELECT split, (row_number() OVER (PARTITION BY split ORDER BY passenger_id))::INT AS row_position, * EXCLUDE (split)
FROM ({PASSENGERS_SQL}) QUALIFY row_position <= 10
"""

COMPLETE_CASES_SQL = f"""
SELECT * FROM (SELECT * EXCLUDE (name, ticket, cabin) FROM ({TRAIN_PASSENGERS_SQL}))
WHERE COLUMNS(*) IS NOT NULL AND fare < 300
"""

COLUMN_PROFILE_SQL = f"WITH p AS ({PASSENGERS_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{split}' AS split, '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
        count(*) AS n_rows, count({name}) AS n_present FROM p WHERE p.split = '{split}'"""
    for split, layout in (
        ("train", PASSENGER_TRAIN_LAYOUT),
        ("test", PASSENGER_TEST_LAYOUT),
    )
    for ordinal, (name, data_type, _) in enumerate(layout.fields, start=1)
)

NUMERIC_SUMMARY_SQL = _summary(
    f"SELECT {', '.join(NUMERIC_COLUMNS)} FROM ({TRAIN_PASSENGERS_SQL})"
)
FEATURE_SUMMARY_SQL = _summary(
    f"SELECT * EXCLUDE (split, passenger_id) FROM ({NUMERIC_FEATURES_AND_TICKETS_SQL}) WHERE split = 'train'"
)

MISSING_PATTERNS_SQL = f"""
SELECT {" || ".join(f"({name} IS NOT NULL)::INT" for name in PROFILED_COLUMNS)} AS pattern, count(*) AS n_rows,
    {" + ".join(f"({name} IS NULL)::INT" for name in PROFILED_COLUMNS)} AS n_missing_columns
FROM ({PASSENGERS_SQL}) GROUP BY 1, 3
"""

COHORT_FARES_SQL = f"""
SELECT pclass, embarked, count(*) AS n_rows, count(fare) AS n_fares, avg(fare) AS mean_fare,
    stddev_samp(fare) AS sd_fare, median(fare) AS median_fare
FROM ({PASSENGERS_SQL}) WHERE pclass IS NOT NULL AND embarked IS NOT NULL GROUP BY pclass, embarked
"""

CORRELATIONS_SQL = _build_correlations_sql(ENCODED_PASSENGERS_SQL)
FEATURE_CORRELATIONS_SQL = _build_correlations_sql(NUMERIC_FEATURES_AND_TICKETS_SQL)

TICKET_GROUP_COUNTS_SQL = f"""
SELECT ticket_group, count(*) AS n_rows, {", ".join(f"count({name}) AS n_{name}" for name in PROFILED_COLUMNS)}
FROM ({PASSENGERS_SQL}) JOIN ({TICKET_GROUPS_SQL}) USING (split, passenger_id)
WHERE split = 'train' GROUP BY ticket_group
"""
