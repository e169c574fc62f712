"""DuckDB SQL for the deterministic imputations."""

from tabgrove.plans.passengers.features_sql import ENCODED_PASSENGERS_SQL
from tabgrove.sources.tables_sql import PASSENGERS_SQL

FILLED_TEST_PASSENGERS_SQL = f"""
WITH p AS (SELECT * REPLACE (nullif(fare, 0) AS fare) FROM ({ENCODED_PASSENGERS_SQL})),
train AS (SELECT * FROM p WHERE split = 'train'),
ages AS (SELECT title, avg(age) AS group_age FROM train GROUP BY title),
fares AS (SELECT family, median(fare) AS group_fare FROM train GROUP BY family)
SELECT passenger_id,
    coalesce(p.age, group_age, (SELECT avg(age) FROM train)) AS age,
    CASE WHEN p.age IS NOT NULL THEN 'given' WHEN group_age IS NOT NULL THEN 'group' ELSE 'overall' END AS age_source,
    coalesce(p.fare, group_fare, (SELECT avg(fare) FROM train)) AS fare,
    CASE WHEN p.fare IS NOT NULL THEN 'given' WHEN group_fare IS NOT NULL THEN 'group' ELSE 'overall' END AS fare_source
FROM p LEFT JOIN ages USING (title) LEFT JOIN fares USING (family)
WHERE split = 'test'
"""

FILLED_COHORT_FARES_SQL = f"""
SELECT split, passenger_id, coalesce(p.fare, fill) AS fare, p.fare IS NULL AND fill IS NOT NULL AS fare_filled
FROM (
    SELECT *, if(pclass = 3 AND embarked = 'S', median(fare) OVER (PARTITION BY pclass, embarked), NULL) AS fill
    FROM ({PASSENGERS_SQL})
) p
"""
