"""DuckDB SQL for ordered, stratified cross-validation folds and baseline classifier metrics."""

from tabgrove.plans.passengers.features_sql import ENCODED_PASSENGERS_SQL

ORDERED_FOLDS_SQL = f"""
SELECT passenger_id, survived,
    row_number() OVER (PARTITION BY survived ORDER BY ticket_number, passenger_id) AS class_position,
    ((class_position - 1) * 20 // count(*) OVER (PARTITION BY survived))::INT AS fold
FROM ({ENCODED_PASSENGERS_SQL}) WHERE split = 'train'
"""

BASELINE_CONFUSION_SQL = """
WITH cells AS (
    SELECT cell.survived, predicted, count(passenger_id) AS n, if(cell.survived <> predicted, n, 0) AS wrong
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(survived, predicted)
    LEFT JOIN passenger_train p ON p.survived = cell.survived AND if(sex = 'female', 1, 0) = predicted
    GROUP BY 1, 2
)
SELECT survived, predicted, n, sum(wrong) OVER class / nullif(sum(n) OVER class, 0) AS class_error,
    sum(wrong) OVER () / nullif(sum(n) OVER (), 0) AS overall_error
FROM cells WINDOW class AS (PARTITION BY survived)
"""

BASELINE_FOLD_SCORES_SQL = f"""
WITH predictions AS (
    SELECT fold, survived = 1 AS actual, unnest(['female', 'female_or_child']) AS candidate,
        unnest([(sex = 'female') IS TRUE, (sex = 'female' OR age < 8) IS TRUE]) AS predicted
    FROM passenger_train JOIN ({ORDERED_FOLDS_SQL}) USING (passenger_id, survived)
),
counts AS (
    SELECT candidate, fold, count(*) AS n,
        count(*) FILTER (predicted AND actual) AS tp, count(*) FILTER (predicted AND NOT actual) AS fp,
        count(*) FILTER (NOT predicted AND actual) AS fn, count(*) FILTER (NOT predicted AND NOT actual) AS tn,
        (tp + tn) / n AS accuracy, ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance
    FROM predictions GROUP BY candidate, fold
)
SELECT * EXCLUDE (chance), (accuracy - chance) / nullif(1 - chance, 0) AS kappa FROM counts
"""
