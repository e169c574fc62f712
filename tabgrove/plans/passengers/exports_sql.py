"""DuckDB SQL for the expected contents of the exported files when read back."""

from tabgrove.sources.tables_sql import TRAIN_PASSENGERS_SQL

EXPORTED_PASSENGERS_SQL = f"SELECT unnest(['minimal', 'all_quoted']) AS dialect, * FROM ({TRAIN_PASSENGERS_SQL})"

BASELINE_FILES_SQL = """
SELECT unnest(['plain', 'label_quoted', 'all_quoted']) AS dialect, passenger_id, survived,
    unnest([format(f, passenger_id, survived) FOR f IN ['{},{}', '{},"{}"', '"{}","{}"']]) AS csv_line
FROM (SELECT passenger_id, if(sex = 'female', 1, 0) AS survived FROM passenger_test)
"""
