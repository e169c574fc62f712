"""DuckDB SQL for the baseline sales prediction."""

MEAN_PREDICTIONS_SQL = """
SELECT row_id, item_identifier, outlet_identifier, (SELECT avg(item_outlet_sales) FROM retail_train) AS prediction
FROM retail_test
"""
