"""Compare each entry point expressible in SQL with DuckDB on column names, types and rows."""

import re

import pytest
from tabgrove.plans.passengers import (
    features,
    profiles,
)
from tabgrove.plans.retail import features as retail_features
from tabgrove.streaming import ticket_groups
from tests.support import get_query_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(profiles.complete_case_extract(spark, small_dir))
    assert re.search(r"PushedFilters: .*LessThan\(fare,300", plan)
    assert not re.search("ReadSchema: .*(name|ticket|cabin)", plan)


def test_item_means_exchange_is_reused_across_joins(spark, small_dir, as_on_large_data):
    result = retail_features.retail_sales_features(spark, small_dir)
    result.collect()
    assert "ReusedExchange" in get_query_plan(result)
