"""Test that streams match batch results despite out-of-order rows, restarts and a replayed micro-batch."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabgrove.plans.passengers import deliveries_sql
from tabgrove.streaming import (
    passengers,
    retail,
    retail_sql,
    ticket_groups,
    ticket_groups_sql,
)
from tabgrove.streaming.copies import deduplicate_by_key
from tests.support import get_query_plan, to_pandas

STREAM_CASES = {
    passengers.stream_passenger_upsert: (
        "passenger_csv_lines",
        deliveries_sql.LATEST_RECORDS_SQL,
    ),
    passengers.stream_corrections_state: (
        "passenger_corrections",
        deliveries_sql.LATEST_CORRECTIONS_SQL,
    ),
    ticket_groups.stream_ticket_groups: (
        "passenger_train",
        ticket_groups_sql.TICKET_RUNS_SQL,
    ),
    retail.stream_daily_delivery_quality: (
        "retail_csv_lines",
        retail_sql.DAILY_QUALITY_SQL,
    ),
    retail.stream_item_means: ("retail_train", retail_sql.ITEM_MEANS_SQL),
}


def write_input_batch(source_dir, table_name, input_dir, batch_index):
    """Write batch 0 (first 10%), 1 (next 10%) or 2 (remainder) of a table to its directory under ``input_dir``."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    offsets = [0, len(table) // 10, len(table) // 5, len(table)]
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table[offsets[batch_index] : offsets[batch_index + 1]],
        table_dir / f"{batch_index}.parquet",
    )


def test_deduplicates_within_partitions_before_global_deduplication(spark, tmp_path):
    spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id) AS k"
    ).write.parquet(f"{tmp_path}/in")
    deduplicated_df = deduplicate_by_key(
        spark.readStream.schema("k bigint").parquet(f"{tmp_path}/in"), "k"
    )
    query = deduplicated_df.writeStream.trigger(availableNow=True).start(
        format="noop", checkpointLocation=f"{tmp_path}/at"
    )
    query.awaitTermination()
    state_operator, _ = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 20_001 and "Arrow" not in get_query_plan(
        deduplicated_df
    )
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
