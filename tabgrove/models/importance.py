"""Feature importance for binary classification forests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc, expr, row_number, try_divide

from tabgrove.models.forest import Forest
from tabgrove.operators.ordering import format_rank_label


def compute_gini_decreases(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return the total row-weighted Gini ``decrease`` per ``tree`` and ``feature``, or 0 for unused features."""
    features = forest.formula.features
    code_to_feature = np.array(
        [features.index(name) for name in forest.binning.sources]
    )
    per_batch_decreases = []
    for batch in forest.batches:
        splits = batch.nodes[batch.nodes["gain"] > 0]
        batch_decreases = np.zeros((batch.count, len(features)))
        # Gains are measured as squared error of the 0/1 label, which is half the Gini impurity.
        np.add.at(
            batch_decreases,
            (splits["tree"], code_to_feature[splits["code"]]),
            2 * splits["gain"],
        )
        per_batch_decreases.append(batch_decreases)
    decreases = np.concatenate(per_batch_decreases)
    tree_ids, feature_ids = np.indices(decreases.shape).reshape(2, -1)
    columns = {
        "tree": tree_ids,
        "feature": np.array(features)[feature_ids],
        "decrease": decreases.ravel(),
    }
    return spark.createDataFrame(pa.table(columns))


def compute_feature_importance(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return the mean and population standard deviation of each feature's share of a tree's Gini decrease.

    Trees with no splits are excluded.
    """
    share = try_divide("decrease", F.sum("decrease").over(Window.partitionBy("tree")))
    return (
        compute_gini_decreases(spark, forest)
        .withColumn("share", share)
        .groupBy("feature")
        .agg(
            expr("nvl(avg(share), 0) AS importance"),
            expr("nvl(stddev_pop(share), 0) AS importance_sd"),
        )
    )


def compute_gini_importance(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return each feature's unnormalised mean Gini decrease, rounded to two decimals, with its rank and plot order."""
    means_df = (
        compute_gini_decreases(spark, forest)
        .groupBy("feature")
        .agg(expr("bround(avg(decrease), 2) AS importance"))
    )
    # There is only one row per feature, so an unpartitioned window is safe.
    return means_df.withColumns(
        {
            "rank_label": format_rank_label(
                dense_rank().over(Window.orderBy(desc("importance")))
            ),
            "level_order": row_number().over(Window.orderBy("importance", "feature")),
        }
    )
