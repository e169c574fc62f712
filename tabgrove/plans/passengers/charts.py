"""Data for the exploratory passenger charts. Rendering is left to any plotting tool."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tabgrove.functions.numbers import EqualWidthBins
from tabgrove.operators import contingency, distributions
from tabgrove.operators.cleaning import drop_incomplete
from tabgrove.operators.reshaping import unpivot_columns
from tabgrove.plans.passengers import columns
from tabgrove.plans.passengers.columns import OUTCOMES, THIRD_CLASS_FROM_S
from tabgrove.plans.passengers.imputation import impute_by_forests
from tabgrove.plans.passengers.profiles import BELOW_FARE_CAP
from tabgrove.runtime import pin
from tabgrove.sources.tables import IS_TRAIN, read_combined_splits, read_table

CROSSTAB_VARIABLES = ("sex", "pclass", "embarked", "parch", "child")
BINNED_PAIRS = (("survived", "age"), ("survived", "fare"), ("age", "fare"))
AGE_BINS = 30


def build_outcome_crosstabs(train_df: DataFrame) -> DataFrame:
    """Cross-tabulate the outcome against each of ``CROSSTAB_VARIABLES``, with row and column proportions."""
    with_child_flag = train_df.withColumn("child", columns.is_young_child())
    unpivoted = unpivot_columns(
        with_child_flag,
        CROSSTAB_VARIABLES,
        "string",
        ["survived"],
        name="variable",
        value="level",
    )
    return contingency.with_proportions(
        contingency.crosstab(unpivoted, "level", "survived", OUTCOMES, by=["variable"])
    )


def survival_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate survival by sex, class, port, number of parents or children aboard, and child status."""
    return build_outcome_crosstabs(read_table(spark, data_dir, "passenger_train"))


def family_size_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training passengers by family size and outcome, for a grouped bar chart."""
    train_df = read_table(spark, data_dir, "passenger_train").withColumn(
        "family_size", columns.family_size()
    )
    return contingency.count_value_pairs(train_df, "family_size", "survived")


def family_mosaic_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson residuals of survival by family band, for a shaded mosaic plot."""
    train_df = read_table(spark, data_dir, "passenger_train").withColumn(
        "family_band", columns.family_band()
    )
    crosstab_df = contingency.crosstab(train_df, "family_band", "survived", OUTCOMES)
    return contingency.with_pearson_residuals(crosstab_df).withColumnRenamed(
        "share_of_level", "share_of_band"
    )


def fare_box_by_port_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of fare by port and class, which help infer a passenger's missing port."""
    return distributions.box_stats(
        read_combined_splits(spark, data_dir, "passenger"),
        "fare",
        ["embarked", "pclass"],
    )


def box_panels(train_df: DataFrame, variables: Mapping[str, Column]) -> DataFrame:
    """Compute box plot statistics of ``age`` and ``fare`` by each other variable, over rows where all are non-null."""
    with_variables = train_df.withColumns({"_of": struct("age", "fare"), **variables})
    measures = drop_incomplete(with_variables, list(variables)).selectExpr(
        *variables,
        "stack(2, 'age', _of.age, 'fare', _of.fare) AS (measure, value)",
        f"_of.{BELOW_FARE_CAP} AS _usual",
    )
    without_fare_outliers = measures.filter("measure = 'age' OR _usual")
    panels = unpivot_columns(
        without_fare_outliers,
        list(variables),
        "double",
        ["measure", "value"],
        name="variable",
        value="level",
    )
    return distributions.box_stats(
        panels.filter("variable <> measure"), "value", ["measure", "variable", "level"]
    )


def age_fare_box_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of age and fare by each of ten other variables, over the complete training rows."""
    derived_columns = {"family": columns.family_size(), **columns.ordinal_codes()}
    raw_columns = {
        name: col(name) for name in ("pclass", "sib_sp", "parch", "age", "fare")
    }
    return box_panels(
        read_table(spark, data_dir, "passenger_train"), raw_columns | derived_columns
    )


def binned_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of age and fare by outcome, and of fare by ten equal-width age bins."""
    stack_args = ", ".join(
        f"'{x}', '{y}', double({x}), double({y})" for x, y in BINNED_PAIRS
    )
    pairs = read_table(spark, data_dir, "passenger_train").selectExpr(
        f"stack({len(BINNED_PAIRS)}, {stack_args}) AS (x_column, y_column, x, y)"
    )
    return distributions.binned_box_stats(pairs, "x", "y", by=["x_column", "y_column"])


def age_histogram_by_sex_and_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of non-null training ages by sex and outcome, using 30 shared bins."""
    return distributions.faceted_histogram(
        read_table(spark, data_dir, "passenger_train"), "age", ["sex", "survived"]
    )


def cohort_fare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of third-class fares from port S, with the median used for imputation."""
    cohort = read_combined_splits(
        spark, data_dir, "passenger", where=THIRD_CLASS_FROM_S
    )
    return distributions.kernel_density(cohort, "fare").withColumnsRenamed(
        {"value": "fare", "median": "median_fare"}
    )


def build_age_density_histograms(imputed_df: DataFrame) -> DataFrame:
    """Build density histograms of the observed ages and of all ages after imputation."""
    series_filters = {"observed": expr("NOT age_imputed"), "completed": lit(True)}
    return distributions.density_histogram(imputed_df, "age", series_filters)


def age_density_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age histograms before and after forest imputation. The two distributions should be similar."""
    return build_age_density_histograms(
        impute_by_forests(read_combined_splits(spark, data_dir, "passenger"), ["age"])
    )


def imputed_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of training ages after forest imputation by sex and outcome, with imputed counts per bin.

    The 30 shared bins span the observed ages of the train and test sets. Empty bins are included.
    """
    imputed_df = pin(
        impute_by_forests(
            read_combined_splits(spark, data_dir, "passenger"),
            ["age"],
            keep=["sex", "survived"],
        )
    )
    min_age, max_age = imputed_df.agg(F.min("age"), F.max("age")).first()
    bins = EqualWidthBins(
        lit(min_age).cast("double"), lit(max_age).cast("double"), AGE_BINS
    )
    bin_counts = (
        drop_incomplete(imputed_df.filter(IS_TRAIN), ["sex", "age"])
        .groupBy("sex", "survived", bins.number(col("age")).alias("bin"))
        .agg(
            expr(
                "struct(count_if(NOT age_imputed) AS known, count_if(age_imputed) AS imputed) AS bar"
            )
        )
    )
    return (
        bin_counts.groupBy("sex", "survived")
        .agg(expr("map_from_entries(collect_list(struct(bin, bar))) AS bars"))
        .withColumn("bin", expr(f"explode(sequence(1, {AGE_BINS}))"))
        .withColumns(bins.edges(col("bin")))
        .selectExpr(
            "* EXCEPT (bars)",
            "nvl(bars[bin].known, 0) AS n_known",
            "nvl(bars[bin].imputed, 0) AS n_imputed",
        )
        .withColumn("n", expr("n_known + n_imputed"))
    )
