"""Schema inference for the raw CSV files, without assuming a column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabgrove.operators.reshaping import union_by_name
from tabgrove.sources.csv_lines import infer_schemas
from tabgrove.sources.tables import read_table

SOURCES = ("passenger", "retail")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each raw passenger and retail file, showing where non-conforming values widen a type."""
    lines_by_source = {
        name: read_table(spark, data_dir, f"{name}_csv_lines") for name in SOURCES
    }
    return infer_schemas(
        union_by_name(lines_by_source, "source"), ["source", "file_name"]
    )
