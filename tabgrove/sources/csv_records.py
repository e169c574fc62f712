"""Read a large CSV file in parallel, even when its quoted fields contain line breaks.

Spark divides a text file into input splits at line boundaries, but a task cannot tell whether its split starts inside
a quoted field. That depends on the number of preceding lines with an odd quote count, since each of those opens or
closes a multiline record. Each task therefore counts these lines, a prefix sum over the splits gives the file-level
counts, and only the lines of multiline records are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    min_by,
    octet_length,
    split,
    when,
)

from tabgrove.functions.csv_fields import split_fields
from tabgrove.operators.lookups import GROUP_ROWS_COLUMN, join_small_lookup
from tabgrove.runtime import pin
from tabgrove.sources.outputs import scratch_table

# An unmatched quote makes the rest of a file look like one record, so larger multiline records count as malformed.
MAX_RECORD_BYTES = 64 << 20

_SPLIT_KEY_COLUMNS = ("file", "start")
_UNQUOTED_CR_PATTERN = r'\A(?:"[^"]*+"|[^"\r]++)*+\r'


def read_csv_records(
    spark: SparkSession, path: str, expected_header: Sequence[str]
) -> DataFrame | None:
    """Return the unquoted ``fields`` of every record after each file's header, as a checkpointed DataFrame.

    Quote counting is reliable only for well-formed files. Returns None unless every file has the expected header,
    consistent line endings, and records that match the header's field count and have no partially quoted fields.
    """
    with scratch_table(_read_lines_with_quote_counts(spark, path)) as split_lines_df:
        lines_df = _add_file_quote_counts(split_lines_df)
        multiline_groups = lines_df.filter("is_odd OR odd_before % 2 = 1").groupBy(
            "file", expr("odd_before DIV 2")
        )
        if (
            multiline_groups.agg(F.sum(octet_length("line") + 1).alias("size"))
            .filter(f"size > {MAX_RECORD_BYTES}")
            .first()
        ):
            return None
        concat_expr = "array_join(sort_array(collect_list(struct(start, place, line))).line, '\\n') AS line"
        records_df = multiline_groups.agg(
            expr(concat_expr), expr("any(is_header) AS is_header")
        ).select("line", "is_header")
        records_df = records_df.union(
            lines_df.filter("NOT is_odd AND odd_before % 2 = 0").select(
                *records_df.columns
            )
        )
        line = col("line")
        fields = when(line.contains('"'), split_fields(line)).otherwise(
            split(line, ",")
        )
        fields = when(
            ~line.contains("\r") | ~line.rlike(_UNQUOTED_CR_PATTERN), fields
        ).alias("fields")
        parsed_df = pin(
            records_df.filter("is_header OR line != ''").select(fields, "is_header")
        )
    is_valid = when(col("is_header"), col("fields") == lit(list(expected_header)))
    is_valid = is_valid.otherwise(array_size("fields") == len(expected_header))
    return (
        None
        if parsed_df.filter(~is_valid.eqNullSafe(True)).first()
        else parsed_df.filter("NOT is_header").select("fields")
    )


def _read_lines_with_quote_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its input split key and its running counts within that split.

    ``place`` is the line's index, and ``odd`` is the number of preceding lines with an odd quote count.
    """

    def add_running_counts(
        partition: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, carry = None, np.zeros((2, 1), int)
        for batch in partition:
            split_keys = np.column_stack(
                [batch[name].to_numpy() for name in _SPLIT_KEY_COLUMNS]
            )
            split_starts = np.flatnonzero(
                np.diff(split_keys, axis=0, prepend=-1).any(axis=1)
            )
            for start, end in zip(
                split_starts, [*split_starts[1:], len(batch)], strict=False
            ):
                increments = np.array(
                    [
                        np.ones(end - start, int),
                        batch["is_odd"][start:end].to_numpy(zero_copy_only=False),
                    ]
                )
                totals = increments.cumsum(axis=1) + carry * (
                    current_key == split_keys[start].tolist()
                )
                current_key, carry, (line_indices, odd_counts) = (
                    split_keys[start].tolist(),
                    totals[:, -1:],
                    totals - increments,
                )
                yield batch[start:end].append_column(
                    "place", pa.array(line_indices)
                ).append_column("odd", pa.array(odd_counts))

    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS is_odd""",
    )
    return lines_df.mapInArrow(
        add_running_counts,
        "file bigint, start bigint, line string, is_odd boolean, place bigint, odd bigint",
    )


def _add_file_quote_counts(lines_df: DataFrame) -> DataFrame:
    """Add ``odd_before``, the number of preceding lines in the file with an odd quote count.

    Also flags the header and strips trailing carriage returns if the file's first line ends in CRLF.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    split_stats_df = lines_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        count("*").alias(GROUP_ROWS_COLUMN),
        (F.sum(count_if("is_odd")).over(file_window) - count_if("is_odd")).alias(
            "odd_earlier"
        ),
        first(min_by(col("line").endswith("\r"), "place"))
        .over(file_window)
        .alias("has_returns"),
    )
    return join_small_lookup(lines_df, split_stats_df, _SPLIT_KEY_COLUMNS).withColumns(
        {
            "odd_before": expr("odd_earlier + odd"),
            "is_header": expr("start = 0 AND place = 0"),
            "line": expr(
                "if(has_returns AND endswith(line, '\\r'), left(line, length(line) - 1), line)"
            ),
        }
    )
