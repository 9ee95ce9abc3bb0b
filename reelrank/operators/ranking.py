"""Top-k selection and row numbering that never send a whole table or a hot group through one task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.scratch import materialize

SortOrder = Sequence[Column | str]

FILE_KEY_COLUMNS = ["folder", "file_name"]

# Lines are counted at two levels: in spans of 2**17 bytes, then in groups of 2**20 spans.
SPAN_BITS = (17, 20)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "list_position",
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1 in ``output_col``.

    Spark also applies the limit before the shuffle, so a hot group shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, position).filter(F.col(output_col) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row of each group."""
    return top_k_per_group(df, group_cols, order_by, 1, "_first").drop("_first")


def top_k_overall(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Keep the first ``k`` rows, numbered from 1 in ``list_position``. Each task emits at most ``k`` rows."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("list_position"), "*")


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers starting at ``first``. ``order_by`` must have no ties.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the preceding
    partitions. The sorted rows are materialized first, since Spark resamples the range bounds on every run.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    for partition_id, min_serial, n_rows in partition_stats:
        offsets[partition_id] = first - min_serial
        first += n_rows
    return sorted_df.select(
        *df.columns,
        (F.col("_serial") + F.lit(offsets)[F.col("_range")]).alias(output_col)
    )


def add_line_numbers(lines: DataFrame, output_col: str = "line_number") -> DataFrame:
    """Number each file's lines from 1 by ``byte_offset``, without sending a large file through a single task."""
    numbered = _add_cumulative_counts(
        lines.withColumns({"_place": F.col("byte_offset"), "_count": F.lit(1)}),
        SPAN_BITS,
    )
    return numbered.select(*lines.columns, F.col("_total").alias(output_col))


def _add_cumulative_counts(df: DataFrame, span_bits: Sequence[int]) -> DataFrame:
    """Add ``_total``, the running sum of ``_count`` within each file, ordered by ``_place``.

    The window is partitioned into spans of ``_place`` values. Each span starts with an offset row holding the
    total of all preceding spans, which is computed recursively on the much smaller table of span totals.
    """

    def running_total(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*FILE_KEY_COLUMNS, *partition_cols)
            .orderBy("_place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_count").over(window)

    if not span_bits:
        return df.withColumn("_total", running_total())
    with_spans = df.withColumn("_span", F.shiftright("_place", span_bits[0]))
    span_totals = (
        with_spans.groupBy(*FILE_KEY_COLUMNS, "_span")
        .agg(F.sum("_count"))
        .toDF(*FILE_KEY_COLUMNS, "_place", "_count")
    )
    offset_rows = _add_cumulative_counts(span_totals, span_bits[1:]).selectExpr(
        *FILE_KEY_COLUMNS, "_place AS _span", "_total - _count AS _count"
    )
    with_offsets = with_spans.unionByName(offset_rows, allowMissingColumns=True)
    return with_offsets.withColumn("_total", running_total("_span")).filter(
        F.col("_place").isNotNull()
    )
