"""Exact row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.operators.joins import broadcast_if_small
from armgauge.sources.scratch import materialize


def with_rank(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `rank`, the zero-based row number within each non-null value of `group_col`.

    A window function would sort each group in a single task. Instead, rows are range-partitioned
    regardless of group boundaries, and only the partition row counts are accumulated per group.
    """
    numbered = materialize(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("_range")
    preceding_rows = F.sum("_rows").over(cumulative_window) - F.col("_rows")
    offsets = materialize(
        numbered.groupBy(group_col, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(group_col, "_range", (preceding_rows - F.col("_first")).alias("_shift"))
    )
    with_offsets = numbered.join(broadcast_if_small(offsets), [group_col, "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("rank")
    )
