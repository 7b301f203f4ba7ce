"""Ranking and row numbering without moving a whole table or group into a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.cluster import materialize
from tamiz.operators.lookup import Lookup

# monotonically_increasing_id() puts the row number in this many low bits and the partition ID in the bits above.
ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1 in `rank_col`.

    With a small literal `k`, Spark limits each task's output to `k` rows per group before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {k}")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a BIGINT column of consecutive row numbers in the given order.

    The rows are range-partitioned, sorted and materialized; each row number is the row's index within its
    partition plus the row counts of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [start, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return sorted_df.withColumn(output_col, offset + F.col(output_col) % 2**ROW_BITS)


def number_within(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. Large groups are distributed across multiple tasks."""
    numbered = number_rows(df, [group_col, *order_by], output_col)
    offsets = Lookup.of(
        numbered.groupBy(group_col).agg(F.min(output_col).alias("group_start")),
        group_col,
    )
    return (
        offsets.join(numbered, "inner")
        .withColumn(output_col, F.expr(f"{output_col} - group_start + 1"))
        .drop("group_start")
    )
