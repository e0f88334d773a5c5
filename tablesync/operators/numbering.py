"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned and then checkpointed, because range boundaries are sampled and could
change on recomputation. Per-partition subtotals then give each partition's starting offset.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablesync.functions.literals import array_literal
from tablesync.sources.workspace import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """Numbered rows and the highest number assigned so far."""

    rows: DataFrame
    last: int


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, after: int = 0
) -> NumberedRows:
    """Sort by ``order_by`` and set ``output_column`` to ``after + 1``, ``after + 2`` and so on.

    If ``order_by`` has no ties, the numbers do not depend on how the input is partitioned.
    """
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) + 1
    )
    partitioned_df = checkpoint(
        _range_partition(df, order_by).withColumn("_place", local_row_number)
    )
    partition_offset, row_count = _compute_partition_offsets(partitioned_df, F.lit(1))
    numbered_df = partitioned_df.withColumn(
        output_column, partition_offset + F.col("_place") + after
    )
    return NumberedRows(numbered_df.drop("_partition", "_place"), after + row_count)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], amount: Column, output_column: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``amount`` by ``order_by``, including the current row."""
    partitioned_df = checkpoint(_range_partition(df, order_by))
    partition_offset, _ = _compute_partition_offsets(partitioned_df, amount)
    local_total = F.sum(amount).over(
        Window.partitionBy("_partition").orderBy(*order_by)
    )
    return partitioned_df.withColumn(
        output_column, partition_offset + local_total
    ).drop("_partition")


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*order_by).withColumn("_partition", F.spark_partition_id())


def _compute_partition_offsets(
    partitioned_df: DataFrame, amount: Column
) -> tuple[Column, int]:
    subtotals = dict(partitioned_df.groupBy("_partition").agg(F.sum(amount)).collect())
    partition_ids = range(max(subtotals, default=0) + 1)
    offsets = list(
        accumulate((subtotals.get(p) or 0 for p in partition_ids), initial=0)
    )
    return F.get(array_literal(offsets, LongType()), F.col("_partition")), offsets[-1]
