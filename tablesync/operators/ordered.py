"""Skew-aware window functions that work even if a key is too large for one task.

A hot key's rows are divided into slices at split points sampled from the sort order, and windows
run on each slice. Values needed from other slices, such as the preceding row, come from one
summary row per slice. Without hot keys, this reduces to a plain window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablesync.functions.literals import array_literal
from tablesync.operators.grouping import get_latest_per_key
from tablesync.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
    get_sample_rate,
)
from tablesync.sources.workspace import staged

# Together with the number of hot keys, this bounds the number of summary rows that are broadcast.
MAX_SPLIT_POINTS = 20_000
_SPLIT_POINTS_PER_PARTITION = 8

_SLICE = "_slice"
_FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowExpr:
    """A per-key window expression that can be evaluated per slice and then combined.

    Attributes:
        value: The input expression, evaluated for each row.
        along: The window function, applied to rows or to slice summaries.
        summarise: Aggregates a slice into its summary, given the value and the sort key.
        combine: Merges the result from the row's own slice with that from the other slices.
    """

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    reverse: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Apply the window function to ``value`` with the given partitioning and ordering."""
        direction = F.desc if self.reverse else F.asc
        return self.along(
            value, Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        )


def previous_row(*columns: Column | str) -> WindowExpr:
    """Return a struct of ``columns`` from the previous row, or null for a key's first row."""
    return WindowExpr(
        F.struct(*columns),
        lambda v, window: F.lag(v).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: Column | str) -> WindowExpr:
    """Return a struct of ``columns`` from the next row, or null for a key's last row."""
    return WindowExpr(
        F.struct(*columns),
        lambda v, window: F.lead(v).over(window),
        F.min_by,
        F.coalesce,
    )


def next_value(value: Column) -> WindowExpr:
    """Return the first non-null ``value`` among the following rows."""
    offset = F.lit(1)
    default = F.lit(None)
    ignore_nulls = F.lit(True)
    return WindowExpr(
        value,
        lambda v, window: F.call_function(
            "lead", v, offset, default, ignore_nulls
        ).over(window),
        lambda v, sort_key: F.min_by(v, F.when(v.isNotNull(), sort_key)),
        F.coalesce,
    )


def max_before(value: Column) -> WindowExpr:
    """Return the maximum non-null ``value`` among the preceding rows."""
    return WindowExpr(
        value,
        lambda v, window: F.max(v).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda v, _: F.max(v),
        F.greatest,
    )


def max_after(value: Column) -> WindowExpr:
    """Return the maximum non-null ``value`` among the following rows."""
    return replace(max_before(value), reverse=True)


def min_after(value: Column) -> WindowExpr:
    """Return the minimum non-null ``value`` among the following rows."""
    return WindowExpr(
        value,
        lambda v, window: F.min(v).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda v, _: F.min(v),
        F.least,
        reverse=True,
    )


def count_before(condition: Column | None = None) -> WindowExpr:
    """Count the preceding rows, or only those that satisfy ``condition`` if it is given."""

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    return WindowExpr(
        F.lit(1) if condition is None else condition.cast("int"),
        sum_preceding,
        lambda v, _: F.sum(v),
        lambda within_slice, cross_slice: within_slice
        + F.coalesce(cross_slice, F.lit(0)),
    )


def apply_global_window(
    rows: DataFrame, order_by: Sequence[str], **window_exprs: WindowExpr
) -> DataFrame:
    """Run ``SkewAwareWindow.scan`` with the whole table treated as one key."""
    keyed_df = rows.withColumn("_whole", F.lit("all"))
    windowed_df = SkewAwareWindow(keyed_df, ["_whole"], order_by).scan(
        keyed_df, **window_exprs
    )
    return windowed_df.select(*rows.columns, *window_exprs)


class SkewAwareWindow:
    """A per-key ordered window, with split points that divide hot keys into slices.

    Split points are sampled from ``reference_df``, which may be the DataFrame to be scanned or any
    cheaper one with roughly the same keys. If a ``sample`` of it is given, drawn at
    ``get_sample_rate``, that is read instead. ``order_by`` must have no ties within a key of the
    scanned rows.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot: HotKeys | None = None,
        sample: DataFrame | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot = find_hot_keys(reference_df, keys, sample) if hot is None else hot
        self._cuts = self._sample_cuts(reference_df, sample) if self._hot else []

    def without_ties(self, rows: DataFrame, rank: str) -> DataFrame:
        """Deduplicate rows with the same key and sort position, keeping the highest ``rank``.

        Split points cannot separate tied rows, so hot keys are deduplicated before the shuffle.
        Their remaining rows are staged, because every later scan reads them twice.
        """
        rows = self._hot.route(
            rows,
            ordinary=lambda df: df,
            crowded=lambda df: staged(
                get_latest_per_key(df, [*self._keys, *self._order], [rank])
            ),
        )
        rows, partition_by = self._sliced(rows)
        sort_key = F.struct(*self._order)
        next_sort_key = F.lead(sort_key).over(
            Window.partitionBy(*partition_by).orderBy(*self._order, rank)
        )
        flagged_df = rows.withColumn("_last", ~next_sort_key.eqNullSafe(sort_key))
        return flagged_df.where("_last").drop("_last")

    def scan(self, rows: DataFrame, **window_exprs: WindowExpr) -> DataFrame:
        """Add one column per window expression. Successive scans share one shuffle."""
        rows, partition_by = self._sliced(rows)
        within_slice_columns = {
            name: expr.over(expr.value, partition_by, self._order)
            for name, expr in window_exprs.items()
        }
        if not self._hot:
            return rows.withColumns(within_slice_columns)

        cross_slice_df = self._seen_outside_each_slice(
            rows.where(self._hot.mask), window_exprs
        )
        combined_columns = {
            name: expr.combine(F.col(name), F.col("_outside")[name])
            for name, expr in window_exprs.items()
        }
        return (
            rows.withColumns(within_slice_columns)
            .join(
                F.broadcast(cross_slice_df),
                F.struct(*partition_by) == F.col("_of_slice"),
                "left",
            )
            .withColumns(combined_columns)
            .drop("_of_slice", "_outside")
        )

    def mark_keys(
        self, rows: DataFrame, output_column: str, condition: Column
    ) -> DataFrame:
        """Add a non-null flag for keys that are hot or have any row that satisfies ``condition``.

        After a scan, this needs neither a shuffle nor another pass over the hot keys.
        """
        rows, partition_by = self._sliced(rows)
        has_match = F.bool_or(condition.eqNullSafe(True)).over(
            Window.partitionBy(*partition_by)
        )
        return rows.withColumn(
            output_column, has_match | self._hot.mask if self._hot else has_match
        )

    def _sliced(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows, with a slice ID if needed, and the columns to partition them by."""
        if not self._hot:
            return rows, self._keys
        if _SLICE not in rows.columns:
            rows = self._with_slice(rows)
        return rows, [*self._keys, _SLICE]

    def _seen_outside_each_slice(
        self, hot_rows: DataFrame, window_exprs: dict[str, WindowExpr]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        summaries = hot_rows.groupBy(*self._keys, _SLICE).agg(
            *[
                expr.summarise(expr.value, sort_key).alias(name)
                for name, expr in window_exprs.items()
            ]
        )
        cross_slice_columns = [
            expr.over(F.col(name), self._keys, [_SLICE]).alias(name)
            for name, expr in window_exprs.items()
        ]
        return summaries.select(
            F.struct(*self._keys, _SLICE).alias("_of_slice"),
            F.struct(*cross_slice_columns).alias("_outside"),
        )

    def _place(self) -> Column:
        """Return the sort key that orders rows across all hot keys."""
        return F.struct(self._hot.key_hash.alias("_key_hash"), *self._order)

    def _sample_cuts(self, rows: DataFrame, sample: DataFrame | None) -> list[dict]:
        """Sample rows of hot keys and return their sort keys as ascending split points."""
        spark, hot_keys = rows.sparkSession, self._hot
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        target_count = min(
            _SPLIT_POINTS_PER_PARTITION * num_partitions, MAX_SPLIT_POINTS // 2
        )
        fraction = min(
            1.0,
            target_count / hot_keys.row_count,
            _SPLIT_POINTS_PER_PARTITION / get_hot_key_threshold(spark),
        )
        if sample is not None:
            rows = sample
            fraction = fraction / get_sample_rate(spark)
        split_points = (
            rows.where(hot_keys.mask)
            .select(self._place().alias("cut"))
            .sample(fraction=fraction, seed=0)
            .orderBy("cut")
            .limit(MAX_SPLIT_POINTS)
            .select(F.to_json("cut", _FULL_PRECISION_OPTIONS))
            .collect()
        )
        return [json.loads(point_json) for (point_json,) in split_points]

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add a slice ID: the number of split points at or before a hot key's row, otherwise 0."""
        split_points = array_literal(
            self._cuts, rows.select(self._place()).schema[0].dataType
        )
        # Pass the sort key as a lambda argument so it is built once, not at every search step.
        search = partial(_bisect_right, split_points, len(self._cuts))
        slice_id = F.transform(F.array(self._place()), search)[0]
        return rows.withColumn(_SLICE, F.when(self._hot.mask, slice_id).otherwise(0))


def _bisect_right(ascending: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(ascending, count + stride) <= value
        return F.when(can_advance, count + stride).otherwise(count)

    strides = [1 << bit for bit in reversed(range(max(size.bit_length(), 1)))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)
