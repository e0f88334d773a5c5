"""Sketch-based approximate statistics that avoid shuffling the full table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tablesync.conventions import SNAPSHOT_AT, STATUS, VALID_FROM, VALID_TO
from tablesync.functions.checksums import row_fingerprint
from tablesync.functions.times import micros_between, open_end_literal
from tablesync.functions.validity import has_valid_interval
from tablesync.operators.archive import SnapshotFeed
from tablesync.operators.calendar import NEXT_AT, Calendar
from tablesync.operators.grouping import any_null

# A theta sketch with 2^18 entries takes at most 4 MB and has a standard error of 0.2%.
_THETA_LG_NOM_ENTRIES = 18
# A HyperLogLog sketch with 2^14 registers takes 16 kB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Merge sketches in two stages so that no single task receives one from every other task.
_SKETCHES_PER_MERGE = 256
# A KLL quantile sketch of this size has a rank error of about 0.04%.
_KLL_K = 8192
# A frequent-items sketch of this size has a count error below 0.1% of the total rows.
_MAX_ITEMS_TRACKED = 4096

_MICROS_PER_DAY = 86_400_000_000


def build_snapshot_sketches(snapshots: DataFrame, feed: SnapshotFeed) -> DataFrame:
    """Build two theta sketches per snapshot: one of its keys and one of its full rows."""
    columns_by_sketch = {"key_sketch": feed.keys, "row_sketch": feed.data}
    sketches = [
        F.theta_sketch_agg(
            row_fingerprint(snapshots, columns), _THETA_LG_NOM_ENTRIES
        ).alias(name)
        for name, columns in columns_by_sketch.items()
    ]
    return (
        _group_for_partial_merge(snapshots, SNAPSHOT_AT)
        .agg(*sketches)
        .groupBy(SNAPSHOT_AT)
        .agg(
            *[
                F.theta_union_agg(name, _THETA_LG_NOM_ENTRIES).alias(name)
                for name in columns_by_sketch
            ]
        )
    )


def estimate_churn(sketches: DataFrame) -> DataFrame:
    """Estimate inserts, updates and deletes between consecutive snapshots from their sketches."""
    with_next_df = sketches.join(Calendar(sketches).entries, SNAPSHOT_AT)
    new_df = sketches.select(F.col(SNAPSHOT_AT).alias("at"), F.struct("*").alias("new"))
    old_df = with_next_df.select(
        F.col(NEXT_AT).alias("at"), F.struct(*sketches.columns).alias("old")
    )

    def estimate_difference(left: str, right: str, sketch: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_difference(F.col(left)[sketch], F.col(right)[sketch])
        )

    inserts = estimate_difference("new", "old", "key_sketch")
    return new_df.join(old_df, "at").select(
        F.col("new")[SNAPSHOT_AT].alias(SNAPSHOT_AT),
        F.col("old")[SNAPSHOT_AT].alias("previous_at"),
        inserts.alias("inserts"),
        F.greatest(
            estimate_difference("new", "old", "row_sketch") - inserts, F.lit(0)
        ).alias("updates"),
        estimate_difference("old", "new", "key_sketch").alias("deletes"),
    )


def profile_candidate_keys(
    df: DataFrame, group_cols: Sequence[str], candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows, null-key rows and approximate distinct keys per group and candidate key."""

    def build_partial_agg(name: str, columns: Sequence[str]) -> Column:
        key_hash = F.when(~any_null(columns), row_fingerprint(df, columns))
        return F.struct(
            F.lit(name).alias("candidate"),
            F.count("*").alias("row_count"),
            F.count_if(any_null(columns)).alias("null_rows"),
            F.hll_sketch_agg(key_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )

    partial_aggs = F.array(
        *[build_partial_agg(name, columns) for name, columns in candidates.items()]
    )
    return (
        _group_for_partial_merge(df, *group_cols)
        .agg(partial_aggs.alias("partials"))
        .select(*group_cols, F.inline("partials"))
        .groupBy(*group_cols, "candidate")
        .agg(
            *[F.sum(name).alias(name) for name in ("row_count", "null_rows")],
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find each column's values that occur in at least ``min_fraction`` of the rows.

    Row counts are approximate, but a value below half that fraction is never reported.
    """
    top_k = math.ceil(2 / min_fraction)
    max_items_tracked = max(_MAX_ITEMS_TRACKED, 16 * top_k)
    sketch_size = F.lit(max_items_tracked)
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", F.col(name).cast("string"), sketch_size
        )
        for name in columns
    ]
    merged_sketches = [
        F.call_function("approx_top_k_combine", F.col("sketches")[i], sketch_size)
        for i in range(len(columns))
    ]
    top_values = [
        F.call_function("approx_top_k_estimate", sketch, F.lit(top_k))
        for sketch in merged_sketches
    ]
    by_column = F.map_from_arrays(F.lit(list(columns)), F.array(*top_values))
    return (
        _group_for_partial_merge(df)
        .agg(F.count("*").alias("total"), F.array(*sketches).alias("sketches"))
        # Group by a constant so that empty input yields no rows instead of an untyped sketch.
        .groupBy(F.lit("all"))
        .agg(F.sum("total").alias("total"), by_column.alias("by_column"))
        .select("total", F.explode("by_column").alias("column_name", "top"))
        .select("total", "column_name", F.inline("top").alias("key_value", "row_count"))
        .where(F.col("key_value").isNotNull())
        .where(F.col("row_count") >= F.col("total") * min_fraction * 0.75)
        .drop("total")
    )


def estimate_lifetime_percentiles(
    history: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate lifetime percentiles of closed versions, in days, for each status.

    With high probability, the rank error is below 0.1% of the version count.
    """
    lifetime_days = micros_between(F.col(VALID_FROM), F.col(VALID_TO)) / _MICROS_PER_DAY
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", _KLL_K), ranks
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    return (
        _group_for_partial_merge(
            history.where(
                has_valid_interval() & (F.col(VALID_TO) < open_end_literal())
            ),
            STATUS,
        )
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_double(lifetime_days, _KLL_K).alias("sketch"),
        )
        .groupBy(STATUS)
        .agg(F.sum("rows").alias("version_count"), by_percentile.alias("by_percent"))
        .select(
            STATUS,
            "version_count",
            F.explode("by_percent").alias("percent", "lifetime_days"),
        )
        .select(STATUS, "percent", "version_count", "lifetime_days")
    )


def _group_for_partial_merge(df: DataFrame, *group_cols: str) -> GroupedData:
    """Group by ``group_cols`` and a batch of partitions, to limit the fan-in of each merge."""
    batch_id = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    return df.withColumn("_batch", batch_id).groupBy(*group_cols, "_batch")
