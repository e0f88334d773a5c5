"""Point-in-time lookup of the version of each record's key that was valid at its timestamp.

A key join with a range filter would pair every record of a hot key with every version of that
key. An as-of scan avoids this, but is incorrect when versions overlap: the most recently started
version may have expired while an older one is still valid.

Instead, each interval is split at its unique timestamp with the most trailing zero bits, as in the
relational interval tree (Kriegel, Poetke and Seidl, VLDB 2000). The left part then ends at the end
of an aligned bucket of 2^level microseconds, and the right part starts at the start of the next
bucket. Within a bucket, all parts of that level touch the same boundary, so in a scan towards that
boundary the versions preceding a record are exactly the valid ones. Each record is assigned to one
bucket per level used by its key: typically one or two, and at most 63.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import SURROGATE_KEY, VALID_FROM, VALID_TO
from tablesync.functions.times import epoch_micros
from tablesync.functions.validity import has_valid_interval
from tablesync.operators.grouping import (
    any_null,
    get_latest_per_key,
    with_sort_prefix_hash,
)
from tablesync.operators.ordered import SkewAwareWindow, max_before
from tablesync.operators.skew import (
    HotKeys,
    aggregate_by_broadcast,
    aggregate_by_window,
    find_hot_keys,
)
from tablesync.sources.workspace import staged

VERSION_KEY = "version_sk"


def versions_at(
    records_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    record_id: str,
    moment: str,
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``record_id`` with its version's surrogate key and ``value_columns``.

    These are null if no version is valid at ``moment``. If several are valid, the one with the
    latest start is used, with ties broken by the highest surrogate key.
    """
    versions_df = history_df.where(~any_null(keys) & has_valid_interval()).select(
        *keys,
        VALID_FROM,
        VALID_TO,
        F.struct(SURROGATE_KEY, *value_columns).alias("_version"),
    )
    lookups_df = records_df.select(
        *keys, F.col(record_id).alias("_record"), F.col(moment).alias("_at")
    )
    combined_df, group_keys = with_sort_prefix_hash(
        versions_df.unionByName(lookups_df, allowMissingColumns=True), keys
    )
    hot_keys = find_hot_keys(combined_df, group_keys)
    key_aggs = {"_levels": F.collect_set(_level()), "_records": F.count("_record")}

    def match_regular_keys(df: DataFrame) -> DataFrame:
        return _find_best_match(
            aggregate_by_window(df, group_keys, key_aggs), group_keys, HotKeys()
        )

    def match_hot_keys(df: DataFrame) -> DataFrame:
        # There are few distinct load timestamps, so most versions of a hot key share an interval.
        interval_keys = [*group_keys, VALID_FROM, VALID_TO]
        candidates_df = get_latest_per_key(
            df.where(_is_version()), interval_keys, ["_version"]
        )
        deduplicated_df = staged(candidates_df.union(df.where(~_is_version())))
        return _find_best_match(
            aggregate_by_broadcast(deduplicated_df, group_keys, key_aggs),
            group_keys,
            hot_keys,
        )

    best_version = F.col("_best._version")
    return hot_keys.route(combined_df, match_regular_keys, match_hot_keys).select(
        F.col("_record").alias(record_id),
        best_version[SURROGATE_KEY].alias(VERSION_KEY),
        *[best_version[name].alias(name) for name in value_columns],
    )


def _is_version() -> Column:
    return F.col("_version").isNotNull()


def _tick(moment: str) -> Column:
    """Convert a timestamp column to epoch microseconds, offset to be positive."""
    return epoch_micros(F.col(moment)) + (1 << 62)


def _ends() -> tuple[Column, Column]:
    """Return the inclusive start and end of a version's interval, in offset microseconds."""
    return _tick(VALID_FROM), _tick(VALID_TO) - 1


def _level() -> Column:
    """Return the index of the highest bit in which a version's endpoints differ."""
    start, end = _ends()
    return F.length(F.bin(start.bitwiseXOR(end))) - 1


def _assign_time_buckets(combined_df: DataFrame) -> DataFrame:
    """Bucket each version's endpoints at its own level, and each record at every level of its key."""
    levels = F.when(_is_version(), F.array(_level())).otherwise(F.col("_levels"))
    ticks = F.when(_is_version(), F.array(*_ends())).otherwise(F.array(_tick("_at")))
    tick = F.col("_tick")
    bucket = F.call_function("shiftright", tick, F.col("_level"))
    # Left parts fall in even buckets, which are scanned forward. Odd buckets are scanned backward.
    position = F.when(bucket.bitwiseAND(1) == 0, tick).otherwise(-tick)
    return (
        combined_df.where(F.col("_records") > 0)
        .withColumn("_tick", F.explode(ticks))
        .withColumn("_level", F.explode_outer(levels))
        .withColumns({"_cell": bucket, "_position": position})
        .withColumn("_id", F.col("_version")[SURROGATE_KEY])
    )


def _find_best_match(
    combined_df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Scan each key's buckets in order and return the best matching version for each record."""
    bucketed_df = _assign_time_buckets(combined_df)
    window = SkewAwareWindow(
        bucketed_df, keys, ["_level", "_cell", "_position", "_record", "_id"], hot_keys
    )
    candidate = F.struct(VALID_FROM, "_version").alias("candidate")
    bucketed_candidate = F.when(_is_version(), F.struct("_level", "_cell", candidate))
    is_same_bucket = (F.col("_met._level") == F.col("_level")) & (
        F.col("_met._cell") == F.col("_cell")
    )
    return (
        window.scan(bucketed_df, _met=max_before(bucketed_candidate))
        .where(~_is_version())
        .groupBy(*keys, "_record")
        .agg(F.max(F.when(is_same_bucket, F.col("_met.candidate"))).alias("_best"))
    )
