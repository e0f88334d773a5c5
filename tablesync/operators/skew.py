"""Skew-resistant aggregations and joins for data where one key has a large share of the rows.

Placeholder values and frequently updated records produce such hot keys. Spark's built-in skew
handling covers neither windows nor joins fed by an aggregation, so hot keys are detected by
sampling and routed through a separate path that avoids shuffling them into a single task. Both
paths give the same result: the sample only affects performance.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablesync.operators.grouping import SORT_PREFIX_HASH
from tablesync.sources.sizes import estimate_input_bytes
from tablesync.sources.workspace import staged

_log = logging.getLogger(__name__)

# Session config for the minimum row count at which a key is considered hot.
HOT_KEY_THRESHOLD_CONF = "spark.tablesync.hotKeyRows"
_DEFAULT_HOT_KEY_THRESHOLD = 50_000

# This bounds every broadcast below. A key outside the 10,000 largest has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLES_AT_THRESHOLD = 32

# Tables smaller than the hot-key threshold times this row size are not worth sampling.
_TYPICAL_ROW_BYTES = 64

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys and their estimated total row count."""

    fields: tuple[StructField, ...] = ()
    hashes: tuple[int, ...] = ()
    row_count: float = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def key_hash(self) -> Column:
        """The key hash expression, usable on any DataFrame that has the key columns."""
        return F.xxhash64(*[F.col(f.name).try_cast(f.dataType) for f in self.fields])

    @cached_property
    def mask(self) -> Column:
        """Whether a row's key is hot. Never null."""
        return self.key_hash.isin(*self.hashes)

    def route(
        self, df: DataFrame, ordinary: Transform, crowded: Transform
    ) -> DataFrame:
        """Apply ``crowded`` to hot-key rows and ``ordinary`` to the rest, and union the results."""
        if not self:
            return ordinary(df)
        return ordinary(df.where(~self.mask)).unionByName(crowded(df.where(self.mask)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot in this session."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(_DEFAULT_HOT_KEY_THRESHOLD)))


def get_sample_rate(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLES_AT_THRESHOLD / get_hot_key_threshold(spark))


def materialize_sample(df: DataFrame) -> DataFrame | None:
    """Materialize a reusable sample, or return None if the table is too small to need one."""
    spark = df.sparkSession
    if estimate_input_bytes(df) < get_hot_key_threshold(spark) * _TYPICAL_ROW_BYTES:
        return None
    return staged(df.sample(fraction=get_sample_rate(spark), seed=0))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> HotKeys:
    """Find the hot keys in one pass that reads only the key columns.

    To skip that pass, provide a ``sample`` drawn at the rate returned by ``get_sample_rate``.
    """
    hash_columns = [SORT_PREFIX_HASH] if SORT_PREFIX_HASH in keys else keys
    empty_hot_keys = HotKeys(tuple(df.schema[key] for key in hash_columns))
    threshold = get_hot_key_threshold(df.sparkSession)
    if estimate_input_bytes(df) < threshold * _TYPICAL_ROW_BYTES:
        return empty_hot_keys
    sample_rate = get_sample_rate(df.sparkSession)
    if sample is None:
        sample = df.select(*keys).sample(fraction=sample_rate, seed=0)
    top_keys = (
        sample.groupBy(empty_hot_keys.key_hash.alias("key_hash"))
        .agg(F.count("*").alias("samples"))
        .where(F.col("samples") >= threshold * sample_rate)
        .orderBy(F.desc("samples"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    row_count = sum(row.samples for row in top_keys) / sample_rate
    _log.info("%d hot keys hold about %d rows", len(top_keys), row_count)
    return HotKeys(
        empty_hot_keys.fields, tuple(row.key_hash for row in top_keys), row_count
    )


def find_hot_keys_by_weight(
    totals_df: DataFrame,
    keys: Sequence[str],
    weight_column: str,
    threshold: float | None = None,
) -> HotKeys:
    """Find hot keys from precomputed weights. ``totals_df`` must have one row per key.

    If ``threshold`` is omitted, the weight is treated as a row count.
    """
    empty_hot_keys = HotKeys(tuple(totals_df.schema[key] for key in keys))
    hot_df = totals_df.where(
        F.col(weight_column)
        >= (threshold or get_hot_key_threshold(totals_df.sparkSession))
    )
    top_keys = (
        hot_df.select(empty_hot_keys.key_hash, weight_column)
        .orderBy(F.desc(weight_column))
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(
        empty_hot_keys.fields,
        tuple(row[0] for row in top_keys),
        sum(row[1] for row in top_keys),
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *steps: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row, like ``over(partitionBy(keys))``.

    Each step maps new column names to single aggregate calls, which may reference columns from
    earlier steps. Hot-key rows are not shuffled: they are staged once and aggregated map-side,
    and the single result row per hot key is joined back by broadcast.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    return hot.route(
        df,
        ordinary=lambda subset: aggregate_by_window(subset, keys, *steps),
        crowded=lambda subset: aggregate_by_broadcast(staged(subset), keys, *steps),
    )


def aggregate_by_window(
    df: DataFrame, keys: Sequence[str], *steps: Mapping[str, Column]
) -> DataFrame:
    """Compute ``with_group_aggregates`` for non-hot keys using a window."""
    window = Window.partitionBy(*keys)
    for step in steps:
        df = df.withColumns({name: agg.over(window) for name, agg in step.items()})
    return df


def aggregate_by_broadcast(
    hot_df: DataFrame, keys: Sequence[str], *steps: Mapping[str, Column]
) -> DataFrame:
    """Compute ``with_group_aggregates`` for up to ``MAX_HOT_KEYS`` hot keys by broadcast join."""
    keyed_df = hot_df.withColumn("_group", F.struct(*keys))
    enriched_df, prior_aggs = keyed_df, {}
    for step in steps:
        totals_df = enriched_df.groupBy("_group").agg(
            *[v.alias(n) for n, v in (prior_aggs | step).items()]
        )
        prior_aggs |= {name: F.first(name) for name in step}
        enriched_df = keyed_df.join(F.broadcast(totals_df), "_group")
    return enriched_df.drop("_group")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left, inner, semi or anti join to a lookup table with at most one row per join key.

    Hot-key rows of ``df`` use a broadcast join to avoid a shuffle.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    return hot.route(
        df,
        ordinary=lambda subset: subset.join(lookup_df, list(keys), how),
        crowded=lambda subset: subset.join(
            F.broadcast(lookup_df.where(hot.mask)), list(keys), how
        ),
    )
