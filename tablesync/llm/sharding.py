"""Balance shards by byte size using histogram sort (Kale and Krishnan, ICPP 1993).

Documents are ordered by a hash key. Each pass reads only keys and sizes, counts the exact bytes
below each candidate boundary, and adds candidates wherever none is close enough to a target split.
The documents themselves are then shuffled once.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablesync.functions.literals import array_literal
from tablesync.llm.documents import document_key, text_or_empty, salt_hot_ids
from tablesync.llm.expressions import bisect_right
from tablesync.sources.workspace import staged

_ID_BYTES = 8

# A key is 38 bits of the text hash, then 24 of the id hash so that many duplicates can be split.
_KEY_BITS = 62
_ID_BITS = 24
_PROBES_PER_GAP = 16

# A shard is sorted as several key ranges, one per task. Capping the number of ranges bounds the
# number of probes; a corpus that reaches the cap gets larger ranges.
_RANGE_BYTES = 128 << 20
_MAX_RANGES = 1 << 16
_RANGE_TOLERANCE = 0.25


@dataclass(frozen=True)
class _Histogram:
    """Cumulative bytes and rows at ascending probe keys, from the lowest to one past the highest."""

    probes: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 8), ``shard`` and ``slot`` (consecutive from 0 in each shard).

    Each boundary is within ``tolerance`` times the mean shard size of its ideal position, or else
    as close as whole documents allow. Identical texts are adjacent, and are split across shards
    only where the tolerance requires it. The result does not depend on the input partitioning.

    A null text is treated as empty, and a null id like any other id. Rows with the same id and text
    get consecutive slots in one shard, unless there are so many that the id is a hot key. With few
    documents, some shards stay empty. Existing columns with these three names are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = (F.octet_length(text_or_empty()).cast("long") + _ID_BYTES).alias("size")
    packed = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("doc"), "doc_id", "text"
    )
    keyed = salt_hot_ids(packed).select("doc", document_key(), _sort_key(), size)
    splitters, row_offsets = _find_range_boundaries(
        staged(keyed.select("key", "size")), num_shards, tolerance
    )
    ranges_per_shard = len(splitters) // num_shards
    first_slots = row_offsets - np.repeat(
        row_offsets[::ranges_per_shard], ranges_per_shard
    )

    with_range = keyed.withColumn(
        "range", bisect_right(F.col("key"), splitters[1:].tolist())
    )
    row_index = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_key")) - 1
    )
    first_slot = F.get(array_literal(first_slots.tolist(), LongType()), F.col("range"))
    shard = F.floor(F.col("range") / ranges_per_shard).cast("int")
    return with_range.select(
        "doc.*", "size", shard.alias("shard"), (first_slot + row_index).alias("slot")
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, tolerance: float = 0.001
) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded = assign_shards(docs, num_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _sort_key() -> Column:
    text_hash = F.shiftrightunsigned(
        F.xxhash64(text_or_empty()), 64 - _KEY_BITS + _ID_BITS
    )
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "copy"), 64 - _ID_BITS)
    return F.shiftleft(text_hash, _ID_BITS).bitwiseOR(id_hash).alias("key")


def _find_range_boundaries(
    key_sizes: DataFrame, num_shards: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's first key and row offset. Every shard has the same number of ranges."""
    histogram = _build_histogram(key_sizes, np.arange(257) << (_KEY_BITS - 8))
    total_bytes = int(histogram.bytes_below[-1])
    num_tasks = max(
        total_bytes // _RANGE_BYTES,
        4 * key_sizes.sparkSession.sparkContext.defaultParallelism,
    )
    ranges_per_shard = max(1, min(num_tasks, _MAX_RANGES) // num_shards)
    num_ranges = num_shards * ranges_per_shard
    targets = np.arange(num_ranges) * (total_bytes / num_ranges)
    max_error = np.full(num_ranges, _RANGE_TOLERANCE * total_bytes / num_ranges)
    max_error[::ranges_per_shard] = tolerance * total_bytes / num_shards

    while True:
        probes = histogram.probes
        bytes_below = histogram.bytes_below
        upper = np.clip(np.searchsorted(bytes_below, targets), 1, len(probes) - 1)
        nearest = np.where(
            targets - bytes_below[upper - 1] <= bytes_below[upper] - targets,
            upper - 1,
            upper,
        )
        splittable = (np.diff(probes) > 1) & (np.diff(histogram.rows_below) > 1)
        bins_to_split = np.unique(
            upper[
                (np.abs(bytes_below[nearest] - targets) > max_error)
                & splittable[upper - 1]
            ]
        )
        if not len(bins_to_split):
            return probes[nearest], histogram.rows_below[nearest]
        low = probes[bins_to_split - 1, None]
        high = probes[bins_to_split, None]
        step = np.maximum((high - low) // _PROBES_PER_GAP, 1)
        new_probes = np.minimum(low + step * np.arange(1, _PROBES_PER_GAP), high)
        histogram = _build_histogram(key_sizes, np.union1d(probes, new_probes))


def _build_histogram(key_sizes: DataFrame, probes: np.ndarray) -> _Histogram:
    """Build the histogram in one pass; each task emits one partial sum per bin between probes."""
    totals = np.zeros((len(probes), 2), np.int64)
    bins = key_sizes.groupBy(
        bisect_right(F.col("key"), probes.tolist()).alias("next_probe")
    )
    for next_probe, *sums in bins.agg(F.sum("size"), F.count("*")).collect():
        totals[next_probe] = sums
    return _Histogram(probes, *totals.cumsum(axis=0).T)
