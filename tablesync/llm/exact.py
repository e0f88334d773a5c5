"""Exact deduplication using an extendible hash index (Fagin et al., TODS 1979).

The leading bits of a text's hash select a directory slot, which maps to a bucket. Each bucket is
processed by one task, which compares the texts in its hash range byte by byte, resolves hash
collisions by chaining, and writes the bucket's file. Texts are shuffled only to that task.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tablesync.functions.literals import array_literal
from tablesync.llm.documents import document_key, last_document_by_key
from tablesync.llm.expressions import let, lower_ascii, make_struct
from tablesync.operators.skew import HotKeys, find_hot_keys_by_weight, lookup
from tablesync.sources.workspace import staged

# Caps the directory size, since it is sent to every task. Buckets at this depth grow and may spill.
_MAX_DEPTH = 18
_DEPTH_HEADROOM = 4
_ROW_OVERHEAD_BYTES = 48
_MIN_BUCKET_BYTES = 1 << 20
_MAX_BUCKET_BYTES = 256 << 20

# Keys whose duplicates would fill this fraction of a bucket are pre-aggregated before bucketing.
_HOT_KEY_FRACTION = 0.25


@dataclass(frozen=True)
class Directory:
    """Mapping from the leading ``depth`` bits of a hash to a bucket id."""

    depth: int
    buckets: tuple[int, ...]

    @classmethod
    def grown_for(cls, prefix_bytes: np.ndarray, capacity: float) -> "Directory":
        """Start with two buckets and split those over capacity, doubling the directory as needed.

        ``prefix_bytes`` holds the byte count for each fixed-length hash prefix; that length caps
        the depth. When the directory doubles, an unsplit bucket keeps both halves of its slots.
        """
        is_bucket_start = np.ones(2, bool)
        while len(is_bucket_start) < len(prefix_bytes):
            over_capacity = (
                prefix_bytes.reshape(len(is_bucket_start), -1).sum(axis=1) > capacity
            )
            if not over_capacity.any():
                break
            is_bucket_start = np.column_stack([is_bucket_start, over_capacity]).ravel()
        depth = len(is_bucket_start).bit_length() - 1
        return cls(depth, tuple((is_bucket_start.cumsum() - 1).tolist()))

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket id for a hash key."""
        return F.get(
            array_literal(self.buckets, IntegerType()), _hash_prefix(key, self.depth)
        )


def find_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    bucket_bytes: int | None = None,
    hash_bits: int = 64,
) -> DataFrame:
    """Group identical texts and mark the row with the largest id in each group as kept.

    Returns, for every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of
    the normalized text) and ``doc_key``. ``ignore_case`` applies to ASCII letters only.
    ``bucket_bytes`` is the bucket capacity, by default between 1 and 256 MiB to keep all cores
    busy. Lowering ``hash_bits`` lengthens the collision chains. Neither setting affects the result.

    Null text is treated as empty, and a null id sorts lowest. Rows with the same id and text are
    each counted and get the same result; other ties on id are broken by a hash of the original
    text. Other columns are ignored.
    """
    records = docs.select(document_key(), _key_and_text(ignore_case, hash_bits))
    keys = staged(records.select("doc_key", "key", _record_bytes().alias("bytes")))

    directory, hot_keys = _plan_buckets(keys, bucket_bytes)
    index = staged(_build_bucket_index(records, directory, hot_keys))
    return _probe_index(index, keys, records, hot_keys).select(
        "doc_key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_key") == F.col("keeper")).alias("kept"),
        "text_sha256",
        "doc_key",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    bucket_bytes: int | None = None,
    hash_bits: int = 64,
) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps for each group, with all its columns.

    Buckets hold full rows here, so documents are shuffled once and no join is needed. The result
    has one partition per bucket. Among rows with the same id and text, the one whose remaining
    columns sort last as JSON is kept.
    """
    records = docs.select(
        F.struct("*").alias("doc"), _key_and_text(ignore_case, hash_bits)
    )
    # Each task holds two copies of a text: the original and the normalized one.
    keys = staged(records.select("key", (2 * _record_bytes()).alias("bytes")))
    directory, hot_keys = _plan_buckets(keys, bucket_bytes)

    def deduplicate(df: DataFrame, *group_cols: str) -> DataFrame:
        text = _normalize_text(F.col("doc.text"), ignore_case).alias("text")
        return (
            df.groupBy(*group_cols, "key", text)
            .agg(last_document_by_key())
            .drop("text")
        )

    pre_aggregated = hot_keys.route(records.drop("text"), lambda df: df, deduplicate)
    return deduplicate(
        _partition_by_bucket(pre_aggregated, directory), "bucket"
    ).select("doc.*")


def _normalize_text(text: Column, ignore_case: bool) -> Column:
    filled = F.coalesce(text, F.lit(""))
    return lower_ascii(filled) if ignore_case else filled


def _key_and_text(ignore_case: bool, hash_bits: int) -> Column:
    """Generate the columns ``key`` (hash of the normalized text) and ``text`` (normalized text)."""
    text = _normalize_text(F.col("text"), ignore_case)
    mask = -1 << (64 - hash_bits)
    keyed = let(text, lambda x: make_struct(key=F.xxhash64(x).bitwiseAND(mask), text=x))
    return F.inline(F.array(keyed))


def _record_bytes() -> Column:
    return F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES


def _hash_prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int")


def _plan_buckets(keys: DataFrame, capacity: int | None) -> tuple[Directory, HotKeys]:
    """Return the directory and the hot keys, whose skew cannot be fixed by splitting buckets."""
    total_bytes = keys.agg(F.sum("bytes")).first()[0] or 1
    target_bytes = total_bytes // (
        2 * keys.sparkSession.sparkContext.defaultParallelism
    )
    capacity = capacity or min(max(target_bytes, _MIN_BUCKET_BYTES), _MAX_BUCKET_BYTES)

    dup_bytes = keys.groupBy("key").agg(
        (F.sum("bytes") - F.max("bytes")).alias("copied")
    )
    hot_keys = find_hot_keys_by_weight(
        dup_bytes, ["key"], "copied", _HOT_KEY_FRACTION * capacity
    )

    max_depth = min(
        math.ceil(math.log2(total_bytes / capacity + 1)) + _DEPTH_HEADROOM, _MAX_DEPTH
    )
    cold_keys = keys.where(~hot_keys.mask) if hot_keys else keys
    prefix_bytes = np.zeros(1 << max_depth, np.int64)
    for prefix, size in (
        cold_keys.groupBy(_hash_prefix(F.col("key"), max_depth)).sum("bytes").collect()
    ):
        prefix_bytes[prefix] = size
    return Directory.grown_for(prefix_bytes, capacity), hot_keys


def _partition_by_bucket(df: DataFrame, directory: Directory) -> DataFrame:
    """Add a ``bucket`` column and repartition into one partition per bucket."""
    bucketed = df.withColumn("bucket", directory.bucket_of(F.col("key")))
    return bucketed.repartitionById(directory.buckets[-1] + 1, "bucket")


def _build_bucket_index(
    records: DataFrame, directory: Directory, hot_keys: HotKeys
) -> DataFrame:
    """Build an index with one entry per distinct text, partitioned by bucket and sorted by hash.

    Only entries with a hash collision retain their text, since nothing else distinguishes them.
    """
    aggs = [F.max("keeper").alias("keeper"), F.sum("group_size").alias("group_size")]
    entries = records.select(
        "key",
        "text",
        F.col("doc_key").alias("keeper"),
        F.lit(1).cast("long").alias("group_size"),
    )
    pre_aggregated = hot_keys.route(
        entries, lambda df: df, lambda df: df.groupBy("key", "text").agg(*aggs)
    )
    has_collision = F.count("*").over(Window.partitionBy("bucket", "key")) > 1
    return (
        _partition_by_bucket(pre_aggregated, directory)
        .groupBy("bucket", "key", "text")
        .agg(*aggs)
        .withColumns({"text_sha256": F.sha2("text", 256), "chained": has_collision})
        .withColumn("text", F.when(F.col("chained"), F.col("text")))
    )


def _probe_index(
    index: DataFrame, keys: DataFrame, records: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join each row to its index entry. Only hashes with collisions need a text comparison."""
    collision_free = index.where(~F.col("chained")).drop("text")
    matched = lookup(keys.drop("bytes"), collision_free, ["key"], "inner", hot_keys)
    chains = index.where("chained")
    if chains.isEmpty():
        return matched
    chains = staged(chains)
    chained_keys = chains.select("key").distinct()
    colliding = staged(lookup(records, chained_keys, ["key"], "left_semi", hot_keys))
    return matched.unionByName(
        lookup(colliding, chains, ["key", "text"], "inner").drop("text")
    )
