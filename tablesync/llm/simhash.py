"""Near-duplicate detection by SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated first, then partitioned into cells of bounded size such that any two
within the Hamming distance threshold share a cell. A ``GrayTree`` finds the matches in each cell,
and the edges from all cells are then merged into connected components.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablesync.functions.literals import array_literal
from tablesync.llm.batches import slice_batches, row_offsets
from tablesync.llm.documents import (
    document_key,
    select_documents_by_key,
    get_shuffle_partitions,
    text_or_empty,
)
from tablesync.llm.expressions import let, lower_ascii, words
from tablesync.llm.gray_tree import GrayTree
from tablesync.operators.graph import connected_components
from tablesync.operators.skew import find_hot_keys_by_weight, lookup
from tablesync.sources.workspace import staged


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_key`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Shingles are hashed with XXH64 after lower-casing A to Z, and repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is a single shingle, and one that is null or has
    no words has fingerprint zero.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = [F.get(tokens, start + offset) for offset in range(shingle_words)]
            return F.xxhash64(F.concat_ws(" ", *shingle))

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - shingle_words, F.lit(0))
        )
        return F.when(F.size(tokens) > 0, F.transform(starts, hash_shingle)).otherwise(
            F.lit([0])
        )

    @F.arrow_udf("long")
    def majority_vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_majority_bits, slice_batches(batches, 1 << 16))

    # The explode keeps the lambdas out of the UDF's argument, where Spark cannot plan them.
    shingle_hashes = F.explode(
        F.array(let(words(lower_ascii(text_or_empty())), hash_shingles))
    )
    hashed = docs.select(document_key(), shingle_hashes.alias("hashes"))
    return hashed.select("doc_key", majority_vote("hashes").alias("fingerprint"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents transitively, linking fingerprints within Hamming distance ``max_distance``.

    Returns, for every row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``kept`` (true for the row with that id) and ``doc_key``.

    A null text is treated as empty. ``component_id`` is null only if all ids in the group are. Rows
    with the same id and text get the same result; other ties on the id are broken by a hash of the
    text. Other columns are ignored.
    """
    fingerprints = staged(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.col("doc_key.doc_id").isNull().alias("nameless"), "doc_key")
    distinct = staged(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = build_similarity_edges(distinct.select("fingerprint"), max_distance)
    components = staged(
        distinct.join(
            connected_components(edges).toDF("fingerprint", "group"), "fingerprint"
        )
    )
    representatives = components.groupBy("group").agg(F.min("first").alias("leader"))
    with_representative = lookup(components, representatives, ["group"]).select(
        "fingerprint", "leader"
    )
    representative = F.coalesce("leader", "first")["doc_key"].alias("leader")
    assignments = staged(
        distinct.join(with_representative, "fingerprint", "left").select(
            "fingerprint", representative
        )
    )
    return lookup(fingerprints, assignments, ["fingerprint"]).select(
        "doc_key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("doc_key") == F.col("leader")).alias("kept"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row from each group of near duplicates, with all its columns.

    Among rows with the same id and text, the one whose other columns sort last as JSON is kept.
    """
    labeled = find_near_duplicates(docs, shingle_words, max_distance)
    return select_documents_by_key(docs, labeled.where("kept"))


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = 8192
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all matching pairs.

    The input holds distinct ``fingerprint`` values. Each tree holds at most ``cell_rows`` of them
    and emits at most one edge per fingerprint.
    """
    if not 0 <= max_distance < cell_rows.bit_length():
        raise ValueError(
            "the distance must lie between 0 and the binary logarithm of cell_rows"
        )

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        tree = GrayTree(cell["fingerprint"].to_numpy().view(np.uint64))
        nodes = tree.leaves.view(np.int64)
        roots = nodes[tree.first_reachable(max_distance)]
        return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})

    cells = _partition_into_cells(fingerprints, max_distance + 1, cell_rows)
    cells = cells.repartition(get_shuffle_partitions(cells), "cell")
    return cells.groupBy("cell").applyInArrow(find_cell_edges, "node long, other long")


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each non-empty list, two bits at a time in 32-bit counters."""
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    offsets = row_offsets(hash_lists)
    threshold = np.diff(offsets) // 2
    fingerprints = np.zeros(len(hash_lists), np.uint64)
    for bit in range(32):
        votes = np.add.reduceat((hashes >> bit) & 0x1_0000_0001, offsets[:-1])
        fingerprints |= ((votes & 0xFFFF_FFFF) > threshold).astype(np.uint64) << bit
        fingerprints |= ((votes >> 32) > threshold).astype(np.uint64) << (bit + 32)
    return pa.array(fingerprints.view(np.int64))


def _partition_into_cells(
    fingerprints: DataFrame, num_blocks: int, cell_rows: int
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows, splitting cells until none exceeds ``cell_rows``.

    The bits that vary within a cell are divided into one more block than the maximum Hamming
    distance. By the pigeonhole principle, any matching pair agrees on a whole block, and so lands
    in the subcell that the block's value hashes to.
    """
    root_cell = fingerprints.select(F.lit(0).cast("long").alias("cell"), "fingerprint")
    root_split = _plan_cell_splits(root_cell, num_blocks, cell_rows).first()
    if root_split is None:
        return root_cell
    masks = array_literal(root_split.masks, LongType())
    pending = root_cell.withColumns(
        {"masks": masks, "subcells": F.lit(root_split.subcells)}
    )
    finished = []

    block_hash = F.xxhash64("cell", F.col("fingerprint").bitwiseAND(F.col("mask")))
    subcell = F.xxhash64("cell", "mask", F.pmod(block_hash, "subcells")).alias("cell")
    while True:
        exploded = pending.withColumn("mask", F.explode("masks"))
        members = staged(exploded.select(subcell, "fingerprint"))
        oversized = staged(
            _plan_cell_splits(members, num_blocks, cell_rows).where(
                F.col("size") > cell_rows
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, members)
        hot_keys = find_hot_keys_by_weight(oversized, ["cell"], "size")
        finished.append(lookup(members, oversized, ["cell"], "left_anti", hot_keys))
        pending = lookup(members, oversized, ["cell"], "inner", hot_keys)


def _plan_cell_splits(members: DataFrame, num_blocks: int, cell_rows: int) -> DataFrame:
    """Return each cell's size, block bit masks and number of subcells per block."""
    varying = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    single_bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", one, i)
    )
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )
    masks = F.transform(
        F.sequence(F.lit(0), F.lit(num_blocks - 1)),
        lambda block: F.aggregate(
            F.filter(varying_bits, lambda _, i: i % num_blocks == block),
            zero,
            lambda a, b: a.bitwiseOR(b),
        ),
    )
    return (
        members.groupBy("cell")
        .agg(F.count("*").alias("size"), varying.alias("varying"))
        .select(
            "cell",
            "size",
            F.array_distinct(masks).alias("masks"),
            (F.ceil(2 * F.col("size") / cell_rows) + 1).alias("subcells"),
        )
    )
