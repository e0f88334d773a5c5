"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and lets Spark plan
the next one from actual sizes. Many edges may point to one node, so every join uses the skew-aware
``lookup``.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.errors import TablesyncError
from tablesync.operators.skew import find_hot_keys, lookup
from tablesync.sources.files import ParquetFiles, write_files, write_split
from tablesync.sources.workspace import staged, create_temp_dir

# Enough pointer-jumping iterations to reach the end of any acyclic chain that could be stored.
_MAX_DOUBLINGS = 48

# Arrow batches that a task holds in memory at once: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow edges ``(node, next)``, one per node, to each chain's end as ``(node, end, hops)``.

    Uses pointer jumping: in each iteration, an unfinished node replaces its pointer with that of
    the node it points to. Finished nodes are not rewritten.
    """
    spark = edges.sparkSession
    temp_dir = create_temp_dir(spark, "chains")
    initial_df = edges.select(
        "node", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops")
    )
    unfinished_files = write_files(
        initial_df.withColumn("finished", F.lit(False)), temp_dir
    )
    schema = unfinished_files.schema
    finished_dirs = ()

    for _ in range(_MAX_DOUBLINGS):
        pointers_df = ParquetFiles(
            finished_dirs + unfinished_files.folders, schema
        ).read(spark)
        next_hop_df = pointers_df.select(
            F.col("node").alias("end"), F.struct("*").alias("onward")
        )
        advanced_df = lookup(unfinished_files.read(spark), next_hop_df, ["end"]).select(
            "node",
            F.coalesce("onward.end", "end").alias("end"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.finished", F.lit(True)).alias("finished"),
        )
        state = F.when(F.col("finished"), "finished").otherwise("unfinished")
        partitions = write_split(
            advanced_df.withColumn("state", state), temp_dir, "state"
        )
        finished_dirs += partitions.part(["finished"], schema.names).folders
        unfinished_files = partitions.part(["unfinished"], schema.names)
        if not unfinished_files.folders:
            return ParquetFiles(finished_dirs, schema).read(spark).drop("finished")
    raise TablesyncError("the links hold a cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node in numeric edges ``(node, other)``.

    A component is labelled with one of its node IDs. Each iteration merges every node into the
    lowest-hash node it is known to reach, which shrinks any graph by a constant factor on average
    (randomised contraction; Boegeholz, Brand and Todor, ICDE 2020).
    """
    min_node = F.least("node", "other").alias("node")
    max_node = F.greatest("node", "other").alias("other")
    contractions = []
    for seed in count():
        edges = staged(
            edges.where(F.col("node") != F.col("other"))
            .select(min_node, max_node)
            .distinct()
        )
        if contractions and edges.isEmpty():
            break
        contractions.append(staged(_find_representatives(edges, seed)))
        edges = _contract_edges(edges, contractions[-1])

    labels_df = contractions.pop()
    for representatives in reversed(contractions):
        relabelled_df = lookup(
            representatives, labels_df.toDF("component", "final"), ["component"]
        )
        final_label = F.coalesce("final", "component").alias("component")
        labels_df = staged(relabelled_df.select("node", final_label))
    return labels_df


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any single chunk of edges.

    The search always covers direct neighbours, and reaches much further once the graph has shrunk.
    """

    # Nested so that it is serialized by value and executors do not need this package installed.
    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            src, dst, src_rank, dst_rank = pa.Table.from_batches(chunk).columns
            endpoints = np.append(src, dst)
            ranks = np.append(src_rank, dst_rank)
            nodes, first_index, inverse = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            rank_order = np.argsort(ranks[first_index])
            left, right = np.split(np.argsort(rank_order)[inverse], 2)
            labels = np.arange(len(nodes))
            while (labels[left] != labels[right]).any():
                low, high = np.sort([labels[left], labels[right]], axis=0)
                np.minimum.at(labels, high, low)
                while (labels != labels[labels]).any():
                    labels = labels[labels]
            yield pa.record_batch(
                {"node": nodes[rank_order], "reached": nodes[rank_order][labels]}
            )

    def hash_rank(name: str) -> Column:
        return F.xxhash64(F.col(name).cast("long"), F.lit(seed))

    endpoint_cols = [F.col(name).cast("long") for name in ("node", "other")]
    return (
        edges.select(
            *endpoint_cols,
            hash_rank("node").alias("node_rank"),
            hash_rank("other").alias("other_rank"),
        )
        .mapInArrow(find_local_representatives, "node long, reached long")
        .groupBy("node")
        .agg(F.min_by("reached", hash_rank("reached")).alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representatives."""
    hot_keys_by_endpoint = {
        endpoint: find_hot_keys(edges, [endpoint]) for endpoint in ("node", "other")
    }
    for endpoint, hot_keys in hot_keys_by_endpoint.items():
        joined_df = lookup(
            edges,
            representatives.toDF(endpoint, "leader"),
            [endpoint],
            "inner",
            hot_keys,
        )
        edges = joined_df.withColumn(endpoint, F.col("leader")).drop("leader")
    return edges
