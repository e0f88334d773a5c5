"""Similarity search within buckets that avoids enumerating all pairs of near-duplicates.

Near-duplicates share many buckets and would be paired again in each one. Instead, each string is
assigned to the cluster (``family``) of the string that comes first in most of its buckets, and a
bucket stores one sketch summary (``outline``) per cluster. A query string probes its own cluster
and each cluster whose summary it may match, once each, and stops at the first match. The clustering
affects only performance, not the result.

A string with no match is still compared with every earlier member that passes the sketch filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.count_sketch import (
    build_count_sketches,
    sketches_may_match,
    may_match_summary,
    summarize_sketches,
)
from tablesync.llm.documents import get_shuffle_partitions
from tablesync.llm.edit_join import PairPredicate
from tablesync.llm.expressions import make_struct
from tablesync.operators.skew import find_hot_keys_by_weight, lookup
from tablesync.sources.workspace import materialize_compressed

# Fraction of a string that must be shared to join a cluster, so one common phrase is not enough.
CLUSTER_SIMILARITY_THRESHOLD = 0.25
_BLOCKS_PER_TASK = 4
_MIN_PROBES_PER_LANE = 8


def match_within_clusters(
    entries: DataFrame,
    texts: DataFrame,
    is_match: PairPredicate,
    chars_per_edit: int,
    lane_rows: int,
    tile_chars: int,
) -> DataFrame:
    """Return the ids of query strings that match an earlier string. Ids may be repeated.

    Each entry has ``id``, ``searching``, ``indexed``, a ``segments`` count, and a ``bucket`` with
    its ``size`` and its ``first`` and ``last_seeker`` ids. A task holds about ``lane_rows``
    sketches or ``tile_chars`` characters at a time.
    """
    sketches = materialize_compressed(
        build_count_sketches(_assign_clusters(entries, texts, chars_per_edit))
    )
    candidates = materialize_compressed(
        _find_candidate_clusters(entries, sketches, chars_per_edit, lane_rows)
    )
    assignments = _plan_cluster_blocks(candidates, sketches, tile_chars).join(
        sketches.select("id", "card"), "id"
    )
    assignments = materialize_compressed(assignments.join(texts, "id"))

    def assign_blocks(df: DataFrame, lane: Column, tile: Column) -> DataFrame:
        tiled = df.select(
            "family", lane.alias("lane"), tile.alias("tile"), "card", "text"
        )
        return tiled.select(
            F.xxhash64("family", "lane", "tile").alias("block"), "card", "text"
        )

    probes = assign_blocks(
        assignments.where("visiting"),
        _hash_partition_id("lanes"),
        _explode_partition_ids("tiles"),
    )
    members = assign_blocks(
        assignments.where(~F.col("visiting")),
        _explode_partition_ids("lanes"),
        _hash_partition_id("tiles"),
    )
    members = members.toDF("home", "earlier", "earlier_text").repartition(
        get_shuffle_partitions(assignments), "home"
    )
    sketch, earlier = F.col("card"), F.col("earlier")
    is_candidate = (earlier["id"] < sketch["id"]) & sketches_may_match(
        sketch, earlier, chars_per_edit
    )
    matches = F.when(is_candidate, is_match(F.col("text"), F.col("earlier_text")))
    # A broadcast join would run all comparisons in the few tasks that read the probe side.
    join_condition = (F.col("block") == F.col("home")) & matches
    return probes.join(members.hint("merge"), join_condition, "left_semi").select(
        "card.id"
    )


def _assign_clusters(
    entries: DataFrame, texts: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Return rows of ``(id, searching, family, text)``. A cluster id never exceeds a member's id."""
    best_sources = (
        entries.repartition(get_shuffle_partitions(entries), "id")
        .groupBy("id", "searching", "first")
        .agg(F.sum("segments").alias("segments"))
        .groupBy("id", "searching")
        .agg(
            F.max(make_struct(segments=F.col("segments"), age=-F.col("first"))).alias(
                "source"
            )
        )
    )
    threshold = F.greatest(
        F.length("text") * CLUSTER_SIMILARITY_THRESHOLD / chars_per_edit, F.lit(1)
    )
    cluster_id = F.when(
        F.col("source.segments") > threshold, -F.col("source.age")
    ).otherwise(F.col("id"))
    joined = best_sources.hint("merge").join(texts, "id")
    return joined.select("id", "searching", cluster_id.alias("family"), "text")


def _find_candidate_clusters(
    entries: DataFrame, sketches: DataFrame, chars_per_edit: int, lane_rows: int
) -> DataFrame:
    """Pair each query ``id`` with every cluster (``family``) that may contain an earlier match."""
    string_id = F.col("id")
    sketch = F.col("card")
    summary = F.col("outline")
    entries = entries.withColumn("lanes", F.ceil(F.col("size") / lane_rows))

    def join_sketches(condition: Column) -> DataFrame:
        filtered = entries.where(condition).select("id", "bucket", "lanes", "indexed")
        return filtered.join(sketches.drop("searching"), "id")

    queries = join_sketches(F.col("searching") & (string_id > F.col("first")))
    summaries = (
        join_sketches(string_id < F.col("last_seeker"))
        .groupBy("bucket", "lanes", F.col("family").alias("other"))
        .agg(
            F.bool_or("indexed").alias("any_indexed"),
            summarize_sketches(sketch).alias("outline"),
        )
        .select(
            "bucket",
            _explode_partition_ids("lanes").alias("lane"),
            "other",
            "any_indexed",
            "outline",
        )
    )
    cross_cluster = (
        summaries.repartition(get_shuffle_partitions(entries), "bucket", "lane")
        .join(
            queries.withColumn("lane", _hash_partition_id("lanes")), ["bucket", "lane"]
        )
        # Skip probe-probe pairs: one side of a pair must be an indexed segment.
        .where(F.col("indexed") | F.col("any_indexed"))
        .where((F.col("other") != F.col("family")) & (summary["id"] < string_id))
        .where(may_match_summary(sketch, summary, chars_per_edit))
        .select("id", F.col("other").alias("family"))
        .distinct()
    )
    same_cluster = sketches.where(F.col("searching") & (F.col("family") < string_id))
    return cross_cluster.unionByName(same_cluster.select("id", "family"))


def _plan_cluster_blocks(
    candidates: DataFrame, sketches: DataFrame, tile_chars: int
) -> DataFrame:
    """Return the probes and members of each candidate cluster, with its lane and tile counts.

    Members are partitioned into tiles that fit in a task. Probes are partitioned into lanes in
    proportion to the cluster's share of the total work, so the extra lanes replicate at most a few
    tiles per task.
    """
    length = F.col("card.length")
    num_probes = F.col("count")
    num_members = F.col("members")
    cluster_sizes = sketches.groupBy("family").agg(
        F.count("*").alias("members"),
        F.sum(length).alias("chars"),
        F.sum(F.pow(length, 2)).alias("cost"),
    )
    workloads = materialize_compressed(
        cluster_sizes.join(candidates.groupBy("family").count(), "family").select(
            "family",
            num_probes,
            (num_probes + num_members).alias("seats"),
            (num_probes * F.col("cost")).alias("work"),
            F.least(F.floor(F.col("chars") / tile_chars) + 1, num_members).alias(
                "tiles"
            ),
        )
    )
    work_fraction = F.col("work") / (workloads.agg(F.sum("work")).first()[0] or 1)
    num_blocks = work_fraction * _BLOCKS_PER_TASK * get_shuffle_partitions(workloads)
    num_lanes = (
        F.floor(F.least(num_blocks / F.col("tiles"), num_probes / _MIN_PROBES_PER_LANE))
        + 1
    )
    assignments = candidates.withColumn("visiting", F.lit(True)).unionByName(
        sketches.select("id", "family", F.lit(False).alias("visiting"))
    )
    grids = workloads.select("family", "tiles", num_lanes.alias("lanes"))
    return lookup(
        assignments,
        grids,
        ["family"],
        "inner",
        find_hot_keys_by_weight(workloads, ["family"], "seats"),
    )


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(num_partitions_col))


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(num_partitions_col) - 1))
