"""Edit-distance self-join with a threshold that scales with string length.

As in ``edit_join``, strings are compared only if they share a segment, and thus a bucket;
``segment_cells`` finds those buckets.

One match per string is enough, so cheap checks run first: a string that shares more than a phrase
is compared with its best candidate, and one in an oversized bucket with its neighbours in sort
order. The remaining strings are searched against all earlier ones in ``families``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import get_shuffle_partitions
from tablesync.llm.edit_distance import within_variable_edits, within_edits_by_blocks
from tablesync.llm.edit_join import close_in_pairs, match_sorted_neighbours
from tablesync.llm.expressions import make_struct
from tablesync.llm.families import CLUSTER_SIMILARITY_THRESHOLD, match_within_clusters
from tablesync.llm.segment_cells import floor_div, find_shared_entries
from tablesync.operators.skew import HotKeys, find_hot_keys_by_weight, lookup
from tablesync.sources.workspace import materialize_compressed

_LANE_CROWDS = 64


def find_scaled_near_duplicates(
    strings: DataFrame,
    chars_per_edit: int,
    crowd: int = 64,
    task_segments: int = 100_000,
) -> DataFrame:
    """Return the ``id`` of each ``(id, text)`` row that matches a row with a smaller id.

    Two strings match if they are within one edit per ``chars_per_edit`` characters of the shorter
    one. Ids must be unique and texts non-null. The input is read several times, so it should be
    materialized, ideally with a ``length`` column holding each text's character count.

    A bucket is oversized if it holds more than ``crowd`` segments, and ``task_segments`` is the
    target number of segments per task. Both affect only performance, not the result.
    """

    def max_edits(left: Column, right: Column) -> Column:
        return floor_div(F.least(F.length(left), F.length(right)), chars_per_edit)

    def is_match(left: Column, right: Column) -> Column:
        return within_variable_edits(left, right, max_edits(left, right))

    def is_blockwise_match(left: Column, right: Column) -> Column:
        return within_edits_by_blocks(left, right, max_edits(left, right))

    members, entries = _assign_ordered_ids(
        strings, chars_per_edit, crowd, task_segments
    )
    texts = members.select("id", "text")
    candidates, hot = _select_best_candidates(entries, chars_per_edit)
    matched = materialize_compressed(
        close_in_pairs(candidates, texts, is_blockwise_match)
    )
    in_large_buckets = (
        members.where("crowded").join(matched, "id", "left_anti").select("id", "text")
    )
    matched = matched.unionByName(
        materialize_compressed(
            match_sorted_neighbours(in_large_buckets, is_blockwise_match)
        )
    )

    unresolved = _filter_unresolved_entries(entries, matched, hot)
    lane_rows = _LANE_CROWDS * crowd
    tile_chars = task_segments * chars_per_edit
    cluster_matches = match_within_clusters(
        unresolved, texts, is_match, chars_per_edit, lane_rows, tile_chars
    )
    matched = matched.unionByName(materialize_compressed(cluster_matches))
    return members.join(matched, "id", "left_semi").select(
        F.col("given_id").alias("id")
    )


def _assign_ordered_ids(
    strings: DataFrame, chars_per_edit: int, crowd: int, task_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return strings that share a bucket and their entries, with an order-preserving long ``id``."""
    if "length" not in strings.columns:
        strings = strings.withColumn("length", F.length("text"))
    # xxhash64 skips nulls, so also hash the id as a string to distinguish ids that contain them.
    id_hash = F.xxhash64("id", F.col("id").cast("string")).alias("serial")
    strings = strings.select(F.col("id").alias("given_id"), id_hash, "length", "text")
    entries = find_shared_entries(strings, chars_per_edit, task_segments)
    overlap_stats = entries.groupBy("serial").agg(
        (F.max("size") > crowd).alias("crowded"),
        F.sum(F.col("size") * F.col("segments")).alias("weight"),
        F.sum("segments").alias("shared"),
    )
    ranks = materialize_compressed(
        strings.select("serial", "given_id", "length")
        .join(overlap_stats, "serial")
        .repartitionByRange(get_shuffle_partitions(strings), "given_id")
        .sortWithinPartitions("given_id")
        .withColumn("id", F.monotonically_increasing_id())
    )
    members = strings.select("serial", "text").join(ranks, "serial")
    ranked = entries.join(ranks, "serial")
    has_high_overlap = (
        F.col("shared")
        > F.col("length") * CLUSTER_SIMILARITY_THRESHOLD / chars_per_edit
    ).alias("akin")
    return (
        materialize_compressed(members.select("id", "given_id", "crowded", "text")),
        materialize_compressed(
            ranked.select(
                "bucket",
                "indexed",
                "segments",
                "id",
                "length",
                "weight",
                has_high_overlap,
            )
        ),
    )


def _select_best_candidates(
    entries: DataFrame, chars_per_edit: int
) -> tuple[DataFrame, HotKeys]:
    """Return at most one ``(id, earlier)`` pair per ``akin`` string, and the hot bucket keys.

    Each bucket contributes two candidates: its first string, and the one that overlaps most with
    others, which is the likely source of a group of near duplicates.
    """
    candidate = make_struct(
        weight=F.col("weight"), age=-F.col("id"), length=F.col("length")
    )
    buckets = materialize_compressed(
        entries.groupBy("bucket").agg(
            F.array(F.max(candidate), F.min_by(candidate, "id")).alias("offers"),
            F.count("*").alias("size"),
        )
    )
    hot = find_hot_keys_by_weight(buckets, ["bucket"], "size")
    length = F.col("length")
    candidate_length = F.col("offer.length")
    best_pairs = (
        lookup(entries.where("akin"), buckets, ["bucket"], "inner", hot)
        .withColumn("offer", F.explode("offers"))
        .where(-F.col("offer.age") < F.col("id"))
        .where(
            F.abs(length - candidate_length)
            <= floor_div(F.least(length, candidate_length), chars_per_edit)
        )
        .groupBy("id")
        .agg((-F.max("offer")["age"]).alias("earlier"))
    )
    return materialize_compressed(best_pairs), hot


def _filter_unresolved_entries(
    entries: DataFrame, matched: DataFrame, hot: HotKeys
) -> DataFrame:
    """Keep the entries that can still produce a match for a string not in ``matched``."""
    flagged = entries.join(matched.withColumn("matched", F.lit(True)), "id", "left")
    is_unmatched = F.col("matched").isNull().alias("searching")
    flagged = materialize_compressed(
        flagged.select("bucket", "indexed", "segments", "id", is_unmatched)
    )
    buckets = flagged.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("id").alias("first"),
        F.max(F.when(F.col("searching"), F.col("id"))).alias("last_seeker"),
    )
    buckets = buckets.where(F.col("first") < F.col("last_seeker"))
    unresolved = lookup(flagged, buckets, ["bucket"], "inner", hot)
    return materialize_compressed(unresolved.where(F.col("id") <= F.col("last_seeker")))
