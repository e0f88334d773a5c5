"""An edit-distance self-join by segment partitioning (Li, Deng, Wang and Feng, VLDB 2012).

Each string is indexed under ``max_edits + 1`` segments, so any near duplicate contains one of them
unchanged, at nearly the same position. Only strings that share a segment bucket are compared.

Templates and frequently copied lines create hot buckets. This skew is handled exactly, in three
steps: strings that match a neighbour in sort order stop searching; the bucket is repartitioned on
the parts its strings do not share; and any bucket that is still hot is compared in tiles.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.documents import get_shuffle_partitions
from tablesync.llm.edit_distance import characters, common_prefix_length, within_edits
from tablesync.llm.expressions import let, make_struct
from tablesync.operators.skew import (
    find_hot_keys_by_weight,
    get_hot_key_threshold,
    lookup,
)
from tablesync.sources.workspace import staged, materialize_compressed

_MAX_REPARTITION_ROUNDS = 2
_TILE_SIZE_FACTOR = 8
_NEIGHBOURHOOD_SIZES = (1, 8, 64)

PairPredicate = Callable[[Column, Column], Column]


def segments(text: Column, max_edits: int) -> Column:
    """Return a text's index and probe segments as ``(bucket, indexed, start, width)`` structs.

    The segment width is derived from the string length and is part of the bucket key. The last
    segment is anchored at the end. In any match, some unchanged segment has no more edits than
    segments on either side of it, which bounds how far it can have shifted.
    """
    shifts = [
        (segment_index, shift)
        for segment_index in range(max_edits)
        for shift in range(
            -min(segment_index, max_edits - segment_index), segment_index + 1
        )
    ]

    def segments_for_length(length: Column) -> Column:
        def segments_for_width(width: Column, width_index: Column) -> Column:
            def build_entry(
                segment_index: int, start: Column, is_unshifted: bool
            ) -> Column:
                bucket = F.xxhash64(
                    width, F.lit(segment_index), F.substring(text, start + 1, width)
                )
                return make_struct(
                    bucket=bucket,
                    indexed=(width_index == 0) & is_unshifted,
                    start=start,
                    width=width,
                )

            leading = [
                build_entry(segment_index, segment_index * width + shift, shift == 0)
                for segment_index, shift in shifts
            ]
            return F.array(*leading, build_entry(max_edits, length - width, True))

        # Each string probes for strings of the same length or up to ``max_edits`` shorter.
        widths = F.array(
            _segment_width(length, max_edits),
            _segment_width(length - max_edits, max_edits),
        )
        return F.flatten(F.transform(F.array_distinct(widths), segments_for_width))

    return let(F.length(text), segments_for_length)


def find_near_duplicates(
    strings: DataFrame, max_edits: int, crowd: int = 512
) -> DataFrame:
    """Return the ``id`` of each ``(id, text)`` row within ``max_edits`` of a row with a smaller id.

    Ids must be unique and texts non-null. A bucket is hot if more than ``crowd`` of its entries are
    still searching for a match. This threshold affects only the execution strategy, not the result.
    """
    signature = make_struct(
        id=F.col("id"), length=F.length("text"), sketch=_bigram_sketch(F.col("text"))
    )
    strings = staged(strings.select(signature.alias("card"), "text"))
    texts = strings.select("card.id", "text")
    members = strings.withColumns(
        {"scope": F.lit(0).cast("long"), "searching": F.lit(True)}
    )
    is_match = partial(within_edits, max_edits=max_edits)

    entry_dfs, match_dfs = [], []
    for depth in range(_MAX_REPARTITION_ROUNDS + 1):
        entries = _shared_bucket_entries(members, max_edits)
        needs_repartition = (F.col("seekers") > crowd) & (
            depth < _MAX_REPARTITION_ROUNDS
        )
        entry_dfs.append(entries.where(~needs_repartition))
        if entries.where(needs_repartition).isEmpty():
            break
        members = _strip_shared_parts(entries.where(needs_repartition), members)
        if depth == 0:
            hot_texts = texts.join(members.select("card.id"), "id", "left_semi")
            match_dfs.append(staged(match_sorted_neighbours(hot_texts, is_match)))
            members = _mark_matched(members, match_dfs[0])

    entries = reduce(DataFrame.unionByName, entry_dfs)
    may_match = partial(_bigram_sketches_may_match, max_edits=max_edits)
    match_dfs.append(match_within_buckets(entries, texts, may_match, is_match, crowd))
    return reduce(DataFrame.unionByName, match_dfs).distinct()


def match_within_buckets(
    entries: DataFrame,
    texts: DataFrame,
    may_match: PairPredicate,
    close: PairPredicate,
    crowd: int,
) -> DataFrame:
    """Return the ids of searching entries that are ``close`` to one with a smaller id in their bucket.

    Texts are joined only for pairs whose ``card`` signatures pass the ``may_match`` pre-filter.
    """
    candidates = materialize_compressed(
        _generate_candidate_pairs(entries, may_match, _TILE_SIZE_FACTOR * crowd)
    )
    return close_in_pairs(candidates, texts, close)


def close_in_pairs(
    candidates: DataFrame, texts: DataFrame, close: PairPredicate
) -> DataFrame:
    """Return the distinct ``id`` values of the ``(id, earlier)`` pairs whose texts satisfy ``close``."""
    pairs = lookup(
        candidates, texts.toDF("earlier", "earlier_text"), ["earlier"], "inner"
    )
    pairs = pairs.repartition(get_shuffle_partitions(pairs), "id").join(texts, "id")
    return _verify_pairs(pairs, close)


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width, rounding large widths down so most strings probe only one width."""
    width = F.greatest(F.floor(length / (max_edits + 1)), F.lit(0)).cast("int")
    return F.when(width < 16, width).otherwise(width.bitwiseAND(~3))


def _bigram_sketch(text: Column) -> Column:
    """Build a 128-bit parity sketch of character bigrams. One edit flips at most four bits."""

    def hash_bigrams(chars: Column) -> Column:
        return F.transform(chars, lambda char, i: F.hash(char, F.get(chars, i + 1)))

    def parity_bits(hashes: Column) -> Column:
        zero = F.lit(0).cast("long")
        one = F.lit(1).cast("long")
        return F.aggregate(
            hashes,
            zero,
            lambda acc, bit: acc.bitwiseXOR(F.call_function("shiftleft", one, bit)),
        )

    return let(
        let(characters(text), hash_bigrams),
        lambda hashes: make_struct(
            low=parity_bits(F.filter(hashes, lambda value: value < 0)),
            high=parity_bits(F.filter(hashes, lambda value: value >= 0)),
        ),
    )


def _bigram_sketches_may_match(left: Column, right: Column, max_edits: int) -> Column:
    low, high = (
        left["sketch"][field].bitwiseXOR(right["sketch"][field])
        for field in ("low", "high")
    )
    within_hamming_bound = F.bit_count(low) + F.bit_count(high) <= 4 * max_edits
    return within_hamming_bound & (F.abs(left["length"] - right["length"]) <= max_edits)


def _shared_bucket_entries(members: DataFrame, max_edits: int) -> DataFrame:
    """Return the entries of buckets that can yield a pair, with ``size`` and ``seekers`` counts."""
    entries = staged(
        members.select(
            "scope", "card", "searching", F.inline(segments(F.col("text"), max_edits))
        ).withColumn("bucket", F.xxhash64("scope", "bucket"))
    )
    can_yield_pair = (F.count("*") > 1) & F.bool_or("indexed") & F.bool_or("searching")
    buckets = staged(
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.count_if("searching").alias("seekers"),
            can_yield_pair.alias("useful"),
        )
        .where(
            F.col("useful")
            | (F.col("size") >= get_hot_key_threshold(members.sparkSession))
        )
    )
    hot_keys = find_hot_keys_by_weight(buckets, ["bucket"], "size")
    return staged(
        lookup(
            entries,
            buckets.where("useful").drop("useful"),
            ["bucket"],
            "inner",
            hot_keys,
        )
    )


def _strip_shared_parts(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Turn each bucket into its own scope and remove the parts that all its strings share.

    This removes the segment, plus the common prefix and suffix of the text before it and of the
    text after it. Removing what two matching strings share does not increase their edit distance.
    """
    start = F.col("start")
    end = F.col("start") + F.col("width")
    sides = {"before": F.left("text", start), "after": F.substr("text", end + 1)}
    parts = staged(
        entries.join(members.select("scope", "card", "text"), ["scope", "card"])
        .withColumns(sides)
        .select(F.col("bucket").alias("scope"), "card", "searching", *sides)
    )

    def common_affix_lengths(side: str) -> Column:
        prefix_length = common_prefix_length(F.min(side), F.max(side))
        suffix_length = common_prefix_length(
            F.min(F.reverse(side)), F.max(F.reverse(side))
        )
        return make_struct(
            head=prefix_length,
            both=F.least(prefix_length + suffix_length, F.min(F.length(side))),
        )

    def strip_affixes(side: str) -> Column:
        affix_lengths = F.col("ends")[side]
        return F.substring(
            side, affix_lengths["head"] + 1, F.length(side) - affix_lengths["both"]
        )

    affixes = parts.groupBy("scope").agg(
        make_struct(**{s: common_affix_lengths(s) for s in sides}).alias("ends")
    )
    text = F.concat(*map(strip_affixes, sides)).alias("text")
    return lookup(parts, staged(affixes), ["scope"]).select(
        "scope", "card", "searching", text
    )


def match_sorted_neighbours(texts: DataFrame, close: PairPredicate) -> DataFrame:
    """Return the ids of strings that are ``close`` to the lowest-id string in a sorted neighbourhood."""
    sort_keys = F.length("text"), F.col("text")
    partitioned_df = texts.repartitionByRange(get_shuffle_partitions(texts), *sort_keys)
    partitioned_df = staged(partitioned_df.withColumn("range", F.spark_partition_id()))
    window = Window.partitionBy("range").orderBy(*sort_keys)
    neighbour = make_struct(earlier=F.col("id"), earlier_text=F.col("text"))
    earliest = [
        F.min(neighbour).over(window.rowsBetween(-radius, radius))
        for radius in _NEIGHBOURHOOD_SIZES
    ]
    pairs = (
        partitioned_df.repartitionById(get_shuffle_partitions(texts), "range")
        .select("id", "text", F.array_distinct(F.array(*earliest)).alias("earliest"))
        .select("id", "text", F.inline("earliest"))
    )
    return _verify_pairs(pairs.where(F.col("earlier") < F.col("id")), close)


def _mark_matched(members: DataFrame, matched_ids: DataFrame) -> DataFrame:
    joined_df = members.join(
        matched_ids, members["card.id"] == matched_ids["id"], "left"
    )
    return staged(joined_df.withColumn("searching", F.col("id").isNull()).drop("id"))


def _generate_candidate_pairs(
    entries: DataFrame, may_match: PairPredicate, tile_rows: int
) -> DataFrame:
    """Return the ``(id, earlier)`` pairs that share a bucket and whose signatures pass ``may_match``."""
    num_tiles = F.ceil(F.col("size") / tile_rows)
    tiled_df = entries.select(
        "bucket",
        "card",
        "indexed",
        "searching",
        F.pmod(F.xxhash64("card"), num_tiles).alias("own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("any"),
    )
    # Probes are never joined to each other: at least one side of a pair is an indexed segment.
    partner_flags = F.when(F.col("indexed"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    searching_df = tiled_df.where("searching").select(
        "bucket", F.explode(partner_flags).alias("indexed"), "own", "any", "card"
    )
    partners_df = tiled_df.select("bucket", "indexed", "any", "own", "card")
    join_keys = ["bucket", "indexed", "row", "column"]
    later, earlier = F.col("later"), F.col("earlier")
    return (
        searching_df.toDF(*join_keys, "later")
        .repartition(get_shuffle_partitions(entries), *join_keys)
        .join(partners_df.toDF(*join_keys, "earlier"), join_keys)
        .where(may_match(later, earlier))
        .where(earlier["id"] < later["id"])
        .select(later["id"].alias("id"), earlier["id"].alias("earlier"))
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, close: PairPredicate) -> DataFrame:
    return (
        pairs.where(close(F.col("text"), F.col("earlier_text"))).select("id").distinct()
    )
