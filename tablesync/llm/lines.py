"""Corpus-wide removal of exact and near-duplicate lines.

Most lines have no duplicates, so lines are first compared using only hashes of the full line and of
its segments. Text is compared only for lines that share a segment. Short lines, which allow a fixed
number of edits, and long lines, which allow more, are handled by separate joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import document_key
from tablesync.llm.edit_distance import MAX_EDITS
from tablesync.llm.edit_join import find_near_duplicates, segments
from tablesync.llm.expressions import WHITESPACE_CHARS, let
from tablesync.llm.scaled_join import find_scaled_near_duplicates
from tablesync.operators.skew import find_hot_keys_by_weight, lookup
from tablesync.sources.workspace import materialize_compressed

_KEY_COLUMNS = ["key_high", "key_low"]
_RESULT_COLUMNS = ["deduped_text", "n_lines", "n_exact_removed", "n_near_removed"]


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, chars_per_edit: int = 20
) -> DataFrame:
    """Remove every line within the edit distance threshold of an earlier line, kept or not.

    The threshold is one edit per ``chars_per_edit`` characters of the shorter line, with no upper
    limit, or ``max_edits`` if that is larger. A paragraph with one word changed is thus a duplicate.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Blank lines are
    always kept. Lines shorter than ``min_chars`` match only exact duplicates, which are identified
    by a 128-bit hash. Adds or replaces ``deduped_text``, ``n_lines``, ``n_exact_removed`` and
    ``n_near_removed``. Rows are never dropped, even if all their lines are removed.

    Null text stays null and has no lines. Null ids sort first, and ties on id are broken by a hash
    of the text. Rows with the same id and text count as one document and get the same result.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
    if chars_per_edit < 2:
        raise ValueError("chars_per_edit must be at least 2")
    # A short line can match one up to ``max_edits`` longer, so the joins' length ranges overlap.
    length = F.col("length")
    min_scaled_length = (max_edits + 1) * chars_per_edit
    is_short = (length >= min_chars) & (length < min_scaled_length + max_edits)
    is_long = length >= max(min_chars, min_scaled_length)

    flagged = _find_duplicates_and_candidates(
        _lines(docs), max_edits, is_short, is_long
    )
    candidates = flagged.where(~F.col("exact")).select(
        F.col("place").alias("id"), "length", "text"
    )
    near_duplicates = (
        find_near_duplicates(candidates.where(is_short), max_edits)
        .unionByName(
            find_scaled_near_duplicates(candidates.where(is_long), chars_per_edit)
        )
        .distinct()
        .select("id.*", F.lit(False).alias("exact"))
    )
    removals = materialize_compressed(
        near_duplicates.unionByName(flagged.where("exact").select("place.*", "exact"))
        .groupBy("doc_key")
        .agg(
            F.collect_list("number").alias("removed"),
            F.count_if("exact").alias("exact"),
        )
    )

    keyed = docs.drop(*_RESULT_COLUMNS).select(
        document_key(), F.struct("*").alias("doc")
    )
    removed_indices = F.coalesce("removed", F.array())
    num_exact = F.coalesce("exact", F.lit(0))
    result = let(
        F.split("doc.text", "\n"),
        lambda lines: _remove_lines(lines, removed_indices, num_exact),
    )
    rewritten = keyed.join(removals, "doc_key", "left").select(
        "doc", F.inline(F.array(result))
    )
    return rewritten.select("doc.*", *_RESULT_COLUMNS)


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(document_key(), F.split("text", "\n").alias("lines"))
    return (
        lines.select("doc_key", F.posexplode_outer("lines").alias("number", "text"))
        .where(F.col("text").rlike(f"[^{WHITESPACE_CHARS}]"))
        .select(
            *[
                F.xxhash64(F.lit(seed), "text").alias(name)
                for seed, name in enumerate(_KEY_COLUMNS)
            ],
            F.struct("doc_key", "number").alias("place"),
            F.length("text").alias("length"),
            "text",
        )
    )


def _find_duplicates_and_candidates(
    lines: DataFrame, max_edits: int, is_short: Column, is_long: Column
) -> DataFrame:
    """Locate ``exact`` duplicates, plus first occurrences that are long or share a segment."""
    text = F.col("text")
    buckets = F.when(is_short, segments(text, max_edits)["bucket"])
    distinct_lines = materialize_compressed(
        lines.select(*_KEY_COLUMNS, "place", F.array_distinct(buckets).alias("buckets"))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.any_value("buckets").alias("buckets"),
        )
    )
    entries = distinct_lines.select("key_high", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize_compressed(
        entries.groupBy("bucket").count().where(F.col("count") > 1)
    )
    hot_buckets = find_hot_keys_by_weight(shared_buckets, ["bucket"], "count")
    candidate_keys = lookup(
        entries, shared_buckets, ["bucket"], "left_semi", hot_buckets
    )
    candidate_keys = candidate_keys.select("key_high").distinct()
    flagged_keys = materialize_compressed(
        distinct_lines.drop("buckets")
        .join(candidate_keys.withColumn("suspect", F.lit(True)), "key_high", "left")
        .where(F.col("suspect") | (F.col("copies") > 1))
    )

    is_exact = F.col("first").isNotNull() & (F.col("place") != F.col("first"))
    is_candidate = is_long | (F.col("suspect") & is_short)
    candidate_cols = [
        F.when(~is_exact, F.col(name)).alias(name) for name in ("length", "text")
    ]

    def flag_lines(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        # Keeping the join key lets ``distinct`` reuse the join's shuffle.
        return (
            df.join(lookup_df, _KEY_COLUMNS, "left")
            .where(is_exact | is_candidate)
            .select(*_KEY_COLUMNS, "place", is_exact.alias("exact"), *candidate_cols)
            .distinct()
            .drop(*_KEY_COLUMNS)
        )

    hot_keys = find_hot_keys_by_weight(flagged_keys, _KEY_COLUMNS, "copies")
    flagged = hot_keys.route(
        lines,
        ordinary=lambda df: flag_lines(df, flagged_keys),
        crowded=lambda df: flag_lines(
            df, F.broadcast(flagged_keys.where(hot_keys.mask))
        ),
    )
    # Sort by length so that readers filtering on it can skip pages.
    return materialize_compressed(flagged.sortWithinPartitions("length"))


def _remove_lines(lines: Column, removed_indices: Column, num_exact: Column) -> Column:
    kept_indices = F.array_except(F.transform(lines, lambda _, i: i), removed_indices)
    values = [
        F.array_join(F.transform(kept_indices, lambda i: F.get(lines, i)), "\n"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        num_exact,
        F.size(removed_indices) - num_exact,
    ]
    return F.struct(
        *[
            value.alias(name)
            for name, value in zip(_RESULT_COLUMNS, values, strict=True)
        ]
    )
