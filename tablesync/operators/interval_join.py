"""Join SCD Type 2 histories of the same entities into a single timeline.

An equi-join with an overlap predicate would be quadratic in the versions of a hot key. Since the
active versions change only at interval boundaries, it is enough to look them up at those points.

A single time-ordered scan splits each key's timeline into segments between consecutive boundaries.
For most keys, these segments are the final periods. Hot keys and keys whose versions overlap or
share a surrogate key are flagged ``_tangled`` and need two more steps: a point-in-time lookup
wherever an older version outlasts the latest one, and a merge of adjacent segments that have the
same versions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import SURROGATE_KEY, VALID_FROM, VALID_TO
from tablesync.functions.validity import has_valid_interval
from tablesync.operators.grouping import any_null, with_sort_prefix_hash
from tablesync.operators.ordered import (
    SkewAwareWindow,
    max_before,
    next_row,
    next_value,
    previous_row,
)
from tablesync.operators.skew import materialize_sample
from tablesync.operators.version_lookup import VERSION_KEY, versions_at
from tablesync.sources.workspace import staged, materialize_partitioned

Histories = Mapping[str, tuple[DataFrame, Sequence[str]]]

# Partitions written by the scan, in order: final periods, fully resolved segments of ``_tangled``
# keys, segments with missing versions, and (one per history) candidate versions for the lookup.
_WHOLE = "whole"
_SETTLED = "settled"
_OUTLASTED = "outlasted"
_OLDER = "older_"


def join_histories(histories: Histories, keys: Sequence[str]) -> DataFrame:
    """Return one row per maximal period in which a key's version is constant in every history.

    ``histories`` maps each output surrogate key column to its history and the value columns to
    include. Overlapping versions are resolved by latest start, then highest surrogate key.
    Periods not covered by every history and keys with a null field are excluded.
    """
    partitions = materialize_partitioned(
        _build_segments(
            _latest_versions_at_boundaries(histories, keys), histories, keys
        ),
        "_part",
    )
    columns = partitions.rows.drop("_part").columns

    def read_partition(partition: str) -> DataFrame:
        return partitions.part([partition], columns).read(partitions.rows.sparkSession)

    older_versions = {
        name: (
            read_partition(_OLDER + name).withColumn(SURROGATE_KEY, F.col(name)),
            values,
        )
        for name, (_, values) in histories.items()
    }
    segments_df = read_partition(_SETTLED).unionByName(
        staged(_fill_missing_versions(read_partition(_OUTLASTED), older_versions, keys))
    )
    return read_partition(_WHOLE).unionByName(
        _joined(segments_df, keys, list(histories))
    )


def _latest_versions_at_boundaries(
    histories: Histories, keys: Sequence[str]
) -> DataFrame:
    """Annotate each key's boundaries with the latest prior and next version of every history.

    A boundary is kept if all histories cover the interval up to the ``_next`` one (``_covered``),
    or if the version starting there overlaps another or repeats a surrogate key (``_tangled``).
    """
    boundary_dfs = [
        _explode_boundaries(history, keys, name, values)
        for name, (history, values) in histories.items()
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        boundary_dfs,
    )
    combined_df, partition_cols = with_sort_prefix_hash(combined_df, keys)

    boundary = F.col(VALID_FROM)
    window_exprs = {"_next": next_value(boundary)}
    is_covered = boundary < F.col("_next")
    has_conflict = F.lit(False)
    for name in histories:
        starting = F.col(name)
        latest = F.col(f"_newest_{name}")
        max_valid_to = F.col(f"_reach_{name}")
        window_exprs[f"_newest_{name}"] = max_before(starting)
        window_exprs[f"_reach_{name}"] = max_before(starting[VALID_TO])
        window_exprs[f"_next_{name}"] = next_value(starting)
        is_covered &= F.greatest(starting[VALID_TO], max_valid_to) > boundary
        has_conflict |= max_valid_to > starting[VALID_FROM]
        has_conflict |= starting[VALID_TO] > F.col(f"_next_{name}")[VALID_FROM]
        has_conflict |= (
            starting["_version"][SURROGATE_KEY] == latest["_version"][SURROGATE_KEY]
        )

    order_by = [VALID_FROM, "_id"]
    window = SkewAwareWindow(
        combined_df,
        partition_cols,
        order_by,
        sample=materialize_sample(combined_df.select(*partition_cols, *order_by)),
    )
    filtered_df = (
        window.scan(combined_df, **window_exprs)
        .where(is_covered | has_conflict)
        .withColumn("_covered", is_covered)
    )
    return window.mark_keys(filtered_df, "_tangled", has_conflict)


def _build_segments(
    boundaries: DataFrame, histories: Histories, keys: Sequence[str]
) -> DataFrame:
    """Emit a row per segment and per version that may outlast a newer one, tagged with ``_part``.

    A segment carries the latest version from each history, or nulls if that version has ended.
    """
    valid_to = F.col("_next")
    is_segment = F.col("_covered")
    needs_lookup = F.lit(False)
    older_partitions: list[Column] = []
    output_cols: list[Column] = []
    for name, (_, values) in histories.items():
        starting = F.col(name)
        preceding = F.col(f"_newest_{name}")
        following = F.col(f"_next_{name}")
        latest = F.greatest(starting, preceding)
        has_ended = latest[VALID_TO] <= F.col(VALID_FROM)
        needs_lookup |= has_ended
        is_segment &= has_ended | latest["_version"][SURROGATE_KEY].isNotNull()

        # A version is permanently superseded if the next one ends no earlier. Versions with the
        # same start are ordered arbitrarily, so the next one may not be the one that supersedes it.
        may_outlast = (
            (following[VALID_TO] < starting[VALID_TO])
            | (following < starting)
            | (preceding > starting)
        )
        older_partitions.append(F.when(may_outlast, _OLDER + name))
        is_older = F.col("_part") == _OLDER + name
        valid_to = F.when(is_older, starting[VALID_TO]).otherwise(valid_to)
        version = F.when(is_older, starting).when(~has_ended, latest)["_version"]
        output_cols += [
            version[SURROGATE_KEY].alias(name),
            *[version[v].alias(v) for v in values],
        ]

    segment_partition = (
        F.when(needs_lookup, _OUTLASTED)
        .when(F.col("_tangled"), _SETTLED)
        .otherwise(_WHOLE)
    )
    exploded_df = boundaries.withColumn(
        "_part",
        F.explode(F.array(F.when(is_segment, segment_partition), *older_partitions)),
    )
    return exploded_df.dropna(subset="_part").select(
        *keys, VALID_FROM, valid_to.alias(VALID_TO), *output_cols, "_part"
    )


def _explode_boundaries(
    history: DataFrame, keys: Sequence[str], name: str, values: Sequence[str]
) -> DataFrame:
    """Explode each version into a start row, with the version in ``name``, and an end row."""
    version = F.struct(
        VALID_FROM, F.struct(SURROGATE_KEY, *values).alias("_version"), VALID_TO
    )
    valid_df = history.where(~any_null(keys) & has_valid_interval())
    return valid_df.withColumn(
        "_bound", F.explode(F.array(VALID_FROM, VALID_TO))
    ).select(
        *keys,
        F.col("_bound").alias(VALID_FROM),
        F.xxhash64(SURROGATE_KEY).alias("_id"),
        F.when(F.col("_bound") == F.col(VALID_FROM), version).alias(name),
    )


def _fill_missing_versions(
    segments: DataFrame, histories: Histories, keys: Sequence[str]
) -> DataFrame:
    """Fill each segment's missing versions with a point-in-time lookup at its ``valid_from``."""
    filled_df = points_df = segments.withColumn("_point", F.struct(*keys, VALID_FROM))
    for name, (history, values) in histories.items():
        matches_df = versions_at(points_df, history, keys, "_point", VALID_FROM, values)
        version = F.struct(F.col(VERSION_KEY).alias(name), *values).alias("_found")
        filled_cols = {
            column: F.when(F.col(name).isNull(), F.col("_found")[column]).otherwise(
                F.col(column)
            )
            for column in (name, *values)
        }
        # Use a sort-merge join: both sides have a row per segment, so neither is worth broadcasting.
        filled_df = filled_df.join(
            matches_df.select("_point", version).hint("merge"), "_point"
        )
        filled_df = filled_df.withColumns(filled_cols).drop("_found")
    return filled_df.where(~any_null(list(histories))).drop("_point")


def _joined(
    segments: DataFrame, keys: Sequence[str], versions: Sequence[str]
) -> DataFrame:
    """Merge each run of adjacent segments with the same ``versions`` into a single period."""
    df, partition_cols = with_sort_prefix_hash(segments, keys)
    window = SkewAwareWindow(df, partition_cols, [VALID_FROM])
    start_cols, end_cols = (
        [*versions, F.col(boundary).alias("_at")] for boundary in (VALID_FROM, VALID_TO)
    )
    is_period_start = ~F.col("_before").eqNullSafe(F.struct(*start_cols))
    is_period_end = ~F.col("_after").eqNullSafe(F.struct(*end_cols))

    with_neighbours_df = window.scan(
        df, _before=previous_row(*end_cols), _after=next_row(*start_cols)
    )
    periods_df = window.scan(
        with_neighbours_df.where(is_period_start | is_period_end),
        _last=next_row(VALID_TO),
    ).where(is_period_start)
    valid_to = F.when(is_period_end, F.col(VALID_TO)).otherwise(
        F.col("_last")[VALID_TO]
    )
    return periods_df.withColumn(VALID_TO, valid_to).select(*segments.columns)
