"""Churn metrics: inserts, updates and deletes between an archive's snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import SNAPSHOT_AT
from tablesync.functions.comparable import row_comparison_key
from tablesync.functions.times import open_end_literal
from tablesync.operators.archive import Archive
from tablesync.operators.calendar import STEP
from tablesync.operators.timeline import START, STOP, along


@dataclass(frozen=True)
class ChurnStats:
    """Counts of the changes a merge would make to a target with ``rows_before`` rows."""

    rows_before: int
    inserts: int
    updates: int
    deletes: int

    @property
    def rows_after(self) -> int:
        """The target's row count after the merge."""
        return self.rows_before + self.inserts - self.deletes


def build_churn_report(
    archive: Archive, arrival: str, late_after: timedelta
) -> DataFrame:
    """Count each snapshot's keys, duplicate rows, late arrivals and changes since the previous one."""
    feed = archive.feed
    archive_with_arrival = replace(
        archive, feed=replace(feed, values=[*feed.values, arrival])
    )
    in_previous_snapshot = F.col("_previous")[STOP].eqNullSafe(F.col(START))
    counts = {
        "key_count": F.count("*"),
        "late_keys": F.count_if(F.col(arrival) > F.col(START) + late_after),
        "inserts": F.count_if(~in_previous_snapshot),
        "updates": F.count_if(in_previous_snapshot & ~F.col("_unchanged")),
    }
    metrics = F.struct(*[count.alias(name) for name, count in counts.items()]).alias(
        "own"
    )
    metrics_df = (
        _with_previous_occurrence(archive_with_arrival, feed.values)
        .groupBy(START, STOP)
        .agg(metrics)
    )

    # Also emit each snapshot's counts for the next snapshot, which needs them to derive its deletes.
    current_and_next = F.posexplode(F.array(START, STOP)).alias("age", SNAPSHOT_AT)
    exploded_df = metrics_df.select("own", current_and_next)
    row_counts_df = archive.rows.groupBy(SNAPSHOT_AT).agg(
        F.count("*").alias("row_count")
    )
    totals_df = (
        exploded_df.unionByName(row_counts_df, allowMissingColumns=True)
        .where(F.col(SNAPSHOT_AT) < open_end_literal())
        .groupBy(SNAPSHOT_AT)
        .agg(
            F.min_by("own", "age").alias("own"),
            F.sum(F.when(F.col("age") == 1, F.col("own.key_count")).otherwise(0)).alias(
                "before"
            ),
            F.sum("row_count").alias("row_count"),
        )
        .select(SNAPSHOT_AT, "before", "row_count", "own.*")
    )
    return totals_df.select(
        SNAPSHOT_AT,
        "key_count",
        (F.col("row_count") - F.col("key_count")).alias("repeated_rows"),
        "late_keys",
        "inserts",
        "updates",
        (F.col("before") + F.col("inserts") - F.col("key_count")).alias("deletes"),
    )


def find_key_gaps(archive: Archive) -> DataFrame:
    """Return each gap where a key disappeared and reappeared, and whether it came back unchanged."""
    previous = F.col("_previous")
    return (
        _with_previous_occurrence(archive, archive.feed.values)
        .where(previous[STOP] < F.col(START))
        .select(
            *archive.feed.keys,
            previous[START].alias("last_seen_at"),
            F.col(START).alias("returned_at"),
            (F.col(STEP) - previous[STEP] - 1).alias("missed"),
            F.col("_unchanged").alias("unchanged"),
        )
    )


def compute_pairwise_churn(
    archive: Archive, target: DataFrame | None
) -> dict[tuple[int, int], ChurnStats]:
    """Compute the churn from each step to every later step in one shuffle. ``target`` is step 0.

    The key must be unique. The query plan grows quadratically with the number of snapshots, so
    pass only a few at a time.
    """
    feed = archive.feed
    steps = range(len(archive.calendar) + 1)
    df = archive.pieces().select(*feed.data, STEP)
    if target is not None:
        df = df.union(target.select(*feed.data, F.lit(0)))
    comparison_key = row_comparison_key(df.schema[name] for name in feed.values)
    pivoted_df = df.groupBy(*feed.keys).agg(
        *[
            F.max(F.when(F.col(STEP) == step, comparison_key)).alias(f"_at{step}")
            for step in steps
        ]
    )
    step_columns = [F.col(f"_at{step}") for step in steps]
    step_pairs = list(combinations(steps, 2))
    totals_df = pivoted_df.agg(
        F.array(*[F.count(column) for column in step_columns]),
        F.array(
            *[
                F.count_if(step_columns[a].isNotNull() & step_columns[b].isNotNull())
                for a, b in step_pairs
            ]
        ),
        F.array(
            *[F.count_if(step_columns[a] != step_columns[b]) for a, b in step_pairs]
        ),
    )
    row_counts, matched_counts, update_counts = totals_df.first()
    return {
        (a, b): ChurnStats(
            row_counts[a], row_counts[b] - matched, updates, row_counts[a] - matched
        )
        for (a, b), matched, updates in zip(step_pairs, matched_counts, update_counts)
    }


def _with_previous_occurrence(
    archive: Archive, compare_columns: Sequence[str]
) -> DataFrame:
    """Return each occurrence of a key with the previous one's bounds and an ``_unchanged`` flag."""
    occurrences, group_keys = archive.sightings()
    comparison_key = row_comparison_key(
        occurrences.schema[name] for name in compare_columns
    )
    return occurrences.withColumns(
        {
            "_previous": F.lag(F.struct(START, STOP, STEP)).over(along(group_keys)),
            "_unchanged": F.lag(comparison_key)
            .over(along(group_keys))
            .eqNullSafe(comparison_key),
        }
    )
