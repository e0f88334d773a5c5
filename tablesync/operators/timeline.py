"""Per-key timelines of intervals, each holding a key's values from one snapshot to a later one.

Every function here uses a window partitioned by key, so chaining them needs only one shuffle.
After ``deduplicate_hot_keys``, the row count per key is bounded by the hot-key threshold or the
number of snapshots, whichever is larger.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.functions.comparable import row_comparison_key
from tablesync.functions.times import timestamp_ntz_literal
from tablesync.operators.grouping import get_latest_per_key
from tablesync.operators.skew import HotKeys, find_hot_keys

START, STOP = "_start", "_stop"

# Whether another run of the key ends directly before this one, or begins directly after it.
FOLLOWS, FOLLOWED = "_follows", "_followed"


def along(keys: Sequence[str], *tiebreakers: str) -> WindowSpec:
    """Return a window partitioned by key and ordered by interval start."""
    return Window.partitionBy(*keys).orderBy(START, *tiebreakers)


def target_to_initial_intervals(
    target: DataFrame, first_snapshot_at: datetime | None
) -> DataFrame:
    """Convert target rows to intervals covering all time before ``first_snapshot_at``."""
    return target.withColumns(
        {
            START: timestamp_ntz_literal(datetime.min),
            STOP: timestamp_ntz_literal(first_snapshot_at or OPEN_END_TIMESTAMP),
        }
    )


def is_from_target() -> Column:
    """Return whether an interval originated from a target row, before any snapshot."""
    return F.col(START) == timestamp_ntz_literal(datetime.min)


def includes_last_snapshot() -> Column:
    """Return whether an interval includes the last snapshot."""
    return F.col(STOP) == timestamp_ntz_literal(OPEN_END_TIMESTAMP)


def deduplicate_hot_keys(
    intervals: DataFrame,
    keys: Sequence[str],
    rank_columns: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Deduplicate hot keys like ``deduplicate_by_start``, before they are shuffled to one task."""
    hot = find_hot_keys(intervals, keys) if hot is None else hot
    return hot.route(
        intervals,
        ordinary=lambda subset: subset,
        crowded=lambda subset: get_latest_per_key(
            subset, [*keys, START], [STOP, *rank_columns]
        ),
    )


def deduplicate_by_start(
    intervals: DataFrame, keys: Sequence[str], rank_columns: Sequence[str]
) -> DataFrame:
    """Keep the highest interval by ``rank_columns`` for each key and start time."""
    df = intervals.withColumn(
        "_next_start", F.lead(START).over(along(keys, *rank_columns))
    )
    return df.where(~F.col("_next_start").eqNullSafe(F.col(START))).drop("_next_start")


def merge_adjacent_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    from_first: Sequence[str] = (),
) -> DataFrame:
    """Merge adjacent intervals with equal ``tracked_columns`` into runs, and flag adjacent runs.

    A run takes the ``from_first`` columns from its first interval and all others from its last.
    """
    window = along(keys)
    state = row_comparison_key(intervals.schema[name] for name in tracked_columns)
    adjacent_to_previous = F.lag(STOP).over(window).eqNullSafe(F.col(START))
    adjacent_to_next = F.lead(START).over(window).eqNullSafe(F.col(STOP))
    boundaries = intervals.withColumns(
        {
            FOLLOWS: adjacent_to_previous,
            FOLLOWED: adjacent_to_next,
            "_opens": ~(
                adjacent_to_previous & F.lag(state).over(window).eqNullSafe(state)
            ),
            "_closes": ~(
                adjacent_to_next & F.lead(state).over(window).eqNullSafe(state)
            ),
        }
    ).where(F.col("_opens") | F.col("_closes"))

    fill_columns = [START, FOLLOWS, *from_first]
    first_values = _forward_fill(
        F.when(F.col("_opens"), F.struct(*fill_columns)), window
    )
    return (
        boundaries.withColumn("_first", first_values)
        .where("_closes")
        .withColumns({name: F.col("_first")[name] for name in fill_columns})
        .drop("_opens", "_closes", "_first")
    )


def overlay_observations(
    runs: DataFrame, observations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union disjoint runs with single-snapshot observations, splitting runs at each observation.

    In the result, any two intervals of a key either cover the same single snapshot or are disjoint.
    """
    value_columns = [name for name in runs.columns if name not in (*keys, START, STOP)]
    combined_df = runs.withColumn("_sighted", F.lit(False)).unionByName(
        observations.withColumn("_sighted", F.lit(True))
    )
    window = along(keys, "_sighted")
    current_row = F.struct(*value_columns, STOP)
    run = F.col("_run")
    is_observation = F.col("_sighted")
    combined_df = combined_df.withColumns(
        {
            "_run": _forward_fill(F.when(~is_observation, current_row), window),
            "_next_start": F.lead(START).over(window),
        }
    )

    def build_interval(source: Column, start: Column, stop: Column) -> Column:
        fields = [source[name].alias(name) for name in value_columns]
        return F.struct(*fields, start.alias(START), stop.alias(STOP))

    run_stop = F.coalesce(run[STOP], timestamp_ntz_literal(datetime.min))
    split_at = F.when(is_observation, F.col(STOP)).otherwise(F.col(START))
    segments = F.array(
        build_interval(current_row, F.col(START), split_at),
        build_interval(run, F.col(START), F.least(split_at, run_stop)),
        build_interval(run, split_at, F.least("_next_start", run_stop)),
    )
    return combined_df.select(*keys, F.inline(segments)).where(
        F.col(START) < F.col(STOP)
    )


def _forward_fill(value: Column, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(running_window)
