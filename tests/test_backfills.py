"""Tests for single-pass backfills: parity with sequential loads, resuming and late snapshots."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tablesync import (
    Archive,
    DimensionLoad,
    HistoryLoad,
    MergeLoad,
    SnapshotFeed,
    Table,
)
from tablesync.errors import InvalidLoadError
from tablesync.operators.calendar import Calendar
from tablesync.operators.churn import build_churn_report
from tablesync.operators.ledger import build_history_from_snapshots
from tablesync.operators.replay import (
    replay_dimension_loads,
    replay_history_loads,
    replay_merges,
)
from tablesync.people.tables import (
    NAME_COLUMNS,
    SCHEMAS,
    SNAPSHOT_FEED_BY_KEY,
    SNAPSHOT_FEED_BY_NAME,
)
from tablesync.plans import backfills
from tablesync.plans.maintenance import roll_back_history
from tablesync.sources.workspace import staged
from tests.odd_register import DST_GAP_TIMESTAMP, EdgeCaseDataGenerator
from tests.support import (
    QueryExecutionRecorder,
    to_multiset,
    day,
    create_df,
    get_executed_plan,
)


@pytest.fixture(scope="module")
def snapshots(spark):
    """Return a DataFrame containing four snapshots."""
    rows = [
        row
        for row in EdgeCaseDataGenerator(5).person_snapshots()
        if row[1] <= DST_GAP_TIMESTAMP
    ]
    return create_df(spark, rows, SCHEMAS["person_snapshots"])


def create_archive_with_sizes(spark, sizes):
    """Create an archive with one daily snapshot per size, each with keys in ``range(size)``."""
    rows = [
        (key, day(offset)) for offset, size in enumerate(sizes) for key in range(size)
    ]
    snapshots = create_df(spark, rows, "k int, snapshot_at timestamp_ntz")
    return Archive.of(snapshots, SnapshotFeed(["k"], []))


@pytest.mark.parametrize(
    ("feed", "replay", "load", "side_output"),
    [
        (SNAPSHOT_FEED_BY_KEY, replay_merges, MergeLoad(["sk"]), "changes"),
        (
            SNAPSHOT_FEED_BY_NAME,
            replay_dimension_loads,
            DimensionLoad(NAME_COLUMNS),
            "quarantine",
        ),
        (
            SNAPSHOT_FEED_BY_NAME,
            replay_history_loads,
            HistoryLoad(NAME_COLUMNS),
            "quarantine",
        ),
    ],
    ids=["merge", "dimension", "history"],
)
def test_resumed_backfill_matches_sequential_load(
    spark, table, tmp_path, snapshots, feed, replay, load, side_output
):
    archive = Archive.of(snapshots, feed)
    sequential_table = Table(spark, str(tmp_path / "slow"))
    expected_df = backfills.load_snapshots_sequentially(
        sequential_table, archive, load
    ).rows()

    def interrupt_second_batch(batch, target, last_key):
        if target is not None:
            raise InterruptedError
        return replay(batch, target, last_key)

    with pytest.raises(InterruptedError):
        backfills.backfill(
            table, archive, interrupt_second_batch, snapshots_per_commit=2
        )
    assert (
        list(backfills.get_snapshot_calendar(table.latest()))
        == list(archive.calendar)[:2]
    )
    resumed = backfills.backfill(table, archive, replay)

    assert to_multiset(resumed.rows().select(*expected_df.columns)) == to_multiset(
        expected_df
    )
    for version_number, snapshot_at in enumerate(archive.calendar, start=1):
        backfill_df = resumed.output(side_output).where(
            f"snapshot_at = TIMESTAMP_NTZ '{snapshot_at}'"
        )
        sequential_df = sequential_table.version(version_number).output(side_output)
        # A backfill quarantines every duplicate of a row; a sequential load deduplicates first.
        backfill_df = (
            backfill_df.distinct() if side_output == "quarantine" else backfill_df
        )
        assert to_multiset(backfill_df.drop("snapshot_at")) == to_multiset(
            sequential_df
        )
    assert backfills.backfill(table, archive, replay).number == resumed.number


@pytest.mark.parametrize(
    ("feed", "replay"),
    [
        (SNAPSHOT_FEED_BY_KEY, replay_merges),
        (SNAPSHOT_FEED_BY_NAME, replay_dimension_loads),
        (SNAPSHOT_FEED_BY_NAME, replay_history_loads),
    ],
)
def test_replay_shuffles_archive_once(snapshots, feed, replay):
    outcome_df = replay(Archive.of(snapshots, feed)).outcome
    assert get_executed_plan(outcome_df).count("Exchange hashpartitioning") == 1


def test_sequential_load_scans_each_snapshot_a_fixed_number_of_times(spark, tmp_path):
    scan_counts = []
    for num_snapshots in (2, 4, 6):
        archive = create_archive_with_sizes(spark, [1000] * num_snapshots)
        archive = replace(archive, rows=staged(archive.rows))
        load = MergeLoad(["k"], refuse_repeated_keys=False)
        with QueryExecutionRecorder(spark) as recorder:
            backfills.load_snapshots_sequentially(
                Table(spark, str(tmp_path / str(num_snapshots))), archive, load
            )
        scan_counts.append(round(recorder.rows_scanned() / 1000))
    assert scan_counts[2] - scan_counts[1] == scan_counts[1] - scan_counts[0] > 0
    merge_plans = [plan for plan in recorder.plans() if "FullOuter" in plan]
    assert [plan.count("Exchange") for plan in merge_plans] == [2] * 5


def test_archive_supports_large_number_of_snapshots(spark):
    snapshot_at_expr = (
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS snapshot_at"
    )
    df = spark.range(100_001).selectExpr(
        "id div 2 AS k", snapshot_at_expr, "snapshot_at AS landed"
    )
    report_df = build_churn_report(
        Archive.of(df, SnapshotFeed(["k"], [])), "landed", timedelta(days=1)
    )
    totals = report_df.agg(F.count("*"), F.sum("inserts"), F.sum("deletes")).first()
    assert totals == (100_001, 50_001, 50_000)


def test_backfill_rejects_backdated_snapshot(spark, table):
    backfills.backfill(table, create_archive_with_sizes(spark, [0, 3]), replay_merges)
    with pytest.raises(InvalidLoadError, match="older than"):
        backfills.backfill(
            table, create_archive_with_sizes(spark, [3, 3]), replay_merges
        )


def test_snapshots_can_be_merged_into_history_in_any_order(spark, table, snapshots):
    archive = Archive.of(snapshots, SNAPSHOT_FEED_BY_KEY)
    for index in (3, 1, 0, 1, 2):
        snapshot_calendar = Calendar.at(spark, [list(archive.calendar)[index]])
        backfills.merge_snapshots_into_history(table, archive.only(snapshot_calendar))
    assert to_multiset(table.read()) == to_multiset(
        build_history_from_snapshots(archive).drop("status")
    )


def test_guarded_backfill_compares_with_last_accepted_snapshot_across_runs(
    spark, table
):
    sizes = [10, 8, 6, 5, 9]
    for num_snapshots in (3, 4, 5):
        version = backfills.guarded_backfill(
            table, create_archive_with_sizes(spark, sizes[:num_snapshots])
        )
    assert sorted(version.output("verdicts").collect()) == [
        (day(0), 10, 0, 0, True, 10),
        (day(1), 0, 0, 2, True, 8),
        (day(2), 0, 0, 2, False, 8),
        (day(3), 0, 0, 3, False, 8),
        (day(4), 1, 0, 0, True, 9),
    ]
    assert to_multiset(version.rows().select("changed_at")) == {
        (day(0),): 8,
        (day(4),): 1,
    }
    assert list(backfills.get_snapshot_calendar(version, "refused_snapshots")) == [
        day(2),
        day(3),
    ]


def test_reload_after_rollback_assigns_new_surrogate_keys(table, snapshots):
    archive = Archive.of(snapshots, SNAPSHOT_FEED_BY_NAME)
    original_version = backfills.backfill(table, archive, replay_history_loads)
    retained_count = roll_back_history(table, list(archive.calendar)[1]).rows().count()
    reloaded_df = backfills.backfill(table, archive, replay_history_loads).rows()
    assert to_multiset(reloaded_df.drop("sk")) == to_multiset(
        original_version.rows().drop("sk")
    )
    assert (
        reloaded_df.where(
            F.col("sk") <= original_version.properties["last_key"]
        ).count()
        == retained_count
    )


def test_calendar_rejects_null_snapshot_timestamp(spark):
    with pytest.raises(InvalidLoadError, match="no snapshot_at"):
        Calendar.of(create_df(spark, [(day(0),), (None,)], "snapshot_at timestamp_ntz"))
