"""Tests for streaming loads with out-of-order data and failure recovery."""

import random
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablesync import Archive, MergeLoad, Table
from tablesync.errors import NotPublishedError
from tablesync.operators.ledger import build_history_from_snapshots
from tablesync.operators.skew import HOT_KEY_THRESHOLD_CONF
from tablesync.people.tables import (
    EDIT_FEED,
    SCHEMAS,
    SNAPSHOT_FEED_BY_KEY,
    SNAPSHOT_FEED_BY_NAME,
)
from tablesync.sources.files import ParquetFiles
from tablesync.sources.table import Draft
from tablesync.streaming.batches import read_parquet_stream
from tablesync.streaming.edits import follow_edit_counts, follow_edits, read_replica
from tablesync.streaming.snapshots import (
    HistoryStreamConsumer,
    MirrorStreamConsumer,
    create_completion_marker,
)
from tests.odd_register import EdgeCaseDataGenerator
from tests.support import (
    PERSON_SCHEMA,
    TARGET_SCHEMA,
    QueryExecutionRecorder,
    create_arrow_table,
    to_multiset,
    day,
    create_df,
)


class LandingFolder:
    def __init__(self, spark, folder, columns):
        folder.mkdir()
        self._folder, self._columns = folder, columns
        self.stream = read_parquet_stream(spark, str(folder), columns)

    def land(self, rows):
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        temp_path = self._folder / f".{file_name}"
        pq.write_table(create_arrow_table(rows, self._columns), temp_path)
        temp_path.rename(self._folder / file_name)


@pytest.fixture
def snapshots(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox", SCHEMAS["person_snapshots"])


@pytest.fixture
def edits(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox", SCHEMAS["person_edits"])


def make_edit(edit_id, action, key, night):
    return (
        edit_id,
        action,
        key,
        "Ann",
        "Lee",
        f"{edit_id}@x.test",
        day(night),
        day(night),
    )


def split_into_out_of_order_batches(rows):
    """Shuffle rows into three batches, delaying all of every third snapshot until the last one."""
    rows = sorted(rows, key=repr)
    random.Random(0).shuffle(rows)
    delayed_rows = [row for row in rows if row[1].day % 3 == 1]
    other_rows = [row for row in rows if row[1].day % 3 != 1]
    return [other_rows[0::3], other_rows[1::3], other_rows[2::3] + delayed_rows]


def test_incomplete_snapshot_does_not_delete_rows(table, snapshots):
    def ingest(night, *keys):
        snapshots.land(
            [(key, day(night), "Ann", "Lee", None, day(night)) for key in keys]
        )
        MirrorStreamConsumer(table, SNAPSHOT_FEED_BY_KEY).follow(
            snapshots.stream
        ).awaitTermination()
        return dict(table.read().select("sk", "status").collect())

    assert ingest(0, 1, 2, 3) == {}
    assert ingest(1, 1) == {1: "I", 2: "I", 3: "I"}
    existing_files = table.read().inputFiles()
    ingest(1, 2)
    assert table.read().inputFiles() == existing_files
    assert ingest(2, 1, 2, 3) == {1: "I", 2: "I", 3: "D"}
    assert ingest(1, 3) == {1: "I", 2: "I", 3: "I"}
    assert ingest(3, 1) == {1: "I", 2: "I", 3: "I"}


@pytest.mark.parametrize("source", ["person_snapshots", "person_edits"])
def test_file_with_renamed_column_fails_stream_until_replaced(
    spark, tmp_path, table, source
):
    if source == "person_edits":
        rows = [make_edit(7, "INSERT", 1, 0)]
        start_query = partial(follow_edits, table=table, feed=EDIT_FEED)
    else:
        rows = [
            (1, day(0), "Ann", "Lee", "7@x.test", day(0)),
            (None, day(0), *[None] * 4),
        ]
        start_query = MirrorStreamConsumer(table, SNAPSHOT_FEED_BY_KEY).follow
    landing_dir = tmp_path / "the inbox"
    schema = SCHEMAS[source]
    stream = LandingFolder(spark, landing_dir, schema).stream

    pq.write_table(
        create_arrow_table(rows, schema.replace("email_address", "mail")),
        landing_dir / "0.parquet",
    )
    with pytest.raises(StreamingQueryException, match=r"lacks \['email_address'\]"):
        start_query(stream).awaitTermination()
    with pytest.raises(NotPublishedError):
        table.read()

    pq.write_table(create_arrow_table(rows, schema), landing_dir / "0.parquet")
    start_query(stream).awaitTermination()
    assert to_multiset(table.read().select("sk", "email_address")) == to_multiset(
        [(1, "7@x.test")]
    )


def test_running_stream_publishes_latest_snapshot_on_completion_marker(
    spark, table, snapshots
):
    query = MirrorStreamConsumer(table, SNAPSHOT_FEED_BY_KEY).follow(
        snapshots.stream, "100 milliseconds"
    )
    try:
        snapshots.land([(7, day(0), "Ann", "Lee", None, day(0))])
        query.processAllAvailable()
        assert table.read().isEmpty()
        snapshots.land(
            create_completion_marker(spark, snapshots.stream.schema, day(0)).collect()
        )
        query.processAllAvailable()
        assert to_multiset(table.read()) == to_multiset([(7, "Ann", "Lee", None, "I")])
    finally:
        query.stop()


def test_only_late_arriving_batches_read_closed_versions(
    spark, table, snapshots, monkeypatch
):
    scanned_folders = set()
    landed_rows = []
    original_read = ParquetFiles.read
    monkeypatch.setattr(
        ParquetFiles,
        "read",
        lambda files, session: scanned_folders.update(files.folders)
        or original_read(files, session),
    )

    def ingest(night, key, email):
        """Ingest one row and count the existing closed-row folders neither read nor rewritten."""
        existing_folders = (
            table.latest().files("closed_rows").folders if landed_rows else ()
        )
        landed_rows.append((key, day(night), "Ann", "Lee", email, day(night)))
        snapshots.land([landed_rows[-1], (None, day(night), None, None, None, None)])
        scanned_folders.clear()
        HistoryStreamConsumer(table, SNAPSHOT_FEED_BY_NAME).follow(
            snapshots.stream
        ).awaitTermination()
        return len(
            set(existing_folders)
            & set(table.latest().files("closed_rows").folders) - scanned_folders
        )

    nightly_rows = [(1, "a"), (1, "b"), (2, "b"), (3, "b"), (3, "c"), (3, "d")]
    assert [ingest(night, *row) for night, row in enumerate(nightly_rows)] == [
        0,
        0,
        1,
        1,
        1,
        2,
    ]
    assert ingest(4, 9, "b") == 1
    archive = Archive.of(
        create_df(spark, landed_rows, SCHEMAS["person_snapshots"]),
        SNAPSHOT_FEED_BY_NAME,
    )
    assert to_multiset(table.read()) == to_multiset(
        build_history_from_snapshots(archive)
    )


def test_streamed_history_matches_batch_rebuild_after_each_settle(
    spark, table, snapshots
):
    consumer = HistoryStreamConsumer(table, SNAPSHOT_FEED_BY_NAME)
    landed_rows = []
    for batch in split_into_out_of_order_batches(
        set(EdgeCaseDataGenerator(7).person_snapshots())
    ):
        snapshots.land(batch)
        consumer.follow(snapshots.stream).awaitTermination()
        consumer.settle()
        landed_rows += batch
        archive = Archive.of(
            create_df(spark, landed_rows, SCHEMAS["person_snapshots"]),
            SNAPSHOT_FEED_BY_NAME,
        )
        assert to_multiset(table.read()) == to_multiset(
            build_history_from_snapshots(archive)
        )
        assert to_multiset(table.latest().output("quarantine")) == to_multiset(
            archive.unusable()
        )


def test_history_stream_scans_batch_at_most_five_times(table, snapshots, configure):
    """Allow one scan each for schema validation, batch summary, quarantine, ledger and pending rows."""
    configure(HOT_KEY_THRESHOLD_CONF, 6)
    snapshots.land(
        [(k, day(n), "Ann", str(k), None, day(n)) for k in range(50) for n in (0, 1)]
    )
    query = HistoryStreamConsumer(table, SNAPSHOT_FEED_BY_NAME).follow(snapshots.stream)
    query.awaitTermination()
    assert table.read().count() == 50
    assert query.lastProgress.numInputRows <= 5 * 100


def test_pending_duplicates_are_detected_as_hot_key(spark, table, snapshots, configure):
    configure(HOT_KEY_THRESHOLD_CONF, 6)
    consumer = HistoryStreamConsumer(table, SNAPSHOT_FEED_BY_NAME)
    for _ in range(2):
        snapshots.land([(1, day(0), "Ann", "Lee", None, day(0))] * 3)
        consumer.follow(snapshots.stream).awaitTermination()
    with QueryExecutionRecorder(spark) as recorder:
        assert consumer.settle().rows().count() == 1
    assert any("WindowGroupLimit" in plan for plan in recorder.plans())


def test_pending_rows_are_processed_when_their_summary_is_missing(table, snapshots):
    consumer = HistoryStreamConsumer(table, SNAPSHOT_FEED_BY_NAME)
    snapshots.land([(1, day(0), "Ann", "Lee", None, day(0))])
    consumer.follow(snapshots.stream).awaitTermination()
    table.draft().carry(*set(table.latest().outputs) - {"waiting_outline"}).commit()

    snapshots.land([(2, day(1), "Bob", "Ray", None, day(1))])
    consumer.follow(snapshots.stream).awaitTermination()
    assert to_multiset(table.read().select("first_name", "valid_from")) == to_multiset(
        [("Ann", day(0))]
    )


def test_history_stream_handles_null_keys_duplicates_and_empty_snapshots(
    table, snapshots, each_route
):
    people = [
        (1, "Ann", "Lee", "a"),
        (2, "Ann", "Lee", None),
        (None, "Ann", "Lee", "b"),
    ]
    people += [(3, None, "Lee", "c"), (4, None, "Lee", "c"), (5, None, "Lee", None)]
    first_snapshot = [(key, day(0), *values, day(0)) for key, *values in people * 2]
    for batch in ([], first_snapshot, [(None, day(1), *[None] * 4)]):
        snapshots.land(batch)
        HistoryStreamConsumer(table, SNAPSHOT_FEED_BY_NAME).follow(
            snapshots.stream
        ).awaitTermination()

    assert to_multiset(table.read()) == to_multiset(
        [("Ann", "Lee", None, "D", day(0), day(1), "N")]
    )
    expected_quarantine = [
        (1, "namesake"),
        *[(key, "incomplete_key") for key in (3, 4, 5)],
    ]
    assert to_multiset(
        table.latest().output("quarantine").select("sk", "reason")
    ) == to_multiset(expected_quarantine * 2)


def test_history_stream_rejects_prepopulated_table(spark, table, snapshots):
    table.replace(
        create_df(
            spark, EdgeCaseDataGenerator(1).person_history(), SCHEMAS["person_history"]
        )
    )
    snapshots.land([(7, day(0), "Ann", "Lee", None, day(0))])
    with pytest.raises(StreamingQueryException, match="start empty"):
        HistoryStreamConsumer(table, SNAPSHOT_FEED_BY_NAME).follow(
            snapshots.stream
        ).awaitTermination()


def test_out_of_order_snapshots_match_sequential_merges(spark, table, snapshots):
    generator = EdgeCaseDataGenerator(8)
    rows = generator.person_snapshots()
    expected = generator.person_dim()
    table.replace(create_df(spark, expected, TARGET_SCHEMA))
    consumer = MirrorStreamConsumer(table, SNAPSHOT_FEED_BY_KEY)
    for batch in split_into_out_of_order_batches(rows):
        snapshots.land(batch)
        consumer.follow(snapshots.stream).awaitTermination()
    assert consumer.settle().number == consumer.settle().number

    load = MergeLoad(["sk"], soft_deletes=True, refuse_repeated_keys=False)
    for snapshot_at in sorted({row[1] for row in rows}):
        source = create_df(
            spark,
            {(row[0], *row[2:5]) for row in rows if row[1] == snapshot_at},
            PERSON_SCHEMA,
        )
        expected = load.apply(
            source, create_df(spark, expected, TARGET_SCHEMA)
        ).target.collect()
    assert to_multiset(table.read()) == to_multiset(expected)


def test_late_row_with_new_snapshot_scans_open_runs_once(spark, table, snapshots):
    def ingest(rows, completed_night):
        marker = (None, day(completed_night), *[None] * 4)
        snapshots.land(
            [*[(k, day(n), "Ann", "Lee", None, day(n)) for k, n in rows], marker]
        )
        MirrorStreamConsumer(table, SNAPSHOT_FEED_BY_KEY).follow(
            snapshots.stream
        ).awaitTermination()

    ingest([(key, 0) for key in range(1000)], completed_night=0)
    with QueryExecutionRecorder(spark) as recorder:
        ingest([(1000, 0), (7, 1)], completed_night=1)
    assert to_multiset(table.read().select("status")) == {("I",): 1, ("D",): 1000}
    # One scan updates the open runs; a second reads the updated runs to build the mirror.
    assert recorder.rows_scanned() < 2100
    assert not [plan for plan in recorder.plans() if "LeftAnti" in plan]


def test_mirror_stream_handles_null_keys_duplicates_and_empty_files(table, snapshots):
    def make_snapshot(night, *people):
        marker = (None, day(night), *[None] * 4)
        return [
            *[(k, day(night), name, None, None, day(night)) for k, name in people * 2],
            marker,
        ]

    on_time_rows = make_snapshot(
        0, (1, "Ann"), (2, None), (None, "Bob")
    ) + make_snapshot(1, (1, None))
    on_time_rows += make_snapshot(2, (1, None), (3, "Cy")) + make_snapshot(3, (1, None))
    for batch in (
        on_time_rows,
        [],
        make_snapshot(3, (3, "Cy")) + make_snapshot(4, (1, None), (3, "Cy")),
    ):
        snapshots.land(batch)
        MirrorStreamConsumer(table, SNAPSHOT_FEED_BY_KEY).follow(
            snapshots.stream
        ).awaitTermination()
    expected = [(1, None, "U"), (2, None, "D"), (3, "Cy", "I")]
    assert to_multiset(
        table.read().select("sk", "first_name", "status")
    ) == to_multiset(expected)


def test_each_edit_batch_publishes_replica_and_rewrites_only_affected_files(
    spark, table, edits
):
    value_exprs = [f"md5(string(id)) AS {name}" for name in EDIT_FEED.values]
    initial_version = table.replace(
        spark.range(20_000, numPartitions=8).selectExpr("id AS sk", *value_exprs)
    )
    newer_edits = [
        make_edit(3, "DELETE", 1, night=5),
        make_edit(4, "UPDATE", 2, night=5),
    ]
    older_edits = [
        make_edit(1, "UPDATE", 1, night=2),
        make_edit(2, "DELETE", 2, night=2),
    ]
    for batch in (newer_edits, older_edits):
        edits.land(batch)
        with QueryExecutionRecorder(spark) as recorder:
            follow_edits(edits.stream, table, EDIT_FEED).awaitTermination()
        assert not [plan for plan in recorder.plans() if "SortMergeJoin" in plan]
        assert to_multiset(table.read().where("sk IN (1, 2)")) == to_multiset(
            [(2, "Ann", "Lee", "4@x.test")]
        )
        assert table.read().count() == 19_999

    replica_df = read_replica(table.latest())
    assert to_multiset(
        replica_df.where("sk < 3").select("sk", "last_edit_id")
    ) == to_multiset([(0, None), (2, 4)])
    assert (
        len(set(table.read().inputFiles()) & set(initial_version.rows().inputFiles()))
        == 7
    )


def test_edit_counts_use_rocksdb_state_store_without_changing_session_conf(
    spark, table, edits
):
    edits.land([make_edit(1, "INSERT", 1, night=0)])
    query = follow_edit_counts(edits.stream, table, EDIT_FEED, "arrived_at")
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_failure_after_commit_does_not_double_count_edits(table, edits, monkeypatch):
    original_commit = Draft.commit

    def commit_then_fail(draft):
        original_commit(draft)
        raise InterruptedError

    edits.land([make_edit(1, "INSERT", 1, night=0), make_edit(2, "INSERT", 2, night=0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "commit", commit_then_fail)
        follow_edit_counts(
            edits.stream, table, EDIT_FEED, "arrived_at"
        ).awaitTermination()

    edits.land([make_edit(2, "INSERT", 2, night=0), make_edit(3, "INSERT", 3, night=0)])
    follow_edit_counts(edits.stream, table, EDIT_FEED, "arrived_at").awaitTermination()
    assert to_multiset(table.read()) == to_multiset([(day(0), "INSERT", 3, 0)])


def test_stream_fails_when_table_checkpoint_is_missing(spark, table, edits, tmp_path):
    edits.land([make_edit(1, "INSERT", 1, night=0)])
    follow_edits(edits.stream, table, EDIT_FEED).awaitTermination()
    ignore_checkpoint = shutil.ignore_patterns("stream")
    restored_path = shutil.copytree(
        tmp_path / "table", tmp_path / "restored", ignore=ignore_checkpoint
    )
    with pytest.raises(StreamingQueryException, match="checkpoint is gone"):
        follow_edits(
            edits.stream, Table(spark, str(restored_path)), EDIT_FEED
        ).awaitTermination()


def test_running_stream_ingests_files_as_they_arrive(table, edits):
    query = follow_edits(edits.stream, table, EDIT_FEED, every="100 milliseconds")
    try:
        for edit_id in (1, 2):
            edits.land([make_edit(edit_id, "UPDATE", 7, night=edit_id)])
            query.processAllAvailable()
            assert to_multiset(
                read_replica(table.latest()).select("sk", "last_edit_id")
            ) == {(7, edit_id): 1}
    finally:
        query.stop()
