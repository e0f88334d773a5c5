"""Tests that table commits are atomic and idempotent and never modify existing files."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tablesync import Comparison, DimensionLoad, HistoryLoad, Matching, MergeLoad, Table
from tablesync.errors import (
    InvalidLoadError,
    NotPublishedError,
    PublishConflictError,
    SchemaError,
    TablesyncError,
)
from tablesync.plans.loads import (
    create_target,
    publish_change_feeds,
    read_change_feeds,
    run_load,
    run_loads,
    stage_load,
)
from tablesync.plans.maintenance import append_rows
from tablesync.sources.workspace import get_checkpoint_dir
from tests.support import PERSON_SCHEMA, TARGET_SCHEMA, to_multiset, day, create_df

NAME_COLUMNS = ["first_name", "last_name"]
ANN = (1, "Ann", "Lee", "a@x.test")
BOB = (2, "Bob", "Ray", "b@x.test")
MERGE_LOAD = MergeLoad(["sk"], refuse_repeated_keys=False)


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    run_load(table, create_df(spark, [ANN], PERSON_SCHEMA), MERGE_LOAD)
    source_df = create_df(spark, [ANN, BOB], PERSON_SCHEMA).repartition(2)
    failing_df = source_df.withColumn(
        "last_name", F.when(source_df.sk == 2, F.raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        run_load(table, failing_df.to(source_df.schema), MERGE_LOAD, "night-2")
    assert to_multiset(table.read()) == to_multiset([(*ANN, "I")])

    version = run_load(table, source_df, MERGE_LOAD, "night-2")
    assert to_multiset(table.read()) == to_multiset([(*ANN, "I"), (*BOB, "I")])
    assert to_multiset(version.output("changes")) == to_multiset([("INSERT", *BOB)])


def test_committed_load_id_is_skipped_even_after_later_loads(spark, table):
    for load_id, person in [("a", ANN), ("b", BOB), ("a", ANN)]:
        run_load(table, create_df(spark, [person], PERSON_SCHEMA), MERGE_LOAD, load_id)
    assert table.latest_number() == 2
    assert to_multiset(table.read()) == to_multiset([(*BOB, "I")])
    assert to_multiset(table.version(1).rows()) == to_multiset([(*ANN, "I")])


@pytest.mark.parametrize(
    "load", [MERGE_LOAD, HistoryLoad(NAME_COLUMNS)], ids=["merge", "history"]
)
def test_create_target_publishes_empty_outputs_with_final_schemas(spark, table, load):
    source_df = create_df(spark, [ANN], PERSON_SCHEMA)
    created = create_target(table, source_df, load)
    loaded = run_load(table, source_df, load)
    for output_name in ("rows", "changes"):
        assert to_multiset(created.output(output_name)) == {}
        assert created.output(output_name).dtypes == loaded.output(output_name).dtypes
    assert create_target(table, source_df, load).number == loaded.number


def test_noop_load_publishes_empty_change_log(spark, table):
    for _ in range(2):
        run_load(table, create_df(spark, [ANN], PERSON_SCHEMA), MERGE_LOAD)
    assert to_multiset(table.latest().output("changes")) == {}


def test_second_concurrent_commit_raises_conflict(spark, table):
    first, second = (
        stage_load(table, create_df(spark, [row], PERSON_SCHEMA), MERGE_LOAD)
        for row in (ANN, BOB)
    )
    with pytest.raises(NotPublishedError):
        table.read()
    first.commit()
    with pytest.raises(PublishConflictError):
        second.commit()
    assert to_multiset(table.read()) == to_multiset([(*ANN, "I")])


def test_adopted_files_are_not_modified(spark, table, tmp_path):
    legacy_dir = tmp_path / "legacy"
    create_df(spark, [(*ANN, "I")], TARGET_SCHEMA).write.parquet(str(legacy_dir))
    original_contents = {path: path.read_bytes() for path in legacy_dir.iterdir()}
    table.adopt(str(legacy_dir))
    run_load(table, create_df(spark, [BOB], PERSON_SCHEMA), MERGE_LOAD)
    assert {
        path: path.read_bytes() for path in legacy_dir.iterdir()
    } == original_contents
    assert not [path for path in table.superseded_folders() if "legacy" in path]


def test_adopted_partitioned_table_with_int_keys_supports_append(
    spark, table, tmp_path
):
    legacy_df = create_df(spark, [(*ANN, "I")], TARGET_SCHEMA.replace("bigint", "int"))
    legacy_df.write.partitionBy("status").parquet(str(tmp_path / "legacy"))
    table.adopt(str(tmp_path / "legacy"))
    append_rows(table, [create_df(spark, [(*BOB, "U")], TARGET_SCHEMA).drop("sk")])
    assert to_multiset(table.read()) == to_multiset([(*ANN, "I"), (*BOB, "U")])


def test_finds_latest_version_after_many_commits(table):
    assert [table.draft().commit().number for _ in range(20)] == list(range(1, 21))
    with pytest.raises(NotPublishedError):
        table.version(21)


def test_table_can_be_relocated_without_superseded_folders(spark, table, tmp_path):
    for person in (ANN, BOB):
        run_load(table, create_df(spark, [person], PERSON_SCHEMA), MERGE_LOAD)
    superseded = {Path(urlparse(folder).path) for folder in table.superseded_folders()}
    assert {path.name for path in superseded} == {"0000000001", "_fate=removed"}

    def ignore_superseded(folder, names):
        return [name for name in names if Path(folder, name) in superseded]

    copy_dir = shutil.copytree(
        tmp_path / "table", tmp_path / "a copy", ignore=ignore_superseded
    )
    relocated_df = Table(spark, str(copy_dir)).read()
    assert to_multiset(relocated_df) == to_multiset([(*BOB, "I")])
    assert all("copy" in path for path in relocated_df.inputFiles())


def test_surrogate_keys_are_not_reused_until_reload(spark, table):
    load = DimensionLoad(NAME_COLUMNS)
    for people in ([ANN, BOB], [], [BOB, (0, *BOB[1:])]):
        version = run_load(table, create_df(spark, people, PERSON_SCHEMA), load)
    assert to_multiset(table.read()) == to_multiset([(3, *BOB[1:], "I")])
    assert to_multiset(version.output("quarantine")) == to_multiset([(0, *BOB[1:])])

    version = run_load(table, create_df(spark, [BOB], PERSON_SCHEMA), load, reload=True)
    assert to_multiset(table.read()) == to_multiset([(1, *BOB[1:], "I")])
    assert version.properties["last_key"] == 1


def test_history_load_reuses_closed_version_files_and_rejects_stale_as_of(spark, table):
    for day_offset, person in enumerate([ANN, BOB, ANN]):
        run_load(
            table,
            create_df(spark, [person], PERSON_SCHEMA),
            HistoryLoad(NAME_COLUMNS, as_of=day(day_offset)),
        )
    earlier_files, later_files = (
        set(table.version(n).output("closed_rows").inputFiles()) for n in (2, 3)
    )
    assert earlier_files and earlier_files < later_files
    assert to_multiset(table.read().select("sk", "status")) == to_multiset(
        [(1, "D"), (2, "D"), (3, "I")]
    )
    with pytest.raises(InvalidLoadError, match="not later"):
        run_load(
            table,
            create_df(spark, [], PERSON_SCHEMA),
            HistoryLoad(NAME_COLUMNS, as_of=day(2)),
        )


def test_failed_load_does_not_block_other_loads(spark, tmp_path):
    good_table, bad_table = (
        Table(spark, str(tmp_path / name)) for name in ("good", "bad")
    )
    source_df = create_df(spark, [ANN], PERSON_SCHEMA)
    with pytest.raises(SchemaError):
        run_loads(
            source_df,
            [(bad_table, MergeLoad(["missing"])), (good_table, MERGE_LOAD)],
            "night-1",
        )
    versions = run_loads(
        source_df, [(bad_table, MERGE_LOAD), (good_table, MERGE_LOAD)], "night-1"
    )
    assert [version.number for version in versions] == [1, 1]


def test_republishing_replaces_all_change_feeds(spark, table):
    ann_df, bob_df = (
        create_df(spark, [person], PERSON_SCHEMA) for person in (ANN, BOB)
    )
    publish_change_feeds(
        table, Comparison(ann_df, bob_df, Matching(["sk"])).row_images()
    )
    feeds = publish_change_feeds(
        table, Comparison(ann_df.union(bob_df), ann_df, Matching(["sk"])).row_images()
    )
    assert to_multiset(read_change_feeds(feeds).select("sk", "action")) == {
        (2, "INSERT"): 1
    }


def test_checkpoint_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TablesyncError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
