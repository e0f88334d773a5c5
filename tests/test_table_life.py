"""Tests that typical sequences of loads and table maintenance never lose or corrupt rows."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tablesync import (
    Archive,
    HistoryLoad,
    MergeLoad,
    SharedKeyHistoryLoad,
    SnapshotFeed,
    Table,
    run_load,
)
from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.errors import InvalidLoadError, SchemaError, ColumnWidthError
from tablesync.operators.replay import replay_history_loads, replay_merges
from tablesync.operators.schemas import align_types
from tablesync.people import merges
from tablesync.plans import maintenance
from tablesync.plans.backfills import merge_snapshots_into_history, backfill
from tablesync.sources.files import read_with_schema
from tests.odd_register import EdgeCaseDataGenerator
from tests.support import create_arrow_table, to_multiset, day, create_df

FEED = SnapshotFeed(["name"], ["v"], "sk")


def source(spark, value_type="int", **values):
    rows = [(sk, *item) for sk, item in enumerate(values.items())]
    return create_df(spark, rows, f"sk long, name string, v {value_type}")


def create_nightly_archive(spark, *values, feed=FEED):
    rows = [
        (1, "ann", value, day(day_offset)) for day_offset, value in enumerate(values)
    ]
    schema = "sk long, name string, v int, snapshot_at timestamp_ntz"
    return Archive.of(create_df(spark, rows, schema), feed)


def load_at(table, day_offset, source_df):
    return run_load(
        table,
        source_df,
        HistoryLoad(["name"], as_of=day(day_offset)),
        f"night-{day_offset}",
    )


def test_appended_versions_get_table_defaults_and_survive_backfill(spark, table):
    backfill(table, create_nightly_archive(spark, 1), replay_history_loads)
    names_df = create_df(spark, [("bob",), ("ann",)], "name string")
    null_flag_df = create_df(spark, [("cy", None)], "name string, is_current string")
    maintenance.append_rows(table, [names_df, null_flag_df], as_of=day(0.5))
    result_df = backfill(
        table, create_nightly_archive(spark, 1, None), replay_history_loads
    ).rows()
    assert to_multiset(
        result_df.select("sk", "name", "valid_from", "valid_to", "is_current")
    ) == to_multiset(
        [
            (1, "ann", day(0), day(1), "N"),
            (2, "ann", day(0.5), OPEN_END_TIMESTAMP, "Y"),
            (3, "bob", day(0.5), day(1), "N"),
            (4, "cy", day(0.5), OPEN_END_TIMESTAMP, None),
        ]
    )


def test_maintenance_does_not_lose_versions_with_null_validity_dates(spark, table):
    history_df = load_at(table, 0, source(spark, ann=1)).rows()
    null_dates_df = create_df(
        spark, [(9, "bob", *[None] * 5)], history_df.schema.toNullable().toDDL()
    )
    maintenance.append_rows(table, [null_dates_df])
    assert maintenance.roll_back_history(table, day(1)).rows().count() == 2
    assert maintenance.purge_history(table, ["name"], day(1)).rows().count() == 2
    assert (
        maintenance.repair_history(table, ["name"]).output("quarantine").first().sk == 9
    )


def test_column_defaults_persist_across_loads(spark, table):
    source_df = source(spark, ann=1)
    load = SharedKeyHistoryLoad(["sk"], as_of=day(1))
    table.create(load.empty_target(source_df).schema, {"v": "6 * 7"})
    assert to_multiset(
        run_load(table, source_df, load).output("changes")
    ) == to_multiset([("INSERT", 0)])
    appended_df = maintenance.append_rows(table, [source_df.drop("v")]).output(
        "appended"
    )
    assert appended_df.first().v == 42


def test_widened_column_stays_readable_without_precision_loss(spark, table):
    large_value = 2**53 + 1
    load_at(table, 0, source(spark, "long", ann=large_value))
    load_at(table, 1, source(spark, "long", ann=5))
    with pytest.raises(SchemaError, match="exactly"):
        load_at(table, 2, source(spark, "double", ann=0.5))
    assert table.latest_number() == 2
    widened = load_at(table, 2, source(spark, "decimal(22,1)", ann=Decimal("0.5")))
    assert to_multiset(widened.rows().select("v")) == to_multiset(
        [(large_value,), (5,), (0.5,)]
    )


@pytest.mark.parametrize(
    "first, second, common",
    [
        ("int", "double", "double"),
        ("float", "smallint", "float"),
        ("array<float>", "array<double>", "array<double>"),
        ("decimal(12,2)", "int", "decimal(12,2)"),
        ("decimal(11,2)", "int", None),
        ("decimal(9,2)", "decimal(9,3)", None),
        ("decimal(9,2)", "double", None),
        ("int", "float", None),
    ],
)
def test_align_types_allows_only_lossless_widening(spark, first, second, common):
    dfs = [create_df(spark, [], f"v {data_type}") for data_type in (first, second)]
    if common is None:
        with pytest.raises(SchemaError):
            align_types(*dfs, ["v"])
    else:
        assert [df.dtypes for df in align_types(*dfs, ["v"])] == [[("v", common)]] * 2


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_rejects_files_with_renamed_column(spark, tmp_path, file_format):
    data_dir = str(tmp_path / "files")
    source(spark, "long", ann=1).write.save(data_dir, file_format, header=True)
    assert (
        read_with_schema(spark, data_dir, "sk long, name string, v long", file_format)
        .first()
        .v
        == 1
    )
    with pytest.raises(SchemaError, match="amount"):
        read_with_schema(
            spark, data_dir, "sk long, name string, amount long", file_format
        )


def test_per_file_schema_check_allows_added_column_but_rejects_rename(spark, tmp_path):
    def add_file_and_read(filename, schema):
        pq.write_table(
            create_arrow_table([(1,) * len(schema.split(","))], schema),
            tmp_path / filename,
        )
        return read_with_schema(spark, str(tmp_path), "k int, v int")

    add_file_and_read("a.parquet", "k int, v int")
    assert add_file_and_read("b.parquet", "k int, v int, added int").count() == 2
    with pytest.raises(SchemaError, match="c.parquet lacks"):
        add_file_and_read("c.parquet", "k int, renamed int")


def test_load_is_not_published_when_source_lacks_declared_column(
    spark, table, tmp_path
):
    generated_dir = EdgeCaseDataGenerator(1).write(tmp_path)
    data_dir = tmp_path / "renamed"
    for dataset, email_column in (
        ("person_source", "email"),
        ("person_mirror", "email_address"),
    ):
        df = spark.read.parquet(f"{generated_dir}/{dataset}.parquet")
        df.withColumnRenamed("email_address", email_column).write.parquet(
            f"{data_dir}/{dataset}.parquet"
        )
    initial_version = table.adopt(f"{data_dir}/person_mirror.parquet")
    with pytest.raises(SchemaError, match="email_address"):
        merges.merge_null_safe_hard(spark, str(data_dir), table.root)
    assert table.latest_number() == initial_version.number


def test_rejects_snapshot_with_value_exceeding_column_width(spark, table):
    source_df = source(spark, ann=1, barbara=2)
    with pytest.raises(ColumnWidthError, match="name"):
        run_load(table, source_df, MergeLoad(["sk"], widths={"name": 6}))
    assert run_load(table, source_df, MergeLoad(["sk"], widths={"name": 7})).number == 1


def test_compacted_history_can_be_backfilled_again(spark, table):
    backfill(table, create_nightly_archive(spark, 1, 2), replay_history_loads)
    maintenance.compact_history(table, ["name"], [])
    result_df = backfill(
        table, create_nightly_archive(spark, 1, 2, 1, 3), replay_history_loads
    ).rows()
    expected = [(1, day(0), day(3), 2), (3, day(3), OPEN_END_TIMESTAMP, None)]
    assert to_multiset(
        result_df.select("v", "valid_from", "valid_to", "version_count")
    ) == to_multiset(expected)


def test_merge_backfill_preserves_target_only_columns_on_update(spark, table):
    feed = SnapshotFeed(["sk"], ["v"])
    backfill(table, create_nightly_archive(spark, 1, feed=feed), replay_merges)
    maintenance.rewrite_table(table, lambda df: df.selectExpr("*", "'kept' AS note"))
    result_df = backfill(
        table, create_nightly_archive(spark, 1, 2, 3, feed=feed), replay_merges
    ).rows()
    assert to_multiset(result_df.select("v", "note")) == to_multiset([(3, "kept")])


def test_rolled_back_load_can_be_rerun(spark, table):
    for day_offset in range(3):
        loaded = load_at(table, day_offset, source(spark, ann=day_offset))
    assert maintenance.roll_back_history(table, day(0.5)).load_ids == ("night-0",)
    for day_offset in range(3):
        reloaded = load_at(table, day_offset, source(spark, ann=day_offset))
    assert to_multiset(reloaded.rows().drop("sk")) == to_multiset(
        loaded.rows().drop("sk")
    )


def test_adopted_history_rejects_backdated_loads(spark, table, tmp_path):
    history_df = load_at(table, 5, source(spark, ann=1)).rows()
    history_df.write.parquet(str(tmp_path / "files"))
    adopted_table = Table(spark, str(tmp_path / "adopted"))
    adopted_table.adopt(str(tmp_path / "files"))
    with pytest.raises(InvalidLoadError, match="not later"):
        load_at(adopted_table, 4, source(spark, ann=2))
    with pytest.raises(InvalidLoadError, match="not later"):
        backfill(adopted_table, create_nightly_archive(spark, 2), replay_history_loads)
    with pytest.raises(InvalidLoadError, match="no record"):
        merge_snapshots_into_history(adopted_table, create_nightly_archive(spark, 2))
    assert adopted_table.latest_number() == 1
