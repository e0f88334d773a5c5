"""Tests that skew-aware operators return correct results and stay balanced under hot keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablesync import Archive, DimensionLoad, HistoryLoad, MergeLoad, SnapshotFeed
from tablesync.operators.numbering import assign_row_numbers, with_running_total
from tablesync.operators.ordered import (
    SkewAwareWindow,
    count_before,
    max_after,
    max_before,
    min_after,
    next_row,
    previous_row,
)
from tablesync.operators.replay import replay_history_loads
from tablesync.operators.skew import (
    HOT_KEY_THRESHOLD_CONF,
    find_hot_keys,
    lookup,
    with_group_aggregates,
)
from tablesync.operators.upkeep import repaired, with_survivor_keys, purge_expired_keys
from tablesync.operators.version_lookup import versions_at
from tablesync.sources.workspace import staged
from tests.support import to_multiset, day, create_df, get_executed_plan


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = ["hot"] * 150 + [None] * 40 + [str(number // 3) for number in range(90)]
    data = [
        (key, rng.randrange(9), n, rng.choice([None, n % 50]))
        for n, key in enumerate(keys)
    ]
    return create_df(spark, data, "key string, at int, id int, amount int")


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and auto-broadcast so small shuffles behave like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_find_hot_keys_matches_only_hot_keys(rows, configure):
    assert not find_hot_keys(rows, ["key"])
    configure(HOT_KEY_THRESHOLD_CONF, 6)
    hot_keys = find_hot_keys(rows, ["key"])
    assert to_multiset(rows.where(hot_keys.mask).select("key")) == {
        ("hot",): 150,
        (None,): 40,
    }


def test_group_aggregates_match_window_aggregates(rows, each_route):
    max_amount = F.max("amount")
    count_at_max = F.count_if(F.col("amount") == F.col("top"))
    window = Window.partitionBy("key")
    expected = rows.withColumn("top", max_amount.over(window)).withColumn(
        "n", count_at_max.over(window)
    )
    assert to_multiset(
        with_group_aggregates(rows, ["key"], {"top": max_amount}, {"n": count_at_max})
    ) == to_multiset(expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_join_across_numeric_key_types(spark, rows, each_route, how):
    lookup_df = create_df(
        spark, [(1, "one"), (2**40, "big"), (None, "none")], "at long, name string"
    )
    assert to_multiset(lookup(rows, lookup_df, ["at"], how)) == to_multiset(
        rows.join(lookup_df, "at", how)
    )


def test_skew_aware_window_matches_native_window_functions(rows, each_route):
    result_df = SkewAwareWindow(rows, ["key"], ["at", "id"]).scan(
        rows,
        before=previous_row("amount"),
        after=next_row("amount"),
        most_before=max_before(F.col("amount")),
        most_after=max_after(F.col("amount")),
        least_after=min_after(F.col("amount")),
        earlier=count_before(),
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    expected = rows.select(
        "id",
        F.lag(F.struct("amount")).over(window),
        F.lead(F.struct("amount")).over(window),
        F.max("amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.max("amount").over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.min("amount").over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.row_number().over(window) - 1,
    )
    window_columns = [
        "before",
        "after",
        "most_before",
        "most_after",
        "least_after",
        "earlier",
    ]
    assert to_multiset(result_df.select("id", *window_columns)) == to_multiset(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_independent_of_partitioning(rows, many_partitions, partitions):
    numbered_df, last_number = assign_row_numbers(
        rows.repartition(partitions), ["at", "id"], "n", after=2**40
    )
    sorted_rows = sorted((row.at, row.id) for row in rows.collect())
    expected = [
        (*row, number) for number, row in enumerate(sorted_rows, start=2**40 + 1)
    ]
    assert numbered_df.select("at", "id", "n").collect() == expected
    assert last_number == expected[-1][-1]


def test_running_total_spans_partitions(rows, many_partitions):
    totals_df = with_running_total(rows, ["id"], F.col("at") - 4, "total")
    expected = accumulate(row.at - 4 for row in rows.orderBy("id").collect())
    assert to_multiset(totals_df.select("id", "total")) == to_multiset(
        list(enumerate(expected))
    )
    assert "SinglePartition" not in get_executed_plan(totals_df)


@pytest.mark.parametrize("load", [DimensionLoad, HistoryLoad])
def test_hot_key_adds_no_extra_scans_to_load_plan(rows, table, configure, load):
    configure(HOT_KEY_THRESHOLD_CONF, 6)
    configure("spark.sql.maxMetadataStringLength", 1000)
    source = staged(rows)
    load = load(["key"], source_id="id")
    target = table.replace(load.apply(source).target).rows()
    plan = get_executed_plan(load.apply(source, target).outcome)
    assert "BroadcastHashJoin" in plan
    scan_counts = [
        plan.count(df.inputFiles()[0].split("/")[-2]) for df in (source, target)
    ]
    assert scan_counts == [1, 2 if isinstance(load, HistoryLoad) else 1]


def merged_with_null_keys(history):
    source = history.select(F.nullif("name", F.lit("hot")).alias("name"), "sk")
    return (
        MergeLoad(["name"])
        .apply(source, source.withColumn("status", F.lit("I")))
        .outcome
    )


def replayed(history):
    snapshots = history.withColumnRenamed("valid_from", "snapshot_at")
    return replay_history_loads(
        Archive.of(snapshots, SnapshotFeed(["name"], ["v"], "sk"))
    ).outcome


SKEW_CASES = {
    "null_keys": merged_with_null_keys,
    "replay": replayed,
    "load": lambda df: HistoryLoad(["name"])
    .apply(df.select("sk", "name", "v"), df)
    .outcome,
    "lookup": lambda df: lookup(df, df.groupBy("name").count(), ["name"]),
    "repair": lambda df: repaired(df, ["name"]),
    "compact": lambda df: with_survivor_keys(df, ["name"], ["v"]),
    "purge": lambda df: purge_expired_keys(df, ["name"], day(0)),
    "versions": lambda df: versions_at(df, df, ["name"], "sk", "valid_from"),
}


@pytest.mark.parametrize("operator", SKEW_CASES)
def test_skewed_key_is_distributed_across_partitions(
    spark, configure, many_partitions, operator
):
    configure(HOT_KEY_THRESHOLD_CONF, 500)
    history = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS sk",
        "if(id % 3 = 0, 'hot', string(id)) AS name",
        "id % 2 AS v",
        "'I' AS status",
        "TIMESTAMP_NTZ '2025-01-01 02:00:00.123456' AS valid_from",
        "TIMESTAMP_NTZ '9999-12-31 23:59:59' AS valid_to",
        "'Y' AS is_current",
    )
    partition_ids_df = SKEW_CASES[operator](history).select(
        F.spark_partition_id().alias("p"), F.hash("*")
    )
    partition_fractions = partition_ids_df.toPandas()["p"].value_counts(normalize=True)
    assert partition_fractions.max() < 0.25
