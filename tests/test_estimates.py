"""Tests that approximate results match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesync import SnapshotFeed
from tablesync.operators.estimates import estimate_churn
from tablesync.people import estimates
from tablesync.people.audits_sql import SNAPSHOT_CHURN
from tablesync.people.common_sql import OPEN_END
from tablesync.people.tables import ATTRIBUTE_COLUMNS, EMAIL_COLUMN
from tablesync.plans.summaries import summarise_new_snapshots
from tests.odd_register import EdgeCaseDataGenerator
from tests.support import to_multiset, connect_duckdb


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "odd":
        return str(EdgeCaseDataGenerator(9).write(tmp_path_factory.mktemp("odd")))
    return str(data_root / request.param)


@pytest.fixture
def exactly(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda statement: connection.execute(statement).fetchall()


def test_approx_snapshot_churn(spark, data_dir, exactly):
    exact_rows = sorted(exactly(SNAPSHOT_CHURN))
    approx_rows = sorted(estimates.approx_snapshot_churn(spark, data_dir).collect())
    for row, previous, current in zip(
        approx_rows, exact_rows[:-1], exact_rows[1:], strict=True
    ):
        assert (row.previous_at, row.snapshot_at) == (previous[0], current[0])
        assert row[2:] == pytest.approx(current[4:], abs=0.01 * current[1])


def test_churn_estimate_for_snapshots_much_larger_than_sketches(spark, table):
    def create_snapshot(day, first_key, value_expr):
        df = spark.range(first_key, first_key + 1_500_000)
        return df.selectExpr(
            "id", f"{value_expr} AS v", f"TIMESTAMP_NTZ '2025-01-0{day}' snapshot_at"
        )

    first_df = create_snapshot(1, 0, "false")
    second_df = create_snapshot(2, 100_000, "id % 2 = 0")
    for archive_df in (first_df, first_df.union(second_df)):
        summaries_df = summarise_new_snapshots(
            table, archive_df, SnapshotFeed(["id"], ["v"])
        ).rows()
    assert summaries_df.count() == 2
    assert summaries_df.agg(F.max(F.length("row_sketch"))).first()[0] <= 4 << 20
    expected = pytest.approx((100_000, 700_000, 100_000), abs=0.01 * 1_600_000)
    assert estimate_churn(summaries_df).first()[2:] == expected


def test_approx_key_profile(spark, data_dir, exactly):
    profiles = {
        row[:2]: row[2:]
        for row in estimates.approx_key_profile(spark, data_dir).collect()
    }
    key_exprs = {
        "sk": "sk",
        "name": "hex(first_name) || ' ' || last_name",
        EMAIL_COLUMN: EMAIL_COLUMN,
    }
    for candidate, key_expr in key_exprs.items():
        for snapshot_at, row_count, non_null_count, distinct_count in exactly(
            f"SELECT snapshot_at, count(*), count({key_expr}), count(DISTINCT {key_expr})"
            " FROM person_snapshots GROUP BY snapshot_at"
        ):
            expected = (
                row_count,
                row_count - non_null_count,
                pytest.approx(distinct_count, rel=0.05),
            )
            assert profiles.pop((snapshot_at, candidate)) == expected
    assert not profiles


def test_approx_hot_keys(spark, data_dir, exactly):
    rows = exactly(f"SELECT {', '.join(ATTRIBUTE_COLUMNS)} FROM person_snapshots")
    exact_counts = Counter(
        item
        for row in rows
        for item in zip(ATTRIBUTE_COLUMNS, row)
        if item[1] is not None
    )
    approx_counts = {
        row[:2]: row.row_count
        for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        item for item, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(approx_counts)
    for item, count in approx_counts.items():
        assert exact_counts[item] >= 0.005 * len(rows)
        assert count == pytest.approx(exact_counts[item], abs=0.001 * len(rows))


def test_approx_changed_rows(spark, data_dir, exactly):
    exact_rows = exactly(
        "FROM person_source EXCEPT SELECT * EXCLUDE (status, stored_checksum) FROM person_mirror"
    )
    approx_rows = to_multiset(estimates.approx_changed_rows(spark, data_dir))
    assert approx_rows <= to_multiset(exact_rows)
    assert len(exact_rows) - len(approx_rows) <= 1 + 0.01 * len(exact_rows)


def test_row_filter_is_much_smaller_than_table(spark, data_root, tmp_path):
    estimates.approx_changed_rows(spark, str(data_root / "sf0.1"), str(tmp_path))
    filter_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert (
        filter_bytes
        < (data_root / "sf0.1" / "person_mirror.parquet").stat().st_size / 10
    )


def test_approx_version_lifetimes(spark, data_dir, exactly):
    lifetimes_by_status = exactly(
        "SELECT status, list_sort(list((epoch_us(valid_to) - epoch_us(valid_from)) / 864e8))"
        f" FROM person_history WHERE valid_from < valid_to AND valid_to < {OPEN_END}"
        " GROUP BY status"
    )
    approx_rows = estimates.approx_version_lifetimes(spark, data_dir).collect()
    assert len(approx_rows) == 4 * len(lifetimes_by_status)
    for status, percentile, count, days in approx_rows:
        lifetimes = dict(lifetimes_by_status)[status]
        min_rank = bisect_left(lifetimes, days) + 1
        max_rank = bisect_right(lifetimes, days)
        tolerance = 1 + 0.002 * count
        assert count == len(lifetimes) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
