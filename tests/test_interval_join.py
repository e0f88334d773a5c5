import random
from datetime import datetime, timedelta
from itertools import groupby

from tablesync.operators import interval_join
from tablesync.operators.version_lookup import versions_at
from tablesync.sources.workspace import staged
from tests.support import QueryExecutionRecorder, to_multiset, create_df

VERSION_SCHEMA = (
    "sk long, name string, v string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def run_interval_join(spark, left, right):
    def create_history_df(rows):
        versions = [
            (sk, name, f"v{sk}", day(start), day(stop))
            for sk, name, start, stop in rows
        ]
        return create_df(spark, versions, VERSION_SCHEMA)

    sides = {
        "left_sk": (create_history_df(left), []),
        "right_sk": (create_history_df(right), ["v"]),
    }
    return interval_join.join_histories(sides, ["name"])


def brute_force_interval_join(left, right):
    def find_active_sk(rows, name, at):
        active = [
            (start, sk)
            for sk, row_name, start, stop in rows
            if row_name == name and start <= at < stop
        ]
        return max(active)[1] if active else None

    for name in {row[1] for row in left} - {None}:
        sks_by_day = {
            at: (find_active_sk(left, name, at), find_active_sk(right, name, at))
            for at in range(200)
        }
        for sk_pair, group in groupby(sks_by_day, sks_by_day.get):
            days = list(group)
            if None not in sk_pair:
                yield name, day(days[0]), day(days[-1] + 1), *sk_pair, f"v{sk_pair[1]}"


def test_overlapping_versions_match_brute_force_join(spark, each_route):
    rng = random.Random(0)

    def make_random_version(sk):
        name = rng.choice([None, *"aaaaaabcdefghijk"])
        start = rng.randrange(60)
        return sk, name, start, start + rng.choice([-1, 0, 1, 2, 5, 20, 90])

    left, right = ([make_random_version(sk) for sk in range(120)] for _ in range(2))
    assert to_multiset(run_interval_join(spark, left + left[:9], right)) == to_multiset(
        list(brute_force_interval_join(left, right))
    )


def test_looks_up_only_timestamps_where_older_version_outlasts_newer(
    spark, monkeypatch
):
    lookup_counts = []

    def versions_at_spy(points_df, *args):
        lookup_counts.append(points_df.count())
        return versions_at(points_df, *args)

    monkeypatch.setattr(interval_join, "versions_at", versions_at_spy)
    left = [(1, "a", 0, 150), (2, "a", 120, 160)]
    right = [(sk, "a", sk, sk + 9) for sk in range(100)]
    right += [(100, "a", 130, 140), (101, "a", 132, 134)]
    assert to_multiset(run_interval_join(spark, left, right)) == to_multiset(
        list(brute_force_interval_join(left, right))
    )
    assert lookup_counts == [1, 1]


def test_histories_without_overlaps_are_scanned_once(spark):
    def create_history_df(offset):
        intervals = [(sk, str(sk % 10), sk // 10 * 4 + offset) for sk in range(100)]
        versions = [
            (sk, name, "v", day(start), day(start + 4)) for sk, name, start in intervals
        ]
        return staged(create_df(spark, versions, VERSION_SCHEMA))

    sides = {
        "left_sk": (create_history_df(0), []),
        "right_sk": (create_history_df(2), ["v"]),
    }
    with QueryExecutionRecorder(spark) as recorder:
        periods = interval_join.join_histories(sides, ["name"]).collect()
    assert len(periods) == 190
    assert recorder.rows_scanned() == 2 * 100 + len(periods)


def test_lookup_timestamps_are_not_broadcast(spark):
    with QueryExecutionRecorder(spark) as recorder:
        assert (
            run_interval_join(
                spark, [(1, "a", 0, 9), (2, "a", 3, 4)], [(3, "a", 0, 9)]
            ).count()
            == 3
        )
    assert not [plan for plan in recorder.plans() if "Broadcast" in plan]


def test_handles_duplicate_and_null_surrogate_keys(spark, each_route):
    left = [
        (1, "a", 0, 5),
        (1, "a", 5, 9),
        (1, "a", 11, 12),
        (None, "b", 0, 9),
        (2, "b", 3, 4),
    ]
    left += [(3, "c", 0, 30), (4, "c", 5, 8), (3, "c", 10, 12), (None, "c", 20, 22)]
    left += [(5, "d", 0, 2), (None, "d", 2, 4), (5, "d", 4, 6), (6, None, 0, 9)]
    right = [(9, name, 0, 40) for name in (None, *"abcd")]
    periods = [
        ("a", 0, 9, 1),
        ("a", 11, 12, 1),
        ("b", 3, 4, 2),
        ("d", 0, 2, 5),
        ("d", 4, 6, 5),
    ]
    periods += [("c", 0, 5, 3), ("c", 5, 8, 4), ("c", 8, 20, 3), ("c", 22, 30, 3)]
    expected = [
        (name, day(start), day(stop), sk, 9, "v9") for name, start, stop, sk in periods
    ]
    assert to_multiset(run_interval_join(spark, left, right)) == to_multiset(expected)


def test_empty_history_returns_no_periods(spark):
    assert run_interval_join(spark, [], [(1, "a", 0, 9), (2, "a", 3, 4)]).isEmpty()
