"""Tests the point-in-time version lookup against a brute-force reference implementation."""

import random
from datetime import timedelta

from tablesync.operators.version_lookup import versions_at
from tests.support import to_multiset, day, create_df

VERSION_SCHEMA = (
    "sk long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def test_matches_brute_force_for_overlapping_intervals_of_varying_length(
    spark, each_route
):
    rng = random.Random(0)

    def random_duration() -> timedelta:
        return timedelta(microseconds=rng.randrange(-1, 2 ** rng.randrange(1, 52)))

    names = ["hot"] * 30 + [None, *map(str, range(40))]
    versions = []
    for sk in range(400):
        start = day(0) - random_duration()
        versions.append((sk, rng.choice(names), start, start + random_duration()))
    lookups = [
        (name, bound + timedelta(microseconds=offset))
        for _, name, *bounds in versions
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    records = [
        (i, *lookup)
        for i, lookup in enumerate([*lookups, ("hot", None), ("new", day(0))])
    ]

    def find_expected_sk(name, timestamp):
        candidates = [
            (start, sk)
            for sk, version_name, start, end in versions
            if name and timestamp and version_name == name and start <= timestamp < end
        ]
        return max(candidates)[1] if candidates else None

    result_df = versions_at(
        create_df(spark, records, "id long, name string, at timestamp_ntz"),
        create_df(spark, versions, VERSION_SCHEMA),
        keys=["name"],
        record_id="id",
        moment="at",
    )
    assert to_multiset(result_df) == to_multiset(
        [(i, find_expected_sk(name, ts)) for i, name, ts in records]
    )
