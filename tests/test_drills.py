from tablesync.people.drills import build_mirror_from_snapshots
from tests.support import PERSON_SCHEMA, to_multiset, create_df


def test_mirror_records_last_load_that_modified_each_row(spark):
    initial_df = create_df(
        spark, [(key, "Ann", "Lee", None) for key in (1, 2, 3)], PERSON_SCHEMA
    )
    updated_rows = [
        (1, "Ann", "Lee", None),
        (2, "Ann", "Lee", ""),
        (4, "Bo", "Ray", None),
    ]
    mirror_df = build_mirror_from_snapshots(
        [initial_df, initial_df, create_df(spark, updated_rows, PERSON_SCHEMA)]
    )
    actual_df = mirror_df.select("sk", "status", "last_load")
    assert to_multiset(actual_df) == to_multiset(
        [(1, "I", 1), (2, "U", 3), (4, "I", 3)]
    )
