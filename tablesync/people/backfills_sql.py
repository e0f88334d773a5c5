"""DuckDB reference queries for the jobs in ``backfills``."""

from tablesync.people.common_sql import (
    ANY_ATTRIBUTE_CHANGED,
    INCOMPLETE_NAME,
    OPEN_END,
    NAME_JOIN_CONDITION,
    SNAPSHOT_ROWS,
    keep_chars_sql,
    with_string_timestamps,
)


def _consecutive_runs_sql(
    snapshot_rows: str, group_columns: str, extra_aggs: str = ""
) -> str:
    """Build SQL for the maximal runs of consecutive snapshots with equal ``group_columns``."""
    return f"""(
        SELECT {group_columns}, min(snapshot_at) AS valid_from, max(next_at) AS valid_to,
               if(max(next_at) = {OPEN_END}, 'Y', 'N') AS is_current, {extra_aggs}
        FROM (SELECT *, step - row_number() OVER (PARTITION BY {group_columns} ORDER BY step) AS run
              FROM {snapshot_rows})
        GROUP BY {group_columns}, run
    )"""


def _deduplicate_by_name_sql(snapshot_rows: str) -> str:
    """Build SQL that keeps the row with the highest ``sk`` per name and snapshot.

    Rows with incomplete names get a unique ``alone`` value, so they are never grouped together.
    """
    return f"""(
        SELECT * FROM (SELECT *, if({INCOMPLETE_NAME}, [sk, step], NULL) AS alone FROM {snapshot_rows})
        QUALIFY sk = max(sk) OVER (PARTITION BY first_name, last_name, alone, step)
    )"""


def _versions_by_name_sql(snapshot_rows: str) -> str:
    group_columns = "first_name, last_name, email_address, alone"
    return f"""(
        WITH runs AS {_consecutive_runs_sql(_deduplicate_by_name_sql(snapshot_rows), group_columns, "arg_min(sk, step) AS first_sk")}
        SELECT *,
               CASE WHEN is_current = 'Y' THEN 'I'
                    WHEN EXISTS (FROM runs s WHERE {NAME_JOIN_CONDITION} AND s.valid_from = t.valid_to)
                    THEN 'U' ELSE 'D' END AS status,
               EXISTS (FROM runs s WHERE {NAME_JOIN_CONDITION} AND s.valid_to = t.valid_from) AS is_successor
        FROM runs t
    )"""


def history_by_name_sql(snapshot_rows: str) -> str:
    """Build SQL for the SCD2 history, without surrogate keys, of snapshot rows with complete names."""
    return with_string_timestamps(f"""
        SELECT first_name, last_name, email_address, status, valid_from, valid_to, is_current
        FROM {_versions_by_name_sql(snapshot_rows)}
        """)


def _clean_and_trim_sql(expr: str) -> str:
    return f"trim({keep_chars_sql(expr, '[:print:]')}, ' ')"


_LAST_ADDRESS = "arg_max_null(email_address, step) AS last_address"
_RUNS_BY_KEY = _consecutive_runs_sql(
    SNAPSHOT_ROWS, "sk, first_name, last_name, email_address"
)

MERGE_LOAD_SEQUENCE = f"""
WITH runs AS {_RUNS_BY_KEY}
SELECT sk, first_name, last_name, email_address,
       if(EXISTS (FROM runs s WHERE s.sk = t.sk AND s.valid_to = t.valid_from), 'U', 'I') AS status,
       valid_from AS changed_at
FROM runs t WHERE is_current = 'Y'
"""

_RUNS_BY_NAME = _consecutive_runs_sql(
    _deduplicate_by_name_sql(SNAPSHOT_ROWS),
    "first_name, last_name, alone",
    f"arg_min(sk, step) AS first_sk, count(DISTINCT [email_address]) AS addresses, {_LAST_ADDRESS}",
)

XREF_LOAD_SEQUENCE = f"""
SELECT sk, first_name, last_name, last_address AS email_address,
       if(addresses > 1, 'U', 'I') AS status, valid_from AS inserted_at
FROM (SELECT *, row_number() OVER (ORDER BY valid_from, first_sk) AS sk FROM {_RUNS_BY_NAME})
WHERE is_current = 'Y'
"""

SCD2_LOAD_SEQUENCE = with_string_timestamps(f"""
    SELECT row_number() OVER (ORDER BY valid_from, is_successor, first_sk) AS sk,
           first_name, last_name, email_address, status, valid_from, valid_to, is_current
    FROM {_versions_by_name_sql(SNAPSHOT_ROWS)}
    """)

LOAD_SEQUENCE = f"""
SELECT sk, first_name, last_name, email_address,
       if(is_current = 'N', 'D', if(count(*) OVER (PARTITION BY sk) > 1, 'U', 'I')) AS status
FROM {_RUNS_BY_KEY}
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY sk)
"""

SCD3_PREVIOUS_ADDRESS = f"""
WITH seen AS {SNAPSHOT_ROWS},
compared AS (
    SELECT s.*, t.email_address AS previous_email_address, t.step AS previous_step
    FROM seen s LEFT JOIN seen t ON s.sk = t.sk AND s.email_address IS DISTINCT FROM t.email_address
    WHERE s.next_at = {OPEN_END}
    QUALIFY row_number() OVER (PARTITION BY s.sk ORDER BY t.step DESC) = 1
)
SELECT sk, first_name, last_name, email_address, previous_email_address,
       (SELECT min(snapshot_at) FROM seen WHERE sk = c.sk AND step > previous_step) AS replaced_at
FROM compared c
"""

GUARDED_LOAD_SEQUENCE = f"""
WITH RECURSIVE sizes AS (SELECT step, snapshot_at, count(*) AS size FROM {SNAPSHOT_ROWS} GROUP BY ALL),
overlap AS (
    SELECT t.step AS older, s.step AS newer, count(*) AS shared,
           count(*) FILTER ({ANY_ATTRIBUTE_CHANGED}) AS differing
    FROM {SNAPSHOT_ROWS} t JOIN {SNAPSHOT_ROWS} s ON s.sk = t.sk AND t.step < s.step
    GROUP BY ALL
),
offers AS (
    SELECT step, snapshot_at, size AS inserts, 0::BIGINT AS updates, 0::BIGINT AS deletes,
           true AS accepted, size AS target_rows, step AS standing
    FROM sizes WHERE step = 1
    UNION ALL
    SELECT sizes.step, sizes.snapshot_at, size - coalesce(shared, 0), coalesce(differing, 0),
           target_rows - coalesce(shared, 0) AS lost, 5 * lost <= target_rows AS passes,
           if(passes, size, target_rows), if(passes, sizes.step, standing)
    FROM offers JOIN sizes ON sizes.step = offers.step + 1
    LEFT JOIN overlap ON older = standing AND newer = sizes.step
)
SELECT * EXCLUDE (step, standing) FROM offers
"""

SCD2_TRACKED_COLUMNS = with_string_timestamps(f"""
    SELECT sk, first_name, last_name, last_address AS email_address,
           valid_from, valid_to, is_current
    FROM {_consecutive_runs_sql(SNAPSHOT_ROWS, "sk, first_name, last_name", _LAST_ADDRESS)}
    """)

CLEAN_THEN_SCD2 = history_by_name_sql(f"""(
        SELECT * FROM (
            SELECT * REPLACE (upper({_clean_and_trim_sql("first_name")}) AS first_name,
                              upper({_clean_and_trim_sql("last_name")}) AS last_name,
                              lower({_clean_and_trim_sql("email_address")}) AS email_address)
            FROM {SNAPSHOT_ROWS}
        ) WHERE first_name <> '' AND last_name <> ''
    )""")

SCD2_LATE_SNAPSHOT = with_string_timestamps(f"SELECT * FROM {_RUNS_BY_KEY}")
