"""DuckDB reference queries for the jobs in ``upkeep``."""

from tablesync.people.common_sql import (
    NAME_PARTITION_KEY,
    INCOMPLETE_NAME,
    OPEN_END,
    NAME_JOIN_CONDITION,
    with_string_timestamps,
)

_OTHER_VERSIONS_SQL = (
    f"FROM person_history s WHERE {NAME_JOIN_CONDITION} AND s.sk <> t.sk"
)

_INTEGRITY_CHECKS = {
    "empty_interval": "valid_to <= valid_from",
    "flag_mismatch": f"(is_current = 'Y') <> (valid_to = {OPEN_END})",
    "extra_current": f"""is_current = 'Y' AND EXISTS ({_OTHER_VERSIONS_SQL}
        AND s.is_current = 'Y' AND (s.valid_from, s.sk) > (t.valid_from, t.sk))""",
    "overlap": f"""valid_to > valid_from AND EXISTS ({_OTHER_VERSIONS_SQL}
        AND s.valid_to > t.valid_from AND (s.valid_from, s.sk) < (t.valid_from, t.sk))""",
    "no_successor": f"status = 'U' AND NOT EXISTS ({_OTHER_VERSIONS_SQL} AND s.valid_from = t.valid_to)",
    "null_key": INCOMPLETE_NAME,
}

SCD2_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"SELECT sk, '{violation}' AS fault FROM person_history t WHERE {condition}"
    for violation, condition in _INTEGRITY_CHECKS.items()
)

SCD2_REPAIR = with_string_timestamps(f"""
    WITH survivors AS (
        SELECT * FROM person_history WHERE valid_to > valid_from
        QUALIFY sk = max(sk) OVER (PARTITION BY {NAME_PARTITION_KEY}, valid_from)
    ),
    ended AS (
        SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY {NAME_PARTITION_KEY}
                                                         ORDER BY valid_from)) AS new_end
        FROM survivors
    )
    SELECT sk, first_name, last_name, email_address,
           if(new_end < ended.valid_to, 'U', status) AS status,
           valid_from, new_end AS valid_to, if(new_end = {OPEN_END}, 'Y', 'N') AS is_current
    FROM ended
    """)

SCD2_COMPACT = with_string_timestamps(f"""
    WITH marked AS (
        SELECT *, row_number() OVER in_order AS place,
               lag(valid_to) OVER in_order IS DISTINCT FROM valid_from
               OR lag(email_address) OVER in_order IS DISTINCT FROM email_address AS starts_run
        FROM person_history WINDOW in_order AS (PARTITION BY {NAME_PARTITION_KEY} ORDER BY valid_from, sk)
    ),
    runs AS (
        SELECT *, sum(starts_run::INTEGER) OVER (PARTITION BY {NAME_PARTITION_KEY} ORDER BY place) AS run
        FROM marked
    )
    SELECT arg_min(sk, place) AS sk, first_name, last_name, email_address,
           arg_max(status, place) AS status, min(valid_from) AS valid_from,
           arg_max(valid_to, place) AS valid_to, arg_max(is_current, place) AS is_current,
           count(*) AS version_count
    FROM runs GROUP BY {NAME_PARTITION_KEY}, email_address, run
    """)

SCD2_ROLLBACK = with_string_timestamps(f"""
    WITH begun AS (SELECT * FROM person_history WHERE valid_from <= TIMESTAMP '2024-02-26 02:00:00')
    SELECT * FROM begun WHERE valid_to <= TIMESTAMP '2024-02-26 02:00:00'
    UNION ALL
    SELECT * REPLACE ('I' AS status, {OPEN_END} AS valid_to, 'Y' AS is_current)
    FROM begun WHERE begun.valid_to > TIMESTAMP '2024-02-26 02:00:00'
    """)

SCD2_PURGE_DEPARTED = with_string_timestamps(f"""
    SELECT * FROM person_history
    QUALIFY NOT bool_and(is_current <> 'Y' AND valid_to < TIMESTAMP '2024-07-01 00:00:00')
                OVER (PARTITION BY {NAME_PARTITION_KEY})
    """)

_BAD = "TIMESTAMP '2024-03-04 02:00:00'"
_FOLLOWING = "TIMESTAMP '2024-03-11 02:00:00'"

SCD2_RETRACT_LOAD = with_string_timestamps(f"""
    WITH moved AS (
        SELECT * REPLACE (if(valid_from = {_BAD}, {_FOLLOWING}, valid_from) AS valid_from)
        FROM person_history WHERE valid_from <> {_BAD} OR valid_to > {_FOLLOWING}
    ),
    ranked AS (
        SELECT *, valid_from < {_BAD} AND valid_to = {_BAD} AS extended,
               valid_from = {_FOLLOWING} AND valid_to > {_FOLLOWING} AS successor,
               row_number() OVER (
                   PARTITION BY first_name, last_name, email_address, extended, successor
                   ORDER BY sk
               ) AS place
        FROM moved
    ),
    pairs AS (
        SELECT t.sk AS partner, s.* FROM ranked t JOIN ranked s
        ON {NAME_JOIN_CONDITION} AND s.email_address IS NOT DISTINCT FROM t.email_address
        WHERE t.extended AND s.successor AND s.place = t.place
    )
    SELECT t.sk, t.first_name, t.last_name, t.email_address,
           CASE WHEN NOT t.extended THEN t.status
                WHEN p.sk IS NOT NULL THEN p.status
                WHEN EXISTS (FROM ranked s WHERE {NAME_JOIN_CONDITION} AND s.successor) THEN 'U'
                ELSE 'D' END AS status,
           t.valid_from,
           coalesce(p.valid_to, if(t.extended, {_FOLLOWING}, t.valid_to)) AS valid_to,
           coalesce(p.is_current, t.is_current) AS is_current
    FROM ranked t LEFT JOIN pairs p ON p.partner = t.sk
    WHERE t.sk NOT IN (SELECT sk FROM pairs)
    """)
