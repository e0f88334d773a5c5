"""DuckDB reference queries for the expected results of ``histories``."""

from tablesync.people.common_sql import (
    ANY_ATTRIBUTE_CHANGED,
    INCOMPLETE_NAME,
    OPEN_END,
    NAME_JOIN_CONDITION,
    SOURCE_SNAPSHOT_AT,
    with_string_timestamps,
)
from tablesync.people.dimensions_sql import FULL_RELOAD, deduplicated_source_sql


def _state_as_of_sql(as_of: str) -> str:
    return f"""(
        SELECT * FROM person_history
        WHERE NOT {INCOMPLETE_NAME}
          AND valid_from <= TIMESTAMP '{as_of}' AND valid_to > TIMESTAMP '{as_of}'
        QUALIFY row_number() OVER (PARTITION BY first_name, last_name
                                   ORDER BY valid_from DESC, sk DESC) = 1
    )"""


SCD2_NULL_SAFE = with_string_timestamps(f"""
    WITH s AS {deduplicated_source_sql()},
    t AS (SELECT * FROM person_history WHERE is_current = 'Y'),
    closed AS (
        SELECT t.* REPLACE (if(s.sk IS NULL, 'D', 'U') AS status,
                            {SOURCE_SNAPSHOT_AT} AS valid_to, 'N' AS is_current)
        FROM t LEFT JOIN s ON {NAME_JOIN_CONDITION}
        WHERE s.sk IS NULL OR {ANY_ATTRIBUTE_CHANGED}
    ),
    opened AS (
        SELECT *, EXISTS (FROM t WHERE {NAME_JOIN_CONDITION}) AS is_successor
        FROM s WHERE NOT EXISTS (FROM t WHERE {NAME_JOIN_CONDITION} AND NOT {ANY_ATTRIBUTE_CHANGED})
    )
    SELECT * FROM person_history ANTI JOIN closed USING (sk)
    UNION ALL
    SELECT * FROM closed
    UNION ALL
    SELECT (SELECT coalesce(max(sk), 0) FROM person_history)
               + row_number() OVER (ORDER BY is_successor, sk),
           first_name, last_name, email_address, 'I', {SOURCE_SNAPSHOT_AT}, {OPEN_END}, 'Y'
    FROM opened
    """)

# Barring collisions, checksums detect the same changes as a null-safe comparison.
SCD2_CHECKSUM = SCD2_NULL_SAFE

INITIAL_LOAD = with_string_timestamps(f"""
    SELECT *, {SOURCE_SNAPSHOT_AT} AS valid_from, {OPEN_END} AS valid_to, 'Y' AS is_current
    FROM ({FULL_RELOAD})
    """)

XREF_BEFORE_AFTER = f"""
SELECT t.sk AS tgt_sk, s.sk AS src_sk, s.first_name, s.last_name,
       t.email_address AS old_email_address, s.email_address AS new_email_address
FROM {deduplicated_source_sql()} s JOIN person_history t ON {NAME_JOIN_CONDITION}
WHERE t.is_current = 'Y' AND {ANY_ATTRIBUTE_CHANGED}
"""

SCD2_HISTORY_ORDERED = with_string_timestamps("""
    SELECT *, row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST,
                                          valid_from, sk) AS row_no
    FROM person_history
    """)

SCD2_AS_OF = """
SELECT sk, first_name, last_name, email_address, valid_from
FROM person_history
WHERE valid_from <= TIMESTAMP '2024-07-01 02:00:00' AND valid_to > TIMESTAMP '2024-07-01 02:00:00'
"""

SCD2_VERSION_LOOKUP = f"""
SELECT note_id, t.sk AS version_sk, t.email_address
FROM person_notes s
LEFT JOIN person_history t ON {NAME_JOIN_CONDITION} AND valid_from <= written_at AND valid_to > written_at
QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY valid_from DESC, t.sk DESC) = 1
"""

SCD2_CHANGES_BETWEEN = f"""
SELECT first_name, last_name,
       if(t.sk IS NULL, 'INSERT', if(s.sk IS NULL, 'DELETE', 'UPDATE')) AS action,
       t.sk AS old_sk, t.email_address AS old_email_address,
       s.sk AS new_sk, s.email_address AS new_email_address
FROM {_state_as_of_sql("2024-01-01 02:00:00")} t
FULL JOIN {_state_as_of_sql("2024-12-30 02:00:00")} s USING (first_name, last_name)
WHERE s.sk IS NULL OR t.sk IS NULL OR s.email_address IS DISTINCT FROM t.email_address
"""

SCD2_LOAD_ACTIVITY = f"""
WITH versions AS (SELECT * FROM person_history WHERE valid_to > valid_from),
loads AS (SELECT valid_from AS load_at FROM versions UNION SELECT valid_to FROM versions)
SELECT load_at,
       count(*) FILTER (valid_from = load_at) AS opened,
       count(*) FILTER (valid_to = load_at AND status <> 'D') AS superseded,
       count(*) FILTER (valid_to = load_at AND status = 'D') AS deleted,
       count(*) FILTER (valid_to > load_at) AS live_versions
FROM loads JOIN versions ON load_at BETWEEN valid_from AND valid_to
WHERE load_at < {OPEN_END}
GROUP BY load_at
"""

SCD2_LINEAGE = f"""
WITH RECURSIVE links AS (
    SELECT sk, if(valid_to > valid_from, coalesce(
        (SELECT min(s.sk) FROM person_history s WHERE s.valid_from = t.valid_to AND {NAME_JOIN_CONDITION}),
        (SELECT min(s.sk) FROM person_history s
         WHERE s.valid_from = t.valid_to AND s.email_address = t.email_address
           AND t.status = 'D' AND contains(t.email_address, '@'))), NULL) AS successor
    FROM person_history t
),
chains AS (
    SELECT sk, sk AS last_sk, 0::BIGINT AS hops FROM links WHERE successor IS NULL
    UNION ALL
    SELECT links.sk, last_sk, hops + 1 FROM links JOIN chains ON links.successor = chains.sk
)
SELECT * FROM chains
"""

_LATEST_LOAD_AT = "TIMESTAMP '2025-02-10 02:00:00'"

TABLE_DEFAULTS_LOAD = with_string_timestamps(f"""
    WITH newest AS (
        SELECT DISTINCT * EXCLUDE (snapshot_at, arrived_at) FROM person_snapshots
        WHERE snapshot_at = (SELECT max(snapshot_at) FROM person_snapshots)
    )
    SELECT t.*, CASE WHEN s.sk IS NULL THEN 'D' WHEN {ANY_ATTRIBUTE_CHANGED} THEN 'U' END AS status,
           {SOURCE_SNAPSHOT_AT} AS valid_from,
           if(status IS NULL, {OPEN_END}, {_LATEST_LOAD_AT}) AS valid_to,
           if(status IS NULL, 'Y', 'N') AS is_current
    FROM person_source t LEFT JOIN newest s ON s.sk = t.sk
    UNION ALL
    SELECT s.*, 'I', {_LATEST_LOAD_AT}, {OPEN_END}, 'Y'
    FROM newest s LEFT JOIN person_source t ON s.sk = t.sk
    WHERE t.sk IS NULL OR {ANY_ATTRIBUTE_CHANGED}
    """)

_VERSION_AS_OF_TEMPLATE = f"""(
    SELECT arg_max(s.sk, (s.valid_from, s.sk)) FROM {{}} s
    WHERE {NAME_JOIN_CONDITION} AND s.valid_from <= t.point AND t.point < s.valid_to
)"""

SCD2_INTERVAL_JOIN = with_string_timestamps(f"""
    WITH points AS (
        SELECT first_name, last_name, unnest([valid_from, valid_to]) AS point FROM person_history
        UNION SELECT first_name, last_name, unnest([valid_from, valid_to]) FROM address_history
    ),
    states AS (
        SELECT *, {_VERSION_AS_OF_TEMPLATE.format("person_history")} AS person_sk,
               {_VERSION_AS_OF_TEMPLATE.format("address_history")} AS address_sk
        FROM points t
    ),
    changes AS (
        FROM states QUALIFY [person_sk, address_sk] IS DISTINCT FROM
            lag([person_sk, address_sk]) OVER (PARTITION BY first_name, last_name ORDER BY point)
    ),
    periods AS (
        SELECT *, lead(point) OVER (PARTITION BY first_name, last_name ORDER BY point) AS next_point
        FROM changes
    )
    SELECT t.first_name, t.last_name, point AS valid_from, next_point AS valid_to,
           person_sk, email_address, address_sk, street, town, postcode
    FROM periods t JOIN person_history p ON p.sk = person_sk
    JOIN address_history a ON a.sk = address_sk
    """)
