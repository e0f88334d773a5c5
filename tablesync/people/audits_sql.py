"""DuckDB reference queries for the jobs in ``audits``."""

from tablesync.people.common_sql import (
    ANY_ATTRIBUTE_CHANGED,
    ATTRIBUTES,
    SNAPSHOT_CALENDAR,
    INCOMPLETE_NAME,
    NAME_JOIN_CONDITION,
    SNAPSHOT_ROWS,
    crc32_sql,
    keep_chars_sql,
    row_crc32_sql,
)
from tablesync.people.merges_sql import MERGE_NOT_EQUAL_HARD

_EMAIL_KEY = f"if(email_address LIKE '%@%', lower({keep_chars_sql('email_address', '[:graph:]')}), NULL)"

DUPLICATE_KEY_CHECK = f"""
SELECT first_name, last_name,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows,
       source_rows * target_rows AS pair_count,
       count(DISTINCT [email_address]) FILTER (in_source) AS source_emails
FROM (SELECT *, true AS in_source FROM person_source
      UNION ALL BY NAME
      SELECT *, false AS in_source FROM person_dim)
WHERE NOT {INCOMPLETE_NAME}
GROUP BY first_name, last_name
HAVING source_rows > 1 OR target_rows > 1
"""

CLEANED_KEY_COLLISIONS = f"""
SELECT upper({keep_chars_sql("first_name", "[:alnum:]")}) AS clean_first,
       upper({keep_chars_sql("last_name", "[:alnum:]")}) AS clean_last,
       count(DISTINCT [first_name, last_name]) AS spellings,
       count(*) AS row_count, min(sk) AS lowest_sk
FROM person_source WHERE NOT {INCOMPLETE_NAME}
GROUP BY clean_first, clean_last HAVING spellings > 1
"""

CHECKSUM_COLLISIONS = f"""
WITH addresses AS (
    SELECT email_address FROM person_source UNION SELECT email_address FROM person_mirror
)
SELECT *, count(*) OVER (PARTITION BY checksum) AS value_count
FROM (SELECT *, {crc32_sql("email_address")} AS checksum FROM addresses WHERE email_address IS NOT NULL)
QUALIFY value_count > 1
"""

STORED_CHECKSUM_AUDIT = f"""
SELECT *, if(stored_checksum IS NULL, 'missing', 'stale') AS fault
FROM (SELECT sk, stored_checksum, {row_crc32_sql("t")} AS expected_checksum FROM person_mirror t)
WHERE stored_checksum IS DISTINCT FROM expected_checksum
"""

RECONCILE_TARGETS = """
SELECT first_name, last_name, email_address,
       count(in_source) AS source_rows, count(in_mirror) AS mirror_rows,
       count(in_dim) AS dim_rows, count(in_history) AS history_rows
FROM (SELECT *, 1 AS in_source FROM person_source
      UNION ALL BY NAME SELECT *, 1 AS in_mirror FROM person_mirror WHERE status <> 'D'
      UNION ALL BY NAME SELECT *, 1 AS in_dim FROM person_dim WHERE status <> 'D'
      UNION ALL BY NAME SELECT *, 1 AS in_history FROM person_history WHERE is_current = 'Y')
GROUP BY first_name, last_name, email_address
HAVING NOT (source_rows = mirror_rows AND mirror_rows = dim_rows AND dim_rows = history_rows)
"""

MISSED_CHANGES = f"""
SELECT sk, 'UPDATE' AS action, concat_ws(',',
    {", ".join(f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)" for name in ATTRIBUTES)}
) AS changed_columns
FROM person_source s JOIN ({MERGE_NOT_EQUAL_HARD}) t USING (sk) WHERE {ANY_ATTRIBUTE_CHANGED}
"""

EDIT_FEED_AUDIT = """
WITH edits AS (
    SELECT DISTINCT *, if(edit_action = 'DELETE', NULL, [first_name, last_name, email_address]) new
    FROM person_edits
),
met AS (
    SELECT edits.*, lag(new, 1, start) OVER (PARTITION BY sk ORDER BY edited_at, edit_id) AS old
    FROM edits
    LEFT JOIN (SELECT sk, [first_name, last_name, email_address] AS start FROM person_source)
    USING (sk)
)
SELECT edit_id, sk, edited_at,
       CASE WHEN edit_action = 'INSERT' THEN if(old IS NULL, NULL, 'insert_of_present')
            WHEN edit_action = 'DELETE' THEN if(old IS NULL, 'delete_of_absent', NULL)
            WHEN old IS NULL THEN 'update_of_absent'
            WHEN old IS NOT DISTINCT FROM new THEN 'no_change' END AS fault
FROM met WHERE fault IS NOT NULL
"""

SNAPSHOT_CHURN = f"""
WITH moves AS (
    SELECT coalesce(s.step, t.step + 1) AS step, count(s.sk) AS key_count,
           count(*) FILTER (s.arrived_at > s.snapshot_at + INTERVAL 24 HOURS) AS late_keys,
           count(*) FILTER (t.sk IS NULL) AS inserts,
           count(*) FILTER (s.sk = t.sk AND {ANY_ATTRIBUTE_CHANGED}) AS updates,
           count(*) FILTER (s.sk IS NULL) AS deletes
    FROM {SNAPSHOT_ROWS} s FULL JOIN {SNAPSHOT_ROWS} t ON s.sk = t.sk AND s.step = t.step + 1
    GROUP BY 1
),
delivered AS (SELECT snapshot_at, count(*) AS row_count FROM person_snapshots GROUP BY snapshot_at)
SELECT snapshot_at, key_count, row_count - key_count AS repeated_rows, late_keys,
       inserts, updates, deletes
FROM {SNAPSHOT_CALENDAR} JOIN moves USING (step) JOIN delivered USING (snapshot_at)
"""

RETURNING_KEYS = f"""
SELECT s.sk, t.snapshot_at AS last_seen_at, s.snapshot_at AS returned_at,
       s.step - t.step - 1 AS missed, NOT {ANY_ATTRIBUTE_CHANGED} AS unchanged
FROM {SNAPSHOT_ROWS} s ASOF JOIN {SNAPSHOT_ROWS} t ON s.sk = t.sk AND s.step > t.step
WHERE missed > 0
"""

RENAME_CANDIDATES = f"""
WITH leavers AS (
    SELECT *, {_EMAIL_KEY} AS email_key FROM person_dim t ANTI JOIN person_source s ON {NAME_JOIN_CONDITION}
    WHERE status <> 'D' QUALIFY count(*) OVER (PARTITION BY email_key) = 1
),
joiners AS (
    SELECT *, {_EMAIL_KEY} AS email_key FROM person_source s ANTI JOIN person_dim t ON {NAME_JOIN_CONDITION}
    QUALIFY count(*) OVER (PARTITION BY email_key) = 1
)
SELECT email_key, t.sk AS tgt_sk, t.first_name AS old_first_name, t.last_name AS old_last_name,
       s.sk AS src_sk, s.first_name AS new_first_name, s.last_name AS new_last_name
FROM leavers t JOIN joiners s USING (email_key)
"""

DUPLICATE_PERSON_CLUSTERS = f"""
WITH RECURSIVE handles AS (
    SELECT sk, unnest([{_EMAIL_KEY},
                       nullif(upper({keep_chars_sql("first_name", "[:alpha:]")}), '') || ' '
                       || nullif(upper({keep_chars_sql("last_name", "[:alpha:]")}), '')]) AS handle
    FROM person_source
),
spokes AS (
    SELECT sk, min(sk) OVER (PARTITION BY handle) AS hub FROM handles WHERE handle IS NOT NULL
),
links AS (SELECT sk, hub AS other FROM spokes UNION SELECT hub, sk FROM spokes),
reached AS (
    SELECT sk, sk AS origin FROM person_source
    WHERE sk NOT IN (SELECT sk FROM spokes WHERE hub < sk)
    UNION
    SELECT other, origin FROM reached JOIN links USING (sk) WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_sk) AS cluster_size
FROM (SELECT sk, min(origin) AS cluster_sk FROM reached GROUP BY sk)
"""
