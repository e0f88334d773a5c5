"""DuckDB reference queries for the expected results of ``corrections``."""

from tablesync.people.common_sql import (
    LATEST_EDITS,
    OPEN_END,
    NAME_JOIN_CONDITION,
    SOURCE_SNAPSHOT_AT,
    with_string_timestamps,
)
from tablesync.people.merges_sql import MERGE_NULL_SAFE_HARD

APPLY_CHANGES_HARD = f"""
SELECT sk, first_name, last_name, email_address, status
FROM person_mirror ANTI JOIN person_edits USING (sk)
UNION ALL
SELECT sk, first_name, last_name, email_address, if(sk IN (SELECT sk FROM person_mirror), 'U', 'I')
FROM {LATEST_EDITS} WHERE edit_action <> 'DELETE'
"""

APPLY_CHANGES_SOFT = f"""
WITH written AS (
    SELECT sk, first_name, last_name, email_address,
           if(count(*) OVER (PARTITION BY sk) > 1 OR sk IN (SELECT sk FROM person_mirror), 'U', 'I')
    FROM (SELECT DISTINCT * FROM person_edits WHERE edit_action <> 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY sk ORDER BY edited_at DESC, edit_id DESC) = 1
),
after_writes AS (
    SELECT sk, first_name, last_name, email_address, status
    FROM person_mirror ANTI JOIN written USING (sk)
    UNION ALL
    SELECT * FROM written
),
deleted AS (SELECT sk FROM {LATEST_EDITS} WHERE edit_action = 'DELETE')
SELECT * REPLACE (if(sk IN (FROM deleted), 'D', status) AS status) FROM after_writes
"""

# Applying the change feeds is equivalent to running the merge.
APPLY_CHANGE_FEEDS = MERGE_NULL_SAFE_HARD

UNDO_CHANGE_FEEDS = "SELECT sk, first_name, last_name, email_address FROM person_mirror"

SCD2_FROM_EDITS = with_string_timestamps(f"""
    WITH counted AS (
        SELECT *, if(edit_action = 'DELETE', NULL, [first_name, last_name, email_address]) AS state
        FROM person_edits
        QUALIFY row_number() OVER (PARTITION BY sk, edited_at ORDER BY edit_id DESC) = 1
    ),
    effective AS (
        SELECT * FROM counted
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sk ORDER BY edited_at)
    ),
    ended AS (
        SELECT *, lead(edited_at) OVER in_order AS next_at,
               lead(edit_action) OVER in_order AS next_action
        FROM effective WINDOW in_order AS (PARTITION BY sk ORDER BY edited_at)
    )
    SELECT sk, first_name, last_name, email_address,
           if(next_at IS NULL, 'I', if(next_action = 'DELETE', 'D', 'U')) AS status,
           edited_at AS valid_from, coalesce(next_at, {OPEN_END}) AS valid_to,
           if(next_at IS NULL, 'Y', 'N') AS is_current
    FROM ended WHERE edit_action <> 'DELETE'
    """)

UPDATE_WHERE = """
SELECT sk, first_name, last_name,
       if(moves, left(email_address, -length('.test')) || '.example', email_address) email_address,
       if(moves, 'U', status) AS status
FROM (SELECT *, status <> 'D' AND suffix(email_address, '.test') AS moves FROM person_mirror)
"""

DELETE_WHERE = """
SELECT sk, first_name, last_name, email_address, status
FROM person_mirror
WHERE (status = 'D' OR NOT contains(email_address, '@')) IS NOT TRUE
"""

APPEND_WITH_DEFAULTS = with_string_timestamps(f"""
    WITH appended AS (
        SELECT 1 AS batch, first_name, last_name, email_address, 'I' AS status,
               {SOURCE_SNAPSHOT_AT} AS valid_from
        FROM person_source s ANTI JOIN person_history t ON {NAME_JOIN_CONDITION}
        UNION ALL
        SELECT 2, 'Unknown', 'Person', NULL, NULL, NULL
    )
    SELECT (SELECT coalesce(max(sk), 0) FROM person_history)
               + row_number() OVER (ORDER BY batch, first_name NULLS FIRST, last_name NULLS FIRST,
                                             email_address NULLS FIRST) AS sk,
           * EXCLUDE (batch), {OPEN_END} AS valid_to, 'Y' AS is_current
    FROM appended
    """)

DECLARED_WIDTH_LOAD = f"""
WITH counted AS (
    FROM person_corrections
    WHERE length(first_name) <= 20 AND length(last_name) <= 30
      AND coalesce(length(email_address), 0) <= 50
    QUALIFY 1 = row_number() OVER (
        PARTITION BY first_name, last_name ORDER BY edited_at DESC, edit_id DESC
    )
)
SELECT t.sk, t.first_name, t.last_name,
       if(s.edit_id IS NULL, t.email_address, s.email_address) AS email_address,
       if(s.edit_id IS NULL OR s.email_address IS NOT DISTINCT FROM t.email_address, t.status, 'U')
           AS status
FROM person_dim t LEFT JOIN counted s ON {NAME_JOIN_CONDITION}
WHERE s.edit_action IS DISTINCT FROM 'DELETE'
UNION ALL
SELECT (SELECT coalesce(max(sk), 0) FROM person_dim)
           + row_number() OVER (ORDER BY first_name, last_name),
       first_name, last_name, email_address, 'I'
FROM counted s
WHERE edit_action <> 'DELETE' AND NOT EXISTS (FROM person_dim t WHERE {NAME_JOIN_CONDITION})
"""
