"""DuckDB reference queries for the jobs in ``streams``, after all input has been processed."""

from tablesync.people.backfills_sql import history_by_name_sql
from tablesync.people.common_sql import (
    SNAPSHOT_CALENDAR,
    INCOMPLETE_NAME,
    LATEST_EDITS,
    SNAPSHOT_ROWS,
    keep_chars_sql,
)

STREAM_SNAPSHOT_MERGE = f"""
WITH RECURSIVE seen AS (
    SELECT sk, step, [first_name, last_name, email_address] AS person FROM {SNAPSHOT_ROWS}
),
target AS (
    SELECT sk, 0::BIGINT AS step, [first_name, last_name, email_address] AS person, status
    FROM person_mirror FULL JOIN (SELECT DISTINCT sk FROM seen) USING (sk)
    UNION ALL
    SELECT t.sk, t.step + 1, coalesce(s.person, t.person),
           CASE WHEN t.status IS NULL THEN if(s.sk IS NULL, NULL, 'I')
                WHEN s.sk IS NULL THEN 'D'
                WHEN s.person IS DISTINCT FROM t.person THEN 'U'
                ELSE t.status END
    FROM target t LEFT JOIN seen s ON s.sk = t.sk AND s.step = t.step + 1
    WHERE t.step < (SELECT count(*) FROM {SNAPSHOT_CALENDAR})
)
SELECT sk, person[1] AS first_name, person[2] AS last_name, person[3] AS email_address, status
FROM target WHERE step = (SELECT count(*) FROM {SNAPSHOT_CALENDAR})
"""

STREAM_SNAPSHOT_SCD2 = history_by_name_sql(
    f"(SELECT * FROM {SNAPSHOT_ROWS} WHERE NOT {INCOMPLETE_NAME})"
)

STREAM_APPLY_EDITS = f"""
SELECT *, NULL::BIGINT AS last_edit_id FROM person_source ANTI JOIN person_edits USING (sk)
UNION ALL
SELECT sk, first_name, last_name, email_address, edit_id
FROM {LATEST_EDITS} WHERE edit_action <> 'DELETE'
"""

STREAM_EDIT_COUNTS = """
SELECT date_trunc('hour', edited_at) AS hour_start, edit_action, count(*) AS edit_count,
       count(*) FILTER (arrived_at > edited_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM person_edits)
GROUP BY hour_start, edit_action
"""

STREAM_CLEAN_NOTES = f"""
SELECT note_id, {keep_chars_sql("phone", "0-9")} AS phone, cleaned AS note_text,
       cleaned IS DISTINCT FROM notes.note_text AS was_dirty
FROM (SELECT *, trim({keep_chars_sql("note_text", "[:print:]")}, ' ') AS cleaned FROM person_notes) notes
"""
