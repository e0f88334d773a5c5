"""DuckDB reference queries for the jobs in ``merges``."""

from tablesync.people.common_sql import (
    ANY_ATTRIBUTE_CHANGED,
    ATTRIBUTES,
    remove_chars_sql,
    lower,
    row_crc32_sql,
)


def merge_result_sql(
    change_condition: str = ANY_ATTRIBUTE_CHANGED,
    source: str = "person_source",
    target: str = "person_mirror",
) -> str:
    """Build a query for the post-merge target rows whose keys exist in the source."""
    return f"""
    SELECT s.sk, s.first_name, s.last_name, s.email_address, 'I' AS status
    FROM {source} s ANTI JOIN {target} t USING (sk)
    UNION ALL
    SELECT s.sk, s.first_name, s.last_name, s.email_address, 'U'
    FROM {source} s JOIN {target} t USING (sk) WHERE {change_condition}
    UNION ALL
    SELECT t.sk, t.first_name, t.last_name, t.email_address, t.status
    FROM {source} s JOIN {target} t USING (sk) WHERE ({change_condition}) IS NOT TRUE
    """


def _missing_rows_sql(status_expr: str) -> str:
    return f"""
    SELECT sk, first_name, last_name, email_address, {status_expr}
    FROM person_mirror ANTI JOIN person_source USING (sk)
    """


def _change_log_sql(missing_row_action: str, logged: str) -> str:
    return f"""
    SELECT 'INSERT' AS action, s.* FROM person_source s ANTI JOIN person_mirror USING (sk)
    UNION ALL
    SELECT 'UPDATE', s.* FROM person_source s JOIN person_mirror t USING (sk) WHERE {ANY_ATTRIBUTE_CHANGED}
    UNION ALL
    SELECT '{missing_row_action}', NULL, NULL, NULL, NULL
    FROM person_mirror ANTI JOIN person_source USING (sk) WHERE {logged}
    """


def _clean_table_sql(table: str) -> str:
    first_name, last_name, email = (
        f"trim({remove_chars_sql(name, '[:cntrl:]')}, ' ')" for name in ATTRIBUTES
    )
    return f"""(
        SELECT * REPLACE ({first_name} AS first_name, {last_name} AS last_name,
                          {lower(email)} AS email_address)
        FROM {table}
    )"""


MERGE_NULL_SAFE_HARD = merge_result_sql()

MERGE_NOT_EQUAL_HARD = merge_result_sql(
    " OR ".join(f"s.{name} <> t.{name}" for name in ATTRIBUTES)
)

MERGE_CONCAT_HARD = merge_result_sql(
    "concat(s.first_name, s.last_name, s.email_address)"
    " <> concat(t.first_name, t.last_name, t.email_address)"
)

MERGE_CHECKSUM_HARD = f"""
WITH s AS (SELECT *, {row_crc32_sql("person_source")} AS checksum FROM person_source)
SELECT s.* EXCLUDE (checksum), if(t.sk IS NULL, 'I', 'U') AS status, checksum AS stored_checksum
FROM s LEFT JOIN person_mirror t ON s.sk = t.sk
WHERE t.sk IS NULL OR t.stored_checksum <> checksum
UNION ALL
SELECT t.* FROM s JOIN person_mirror t ON s.sk = t.sk
WHERE t.stored_checksum IS NULL OR t.stored_checksum = checksum
"""

MERGE_NULL_SAFE_SOFT = merge_result_sql() + "UNION ALL" + _missing_rows_sql("'D'")

MERGE_SOFT_REVIVE = (
    merge_result_sql(f"{ANY_ATTRIBUTE_CHANGED} OR t.status = 'D'")
    + "UNION ALL"
    + _missing_rows_sql("'D'")
)

UPSERT_WITHOUT_DELETES = merge_result_sql() + "UNION ALL" + _missing_rows_sql("status")

MERGE_CHANGE_LOG = _change_log_sql("DELETE", logged="true")

MERGE_CHANGE_LOG_SOFT = _change_log_sql("UPDATE", logged="status <> 'D'")

CLEAN_THEN_MERGE = merge_result_sql(
    source=_clean_table_sql("person_source"), target=_clean_table_sql("person_mirror")
)

SCHEMA_DRIFT_MERGE = """
SELECT s.sk, s.birth_date, s.credit_limit, s.last_seen_at, s.locale_code, t.fax,
       CASE WHEN t.sk IS NULL THEN 'I'
            WHEN s.birth_date IS DISTINCT FROM t.birth_date
              OR s.credit_limit IS DISTINCT FROM t.credit_limit
              OR s.risk_score IS DISTINCT FROM t.risk_score
              OR s.opted_in IS DISTINCT FROM t.opted_in
              OR s.last_seen_at IS DISTINCT FROM t.last_seen_at
              OR s.phones IS DISTINCT FROM t.phones
              OR s.address IS DISTINCT FROM t.address
              OR s.locale_code IS NOT NULL THEN 'U'
            ELSE t.status END AS status
FROM profile_source s LEFT JOIN profile_mirror t ON s.sk = t.sk
"""

_VALIDATED_LINES_CTES = """
split AS (SELECT *, string_split(line_text, chr(9)) AS field FROM extract_lines),
keyed AS (
    SELECT *, if(regexp_full_match(field[1], '[0-9]{1,18}'), try_cast(field[1] AS BIGINT), NULL) sk
    FROM split
),
judged AS (
    SELECT *, CASE WHEN len(field) <> 4 THEN 'field_count'
                   WHEN sk IS NULL THEN 'bad_key'
                   WHEN length(field[2]) > 20 OR length(field[3]) > 30 OR length(field[4]) > 50
                   THEN 'too_long' END AS fault
    FROM keyed
),
accepted AS (
    SELECT line_id, sk, nullif(field[2], '') AS first_name, nullif(field[3], '') AS last_name,
           nullif(field[4], '') AS email_address
    FROM judged WHERE fault IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY sk)
)
"""

EXTRACT_FILE_LOAD = f"""
WITH {_VALIDATED_LINES_CTES}
{merge_result_sql(source="accepted")}
UNION ALL
SELECT sk, first_name, last_name, email_address, status
FROM person_mirror SEMI JOIN judged USING (sk) ANTI JOIN accepted USING (sk)
"""

EXTRACT_REJECTS = f"""
WITH {_VALIDATED_LINES_CTES}
SELECT line_id, file_name, line_text, coalesce(fault, 'superseded') AS reason
FROM judged ANTI JOIN accepted USING (line_id)
"""
