"""DuckDB reference queries for the jobs in ``previews``."""

from tablesync.people.common_sql import (
    ANY_ATTRIBUTE_CHANGED,
    ATTRIBUTES,
    NAME_JOIN_CONDITION,
    keep_chars_sql,
    lower,
    row_crc32_sql,
)

_ACTION = "if(t.sk IS NULL, 'INSERT', if(s.sk IS NULL, 'DELETE', 'UPDATE'))"
_PROFILE_COLUMNS = (
    "birth_date credit_limit risk_score opted_in last_seen_at phones address".split()
)


def _differs_normalized_sql(name: str) -> str:
    new, old = (lower(f"rtrim({alias}.{name}, ' ')") for alias in "st")
    return f"{new} IS DISTINCT FROM {old}"


def _change_kinds_sql(name: str) -> str:
    new, old = f"s.{name}", f"t.{name}"
    new_trimmed, old_trimmed = (f"trim({expr}, ' ')" for expr in (new, old))
    new_normalized, old_normalized = (
        f"lower(trim({keep_chars_sql(expr, '[:print:]')}, ' '))" for expr in (new, old)
    )
    return f"""
    SELECT '{name}' AS column_name,
           CASE WHEN {old} IS NULL THEN 'from_null'
                WHEN {new} IS NULL THEN 'to_null'
                WHEN {new_trimmed} = {old_trimmed} THEN 'padding'
                WHEN {lower(new_trimmed)} = {lower(old_trimmed)} THEN 'letter_case'
                WHEN {new_normalized} = {old_normalized} THEN 'unprintable'
                ELSE 'content' END AS change_kind,
           count(*) AS row_count
    FROM person_source s JOIN person_mirror t USING (sk)
    WHERE {new} IS DISTINCT FROM {old}
    GROUP BY change_kind
    """


CLASSIFY_ACTIONS = f"""
SELECT sk, {_ACTION} AS action, {ANY_ATTRIBUTE_CHANGED}::INTEGER AS changed
FROM person_source s FULL JOIN person_mirror t USING (sk)
"""

ROUTE_BY_ACTION = f"""
SELECT sk, {_ACTION} AS action,
       {", ".join(f"t.{name} AS old_{name}" for name in ATTRIBUTES)},
       {", ".join(f"s.{name} AS new_{name}" for name in ATTRIBUTES)}
FROM person_source s FULL JOIN person_mirror t USING (sk)
WHERE s.sk IS NULL OR t.sk IS NULL OR {ANY_ATTRIBUTE_CHANGED}
"""

DETECTOR_COMPARISON = f"""
SELECT * FROM (
    SELECT sk, {ANY_ATTRIBUTE_CHANGED} AS by_null_safe,
           ({" OR ".join(f"s.{name} <> t.{name}" for name in ATTRIBUTES)}) IS TRUE AS by_not_equal,
           concat(s.first_name, s.last_name, s.email_address)
               <> concat(t.first_name, t.last_name, t.email_address) AS by_concat,
           {" OR ".join(map(_differs_normalized_sql, ATTRIBUTES))} AS by_collation,
           (stored_checksum <> {row_crc32_sql("s")}) IS TRUE AS by_stored_checksum
    FROM person_source s JOIN person_mirror t USING (sk)
) WHERE by_null_safe OR by_not_equal OR by_concat OR by_collation OR by_stored_checksum
"""

COLUMN_CHANGE_PROFILE = "UNION ALL".join(map(_change_kinds_sql, ATTRIBUTES))

TYPED_CHANGE_SET = f"""
SELECT sk, action, if(action = 'UPDATE', differing, NULL) AS changed_columns
FROM (
    SELECT sk, {_ACTION} AS action, concat_ws(',',
        {", ".join(f"if(s.{c} IS DISTINCT FROM t.{c}, '{c}', NULL)" for c in _PROFILE_COLUMNS)}
    ) AS differing
    FROM profile_source s FULL JOIN profile_mirror t USING (sk)
) WHERE action <> 'UPDATE' OR differing <> ''
"""

SOURCE_ONLY_ROWS = (
    f"SELECT * FROM person_source s ANTI JOIN person_dim t ON {NAME_JOIN_CONDITION}"
)

TARGET_ONLY_ROWS = (
    f"SELECT * FROM person_dim t ANTI JOIN person_source s ON {NAME_JOIN_CONDITION}"
)
