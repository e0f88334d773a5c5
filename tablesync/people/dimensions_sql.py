"""DuckDB reference queries for the expected results of ``dimensions``."""

from tablesync.people.common_sql import (
    ANY_ATTRIBUTE_CHANGED,
    ATTRIBUTES,
    NAME_PARTITION_KEY,
    INCOMPLETE_NAME,
    NAME_JOIN_CONDITION,
    lower,
)

_MAX_SURROGATE_KEY = "(SELECT coalesce(max(sk), 0) FROM person_dim)"
_ADDRESS_CHANGED = "s.email_address IS DISTINCT FROM t.email_address"


def deduplicated_source_sql(namesakes: str = NAME_PARTITION_KEY) -> str:
    """Return a subquery keeping the source row with the highest ``sk`` per ``namesakes`` key."""
    return f"(SELECT * FROM person_source QUALIFY sk = max(sk) OVER (PARTITION BY {namesakes}))"


def _dimension_load_sql(
    changed: str = _ADDRESS_CHANGED,
    matches: str = NAME_JOIN_CONDITION,
    namesakes: str = NAME_PARTITION_KEY,
) -> str:
    return f"""
    WITH s AS {deduplicated_source_sql(namesakes)}
    SELECT {_MAX_SURROGATE_KEY} + row_number() OVER (ORDER BY s.sk) AS sk,
           s.first_name, s.last_name, s.email_address, 'I' AS status
    FROM s ANTI JOIN person_dim t ON {matches}
    UNION ALL
    SELECT t.sk, s.first_name, s.last_name, s.email_address, 'U'
    FROM s JOIN person_dim t ON {matches} WHERE {changed}
    UNION ALL
    SELECT t.* FROM s JOIN person_dim t ON {matches} WHERE ({changed}) IS NOT TRUE
    """


def _assign_new_keys_sql(table: str) -> str:
    return f"""
    SELECT first_name, last_name,
           {_MAX_SURROGATE_KEY} + row_number() OVER (ORDER BY first_name, last_name) AS sk
    FROM (SELECT first_name, last_name FROM {table} WHERE NOT {INCOMPLETE_NAME}
          EXCEPT
          SELECT first_name, last_name FROM person_dim)
    """


def _collation_key_sql(expr: str) -> str:
    return lower(f"rtrim({expr}, ' ')")


XREF_NULL_SAFE_HARD = _dimension_load_sql()

XREF_NOT_EQUAL_HARD = _dimension_load_sql("s.email_address <> t.email_address")

XREF_CONCAT_HARD = _dimension_load_sql(
    "coalesce(s.email_address, '') <> coalesce(t.email_address, '')"
)

# Barring collisions, checksums detect the same changes as a null-safe comparison.
XREF_CHECKSUM_HARD = XREF_NULL_SAFE_HARD

XREF_NULL_SAFE_SOFT = f"""
{_dimension_load_sql()}
UNION ALL
SELECT t.* REPLACE ('D' AS status) FROM person_dim t ANTI JOIN s ON {NAME_JOIN_CONDITION}
"""

XREF_COLLATED = _dimension_load_sql(
    changed=f"{_collation_key_sql('s.email_address')} IS DISTINCT FROM {_collation_key_sql('t.email_address')}",
    matches=(
        f"{_collation_key_sql('s.first_name')} = {_collation_key_sql('t.first_name')}"
        f" AND {_collation_key_sql('s.last_name')} = {_collation_key_sql('t.last_name')}"
    ),
    namesakes=f"{_collation_key_sql('first_name')}, {_collation_key_sql('last_name')}, if({INCOMPLETE_NAME}, sk, NULL)",
)

XREF_NULL_SAFE_KEYS = _dimension_load_sql(
    matches=NAME_JOIN_CONDITION.replace("=", "IS NOT DISTINCT FROM"),
    namesakes="first_name, last_name",
)

FULL_RELOAD = f"""
SELECT * REPLACE (row_number() OVER (ORDER BY sk) AS sk), 'I' AS status FROM {deduplicated_source_sql()}
"""

XREF_CHANGE_SET = f"""
SELECT if(t.sk IS NULL, 'INSERT', if(s.sk IS NULL, 'DELETE', 'UPDATE')) AS action,
       s.sk AS src_sk, t.sk AS tgt_sk, {ANY_ATTRIBUTE_CHANGED}::INTEGER AS changed
FROM {deduplicated_source_sql()} s FULL JOIN person_dim t ON {NAME_JOIN_CONDITION}
WHERE s.sk IS NULL OR t.sk IS NULL OR {ANY_ATTRIBUTE_CHANGED}
"""

XREF_SOURCE_LOOKUP = f"""
SELECT x.*, {", ".join(f"t.{name} AS old_{name}" for name in ATTRIBUTES)},
       {", ".join(f"s.{name} AS new_{name}" for name in ATTRIBUTES)}
FROM ({XREF_CHANGE_SET}) x
LEFT JOIN person_source s ON s.sk = x.src_sk
LEFT JOIN person_dim t ON t.sk = x.tgt_sk
"""

INFERRED_MEMBERS = f"""
WITH members AS (FROM person_dim UNION ALL BY NAME ({_assign_new_keys_sql("person_notes")}))
SELECT note_id, first_name, last_name, (SELECT max(sk) FROM members t WHERE {NAME_JOIN_CONDITION}) person_sk
FROM person_notes s
"""

SURROGATE_KEYS = _assign_new_keys_sql("person_snapshots")
