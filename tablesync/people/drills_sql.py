"""DuckDB reference queries for the expected results of ``drills``."""

from tablesync.people.common_sql import ANY_ATTRIBUTE_CHANGED, NAME_JOIN_CONDITION
from tablesync.people.dimensions_sql import XREF_NULL_SAFE_HARD, deduplicated_source_sql
from tablesync.people.histories_sql import SCD2_NULL_SAFE
from tablesync.people.merges_sql import MERGE_NULL_SAFE_HARD, MERGE_NULL_SAFE_SOFT

LOAD_RESTART = f"""
SELECT unnest(['before', 'stopped']) AS stage, status, count(*) AS row_count
FROM person_mirror GROUP BY status
UNION ALL
SELECT unnest(['resumed', 'repeated']), status, count(*)
FROM ({MERGE_NULL_SAFE_SOFT}) GROUP BY status
"""


def _run_counts_sql(target_name: str, run_no: int, target_relation: str) -> str:
    join_on_sk = target_name == "person_mirror"
    current_filter = "is_current = 'Y'" if target_name == "person_history" else "true"
    return f"""
    SELECT '{target_name}' AS target_name, {run_no} AS run_no,
           count(*) FILTER (t.sk IS NULL) AS inserts,
           count(*) FILTER (s.sk IS NOT NULL AND t.sk IS NOT NULL AND {ANY_ATTRIBUTE_CHANGED}) AS updates,
           count(*) FILTER (s.sk IS NULL) AS deletes
    FROM {"person_source" if join_on_sk else deduplicated_source_sql()} s
    FULL JOIN (SELECT * FROM {target_relation} WHERE {current_filter}) t ON {"s.sk = t.sk" if join_on_sk else NAME_JOIN_CONDITION}
    """


_AFTER_FIRST_RUN = {
    "person_mirror": MERGE_NULL_SAFE_HARD,
    "person_dim": XREF_NULL_SAFE_HARD,
    "person_history": SCD2_NULL_SAFE,
}

RERUN_ALL_TARGETS = "UNION ALL".join(
    _run_counts_sql(target_name, run_no, target_relation)
    for target_name, first_run_sql in _AFTER_FIRST_RUN.items()
    for run_no, target_relation in ((1, target_name), (2, f"({first_run_sql})"))
)
