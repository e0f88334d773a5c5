import duckdb
import pytest

from tablesync.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset

QUERY_SQL_PAIRS = [
    (queries.exact_dedup, queries_sql.EXACT_DEDUP),
    (queries.quality_rules, queries_sql.QUALITY_RULES),
]


@pytest.mark.parametrize(
    "query, statement",
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_duckdb_reference_sql(spark, corpus, tmp_path, query, statement):
    texts = [*EDGE_CASE_TEXTS, *(row.text for row in corpus.values())]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    expected = connection.sql(statement)
    result_df = query(spark, str(tmp_path))
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
