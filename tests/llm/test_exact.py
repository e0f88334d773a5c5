import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm.documents import document_key, select_documents_by_key
from tablesync.llm.exact import Directory, drop_exact_duplicates, find_exact_duplicates
from tablesync.llm.expressions import lower_ascii
from tablesync.llm.simhash import drop_near_duplicates
from tablesync.sources.workspace import staged
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, folded, prose, create_docs_df
from tests.support import to_multiset, get_executed_plan


def test_directory_doubling_splits_only_overflowing_buckets():
    bucket_sizes = np.array([1, 1, 1, 1, 1, 1, 6, 7])
    assert Directory.grown_for(bucket_sizes, 100) == Directory(1, (0, 1))
    assert Directory.grown_for(bucket_sizes, 13) == Directory(2, (0, 0, 1, 2))
    assert Directory.grown_for(bucket_sizes, 5) == Directory(
        3, (0, 0, 0, 0, 1, 1, 2, 3)
    )


def test_lower_ascii_changes_only_ascii_letters(spark):
    texts = [f"A{chr(code)}" for code in range(0x1F000) if not 0xD800 <= code < 0xE000]
    rows = documents(spark, texts).select("text", lower_ascii(F.col("text"))).collect()
    assert [text for text, result in rows if result != folded(text)] == []


@pytest.mark.parametrize(
    "options", [{}, {"bucket_bytes": 3000}, {"hash_bits": 5, "bucket_bytes": 9000}]
)
def test_duplicate_groups_are_exact_despite_bucket_splits_skew_and_hash_collisions(
    spark, options
):
    texts = [
        *EDGE_CASE_TEXTS,
        "École",
        "école",
        "ÉCOLE",
        *[prose(n % 40, 20) for n in range(90)],
    ]
    texts += ["A third of the rows"] * 60
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[folded(text)].append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    docs = documents(spark, texts)
    assert to_multiset(
        find_exact_duplicates(docs, **options).drop("doc_key")
    ) == to_multiset(expected)
    expected_deduplicated = [(ids[-1], texts[ids[-1]]) for ids in groups.values()]
    assert to_multiset(drop_exact_duplicates(docs, **options)) == to_multiset(
        expected_deduplicated
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, "tie"), (4, "TIE"), (5, long_text + "x"), (6, long_text + "y")]
    deduplicated_df = drop_exact_duplicates(create_docs_df(spark, rows))
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(1,), (None,), (3,), (4,), (5,), (6,)]
    )


def test_select_by_key_shuffles_documents_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(spark, ["a", "b"])
    selected_df = select_documents_by_key(docs, staged(docs.select(document_key())))
    assert get_executed_plan(selected_df).count("Exchange hashpartitioning") == 2


def test_exact_deduplication_uses_one_shuffle_and_no_join(spark):
    plan = get_executed_plan(
        drop_exact_duplicates(staged(documents(spark, ["a", "A", "b"])))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_is_independent_of_row_order(spark, drop):
    rows = [(1, "same", source, {"seen": 1}) for source in ("b", "c", "a")]
    schema = "doc_id long, text string, source string, tags map<string, int>"
    for ordered_rows in (rows, rows[::-1]):
        deduplicated_df = drop(spark.createDataFrame(ordered_rows, schema).coalesce(1))
        assert [row.source for row in deduplicated_df.collect()] == ["c"]


def test_supports_case_sensitive_deduplication(spark):
    assert (
        drop_exact_duplicates(
            documents(spark, ["a", "A", "a"]), ignore_case=False
        ).count()
        == 2
    )
