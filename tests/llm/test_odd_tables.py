"""Test all operators and stages on empty input and on mixed nulls, duplicates and name conflicts."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesync.llm import bpe
from tablesync.llm.exact import find_exact_duplicates
from tablesync.llm.language import fit_dictionaries, identify_languages
from tablesync.llm.lines import dedup_lines
from tablesync.llm.packing import pack_documents
from tablesync.llm.pii import redact_pii
from tablesync.llm.quality import classify_quality
from tablesync.llm.rules import plan_cascade
from tablesync.llm.sharding import assign_shards
from tablesync.llm.simhash import find_near_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from tests.support import to_multiset, create_df

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "doc doc_key key Kept score size shard slot range rank row spans redacted ids decoded language "
    "margin n_words n_lines lines place exact removed fingerprint group site host features good "
    "label quality start length offset bucket col"
).split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (n, text, "en", "one", 0)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)])
    ]
    # The email address is synthetic test data.
    rows += [(20, prose(2) + " ann@post.example", None, None, None)] * 2
    rows += [
        (20, prose(3), "de", "two", 5),
        (None, prose(4), "de", None, 1),
        (None,) * 5,
    ]
    return create_df(spark, rows, DOC_SCHEMA)


@pytest.fixture(scope="module")
def operators(spark, byte_vocabulary, span_model):
    labels_df = create_df(
        spark, [(10, 0), (20, 1), (None, 1), (3, None)], "doc_id long, quality int"
    )
    return {
        "language": lambda df: identify_languages(df, fit_dictionaries(df)),
        "rules": lambda df: (
            plan_cascade(df, reported=["n_words"]).apply(df).drop("rejected_by")
        ),
        "simhash": find_near_duplicates,
        "bpe": lambda df: bpe.decode(bpe.encode(df, byte_vocabulary), byte_vocabulary),
        "round_trip": lambda df: bpe.encode_and_decode(df, byte_vocabulary),
        "lines": dedup_lines,
        "packing": lambda df: pack_documents(df, byte_vocabulary, 1).where("start = 0"),
        "sharding": lambda df: assign_shards(df, 3),
        "quality": lambda df: classify_quality(
            df, labels_df, F.col("source"), F.col("lang")
        ),
        "exact": find_exact_duplicates,
        "pii": lambda df: redact_pii(df, span_model),
    }


def add_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def collect_json_rows(df, columns):
    return to_multiset(
        df.select(F.to_json(F.struct(*[F.col(name).alias(name) for name in columns])))
    )


@pytest.mark.parametrize(
    "name",
    "language rules simhash bpe round_trip lines packing sharding quality exact pii".split(),
)
def test_operator_returns_one_row_per_input_row(odd_docs, operators, name):
    baseline_df = operators[name](odd_docs)
    empty_df = operators[name](odd_docs.where("doc_id < 0"))
    expected = collect_json_rows(baseline_df, baseline_df.columns)
    assert expected.total() == odd_docs.count()
    assert (
        collect_json_rows(
            operators[name](add_conflicting_columns(odd_docs)), baseline_df.columns
        )
        == expected
    )
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, corpus_dir, odd_docs, name, stage):
    docs_df = add_conflicting_columns(odd_docs)
    result_df = stage(spark, docs_df, corpus_dir)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert {value for row in rows for value in row[5:]} == {"extra"}
    assert {prose(3), prose(4)} <= {row.text for row in rows}
    assert stage(spark, docs_df.where("doc_id < 0"), corpus_dir).collect() == []
