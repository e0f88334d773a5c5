import pytest
from pyspark.sql import functions as F

from tablesync.llm import queries
from tablesync.llm.quality import classify_quality, drop_low_quality, parse_site
from tests.llm.corpora import collect_by_doc_id, prose
from tests.support import to_multiset, create_df

DOC_SCHEMA = "doc_id long, text string, host string, path string"
LABEL_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed):
    return prose(seed).replace(" ", "### ")


def make_borderline_text(seed):
    return prose(seed).replace(" ", "# ", 42)


def classify_sites(spark, label_counts, probe_sites):
    """Classify a corpus built from per-site (good, bad) label counts.

    Each probe site adds one unlabeled borderline document. These come first in the result.
    """
    rows = [(make_borderline_text(0), host, path, None) for host, path in probe_sites]
    rows += [
        (make_borderline_text(n), None, None, label)
        for n in range(20)
        for label in (0, 1)
    ]
    for (host, path), (good_count, bad_count) in label_counts.items():
        rows += [(prose(n), host, path, 1) for n in range(good_count)]
        rows += [(make_low_quality_text(n), host, path, 0) for n in range(bad_count)]
    docs_df = create_df(
        spark, [(n, *row[:3]) for n, row in enumerate(rows)], DOC_SCHEMA
    )
    labels_df = create_df(
        spark, [(n, row[3]) for n, row in enumerate(rows)], LABEL_SCHEMA
    )
    scores = collect_by_doc_id(
        classify_quality(docs_df, labels_df, F.col("host"), F.col("path"))
    )
    return [scores[n] for n in range(len(rows))]


def test_predicts_held_out_labels(spark, corpus_dir):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    held_out_df = (
        queries.quality_classifier(spark, corpus_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    predictions = [(row.kept, row.quality == 1) for row in held_out_df.collect()]
    assert {actual for _, actual in predictions} == {True, False}
    assert sum(predicted == actual for predicted, actual in predictions) >= 0.98 * len(
        predictions
    )


def test_borderline_texts_follow_site_prior_weighted_by_label_count(spark, each_route):
    label_counts = {
        ("good", "a"): (60, 1),
        ("bad", "a"): (1, 60),
        ("sparse", "a"): (0, 1),
    }
    label_counts |= {("mixed", "docs"): (30, 0), ("mixed", "spam"): (0, 30)}
    rows = classify_sites(
        spark,
        label_counts,
        [*label_counts, ("good", "new"), ("unseen", "a"), (None, "a")],
    )
    good, bad, sparse, docs_path, spam_path, new_path, unseen, null_host = rows[:8]
    assert (good.kept, bad.kept, docs_path.kept, spam_path.kept) == (
        True,
        False,
        True,
        False,
    )
    assert (
        bad.host_prior < sparse.host_prior < unseen.host_prior == null_host.path_prior
    )
    assert (
        docs_path.host_prior == spam_path.host_prior
        and new_path.path_prior == new_path.host_prior
    )
    assert all(row.kept == (row.text_score > 0.5) for row in rows[48:])


def test_sites_within_sampling_noise_share_corpus_prior(spark):
    label_counts = {
        ("one", "a"): (21, 9),
        ("two", "a"): (19, 11),
        (None, None): (30, 0),
    }
    first, second = classify_sites(spark, label_counts, list(label_counts))[:2]
    assert first.path_prior == pytest.approx(second.path_prior, abs=1e-6)


def test_handles_missing_texts_and_labels(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, make_low_quality_text(1)),
        (None, prose(1)),
        (None, prose(1)),
        (4, prose(2)),
    ]
    docs_df = create_df(spark, [(*row, None, None) for row in rows], DOC_SCHEMA)

    def get_kept_ids(*labels):
        site_cols = F.col("host"), F.col("path")
        return to_multiset(
            drop_low_quality(
                docs_df, create_df(spark, labels, LABEL_SCHEMA), *site_cols
            ).select("doc_id")
        )

    assert (
        get_kept_ids()
        == get_kept_ids((4, 1))
        == to_multiset([(3,), (4,), (None,), (None,)])
    )
    assert get_kept_ids((3, 1), (3, 0), (4, 1), (4, None), (None, 0)) == to_multiset(
        [(4,), (None,), (None,)]
    )


def test_parses_site_from_url(spark):
    urls = [
        "https://WWW.Docs.example/en/a/b?x=1",
        "http://docs.example/page",
        "not a url",
        None,
    ]
    sites_df = create_df(spark, [(url,) for url in urls], "url string").select(
        *parse_site(F.col("url"))
    )
    assert to_multiset(sites_df) == to_multiset(
        [("docs.example", "en"), ("docs.example", ""), *[(None, None)] * 2]
    )
