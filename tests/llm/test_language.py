from pyspark.sql import functions as F

from tablesync.llm import queries
from tablesync.llm.language import fit_dictionaries, identify_languages
from tests.llm.corpora import collect_by_doc_id, documents, prose
from tests.support import create_df, get_executed_plan

ALPHABETS = {"xa": "abcd", "xb": "wxyz"}


def generate_known_words(lang, num_texts):
    """Generate text in a synthetic language, using only words from its labelled training texts."""
    return " ".join(prose(n, 40, ALPHABETS[lang]) for n in range(num_texts))


def create_labelled_df(spark):
    rows = [
        (prose(n, 40, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(30)
    ]
    rows += [(None, "xa"), ("123", "digits"), (prose(0), None)]
    return create_df(spark, rows, "text string, lang string")


def test_identifies_language_of_held_out_documents(spark, corpus_dir, corpus):
    held_out = [
        row for row in queries.language_id(spark, corpus_dir).collect() if row.held_out
    ]
    accepted = [row for row in held_out if not row.rejected]
    assert (
        sum(row.lang_pred == corpus[row.doc_id].lang for row in held_out)
        > 0.97 * len(held_out)
        > 200
    )
    assert sum(
        row.lang_pred == corpus[row.doc_id].lang for row in accepted
    ) > 0.99 * len(accepted)
    assert len(accepted) > 0.95 * len(held_out)


def test_rejects_ambiguous_mixed_language_text(spark):
    xa_text = generate_known_words("xa", 10)
    xb_text = generate_known_words("xb", 10)
    docs = documents(
        spark, [xa_text.upper(), xb_text, f"{xa_text} {xb_text}", None, "", "12 + 3"]
    )
    predictions_df = identify_languages(
        docs, fit_dictionaries(create_labelled_df(spark))
    )
    assert get_executed_plan(predictions_df).count("ArrowEvalPython") == 1
    rows = collect_by_doc_id(predictions_df)
    assert [rows[n].language for n in range(3)] == ["xa", "xb", "und"]
    assert rows[2].best_language in ALPHABETS
    assert {tuple(rows[n])[2:] for n in (3, 4, 5)} == {("und", 0.0, 0.0, "und")}


def test_prediction_depends_on_text_volume_not_vocabulary_size(spark):
    text = f"{generate_known_words('xa', 10)} " * 500 + generate_known_words("xb", 30)
    dictionaries = fit_dictionaries(create_labelled_df(spark))
    assert (
        identify_languages(documents(spark, [text]), dictionaries).first().language
        == "xa"
    )


def test_long_text_is_not_truncated(spark):
    text = (
        f"{generate_known_words('xa', 10)} " * 500
        + f"{generate_known_words('xb', 30)} " * 500
    )
    dictionaries = fit_dictionaries(create_labelled_df(spark))
    assert (
        identify_languages(documents(spark, [text]), dictionaries).first().language
        == "xb"
    )


def test_dictionaries_are_bounded_and_independent_of_duplicates_and_partitioning(spark):
    labelled_df = create_labelled_df(spark)
    dictionaries = fit_dictionaries(labelled_df, passages=4, dictionary_bytes=500)
    assert set(dictionaries) == set(ALPHABETS)
    assert all(len(content) <= 500 for content in dictionaries.values())
    assert (
        fit_dictionaries(labelled_df.union(labelled_df).repartition(5), 4, 500)
        == dictionaries
    )


def test_single_dictionary_is_always_predicted_and_no_dictionary_is_undetermined(spark):
    docs = documents(spark, ["some words"])
    labelled_df = create_labelled_df(spark)
    single_dictionary = fit_dictionaries(labelled_df.where(F.col("lang") == "xa"))
    assert identify_languages(docs, single_dictionary).first().language == "xa"
    assert (
        identify_languages(docs, fit_dictionaries(labelled_df.limit(0)))
        .first()
        .best_language
        == "und"
    )
