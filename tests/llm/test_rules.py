from collections import Counter

from pyspark.sql import functions as F

from tablesync.llm.measures import TEXT_METRICS
from tablesync.llm.rules import (
    REPETITIVE,
    RULES,
    TOO_SHORT,
    RuleCascade,
    Rule,
    Step,
    plan_cascade,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
)
from tests.support import get_executed_plan


def compute_expected_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(character in "0123456789" for character in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_text_metrics_match_reference_counts(spark):
    # The last text is long enough for distinct trigrams to collide on the 33 sorted hash bits.
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c a b c d",
        "a bc d x ab c d",
        prose(1, 300_000, "ab#"),
    ]
    texts += [prose(2, 300_000)]
    rows = collect_by_doc_id(
        RuleCascade((), tuple(TEXT_METRICS)).apply(documents(spark, texts)).drop("text")
    )
    for doc_id, text in enumerate(texts):
        assert {
            name: rows[doc_id][name] for name in TEXT_METRICS
        } == compute_expected_counts(text)


def test_each_rule_rejects_matching_low_quality_text(spark):
    texts_by_rule = {
        None: prose(1),
        "too_short": prose(1, 49),
        "repetitive": " ".join([prose(1, 30)] * 2),
        "symbols": prose(1).replace(" ", " | "),
        "shouting": prose(1).upper(),
        "numbers": prose(1, letters="0123456789ab"),
        "short_words": " ".join(prose(1).replace(" ", "")),
        "long_words": " ".join(prose(n, 8).replace(" ", "") for n in range(60)),
        "repeated_lines": prose(1) + "\nhome" * 9,
    }
    docs_df = documents(spark, texts_by_rule.values())
    result_df = plan_cascade(docs_df).apply(docs_df)
    rows = collect_by_doc_id(result_df)
    assert [rows[n].rejected_by for n in range(len(texts_by_rule))] == list(
        texts_by_rule
    )
    assert [row.doc_id for row in rows.values() if row.kept] == [0]
    assert "Python" not in get_executed_plan(result_df)


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda metric: F.when(
            metric("n_words") < 50, F.raise_error("seen")
        ).isNotNull(),
    )
    cascade = RuleCascade((Step(TOO_SHORT, 1, 1), Step(raising_rule, 1, 0)))
    rows = collect_by_doc_id(cascade.apply(documents(spark, ["short", prose(1)])))
    assert (rows[0].kept, rows[1].kept) == (False, True)


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    docs_df = documents(
        spark, [f"{n} " * 3000 for n in range(100)] + ["short", prose(1)]
    )
    cheap_rule = Rule("cheap", lambda _: F.octet_length("text") > 5000)
    steps = plan_cascade(docs_df, [REPETITIVE, TOO_SHORT, cheap_rule]).steps
    assert [step.rule.name for step in steps] == ["cheap", "too_short", "repetitive"]
    assert [step.selectivity for step in steps] == [100 / 102, 1 / 2, 0]


def test_empty_input_preserves_rule_order(spark):
    assert (
        tuple(step.rule for step in plan_cascade(documents(spark, [])).steps) == RULES
    )
