"""Heuristic quality rules, run as a cascade that short-circuits on the first rejection.

Rule order affects only the evaluation cost, not which documents are kept. Each rule's runtime and
results are profiled on a sample, and rules with the most rejections per unit cost run first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import bounded_sample, text_or_empty, with_struct_fields
from tablesync.llm.expressions import let
from tablesync.llm.measures import compute_metric

MetricLookup = Callable[[str], Column]


class Rule(NamedTuple):
    """A named rejection predicate. ``rejects`` looks up ``measures.TEXT_METRICS`` by name."""

    name: str
    rejects: Callable[[MetricLookup], Column]


TOO_SHORT = Rule("too_short", lambda metric: metric("n_words") < 50)
REPETITIVE = Rule(
    "repetitive", lambda metric: 2 * metric("n_repeat_words") > metric("n_words")
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda metric: 4 * metric("n_symbols") > metric("n_words")),
    Rule("shouting", lambda metric: 3 * metric("n_capitals") > metric("word_chars")),
    Rule("numbers", lambda metric: 3 * metric("n_digits") > metric("word_chars")),
    Rule("short_words", lambda metric: metric("word_chars") < 2 * metric("n_words")),
    Rule("long_words", lambda metric: metric("word_chars") > 15 * metric("n_words")),
    Rule(
        "repeated_lines",
        lambda metric: 3 * metric("n_dup_lines") > 2 * metric("n_lines"),
    ),
)


class Step(NamedTuple):
    """A rule, its mean runtime per row, and its rejection rate among the rows that reach it."""

    rule: Rule
    nanoseconds: float
    selectivity: float


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order, and the metrics to report for every row."""

    steps: tuple[Step, ...]
    reported: tuple[str, ...] = ()

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the reported metrics, ``kept``, and ``rejected_by``: the first rule that rejects.

        Null text is treated as empty, and a rule that returns null does not reject. Rows are
        processed independently, without a shuffle, so duplicates are preserved. Existing columns
        with these names are replaced.
        """
        metrics_df, metric = _with_metrics(docs, self.reported)
        # ``coalesce`` short-circuits at the first non-null argument.
        reasons = [
            F.when(step.rule.rejects(metric), step.rule.name) for step in self.steps
        ]
        result = let(
            F.coalesce(*reasons, F.lit(None).cast("string")),
            lambda reason: F.struct(
                reason.isNull().alias("kept"), reason.alias("rejected_by")
            ),
        )
        return with_struct_fields(metrics_df, result)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    sample_size: int = 1000,
) -> RuleCascade:
    """Order the rules by rejections per unit cost, profiled on at most ``sample_size`` documents.

    Each step greedily picks the best rule for the rows that passed the earlier steps, so redundant
    rules go last. Ties go to the cheaper rule, then to the first listed; with no documents the
    given order is preserved. Metrics named in ``reported`` are computed for every row anyway, so
    they do not count toward a rule's cost.
    """
    sample_df, metric = _with_metrics(
        bounded_sample(docs.select("doc_id", "text"), sample_size), reported
    )
    outcome_counts, costs = _profile_rules(
        sample_df, [rule.rejects(metric) for rule in rules]
    )

    steps, pending = [], list(range(len(rules)))
    while pending:
        remaining_rows = max(sum(outcome_counts.values()), 1)
        rejection_rates = {
            i: sum(count for outcome, count in outcome_counts.items() if outcome[i])
            / remaining_rows
            for i in pending
        }
        best = max(pending, key=lambda i: (rejection_rates[i] / costs[i], -costs[i]))
        steps.append(Step(rules[best], costs[best], rejection_rates[best]))
        pending.remove(best)
        outcome_counts = {
            outcome: count
            for outcome, count in outcome_counts.items()
            if not outcome[best]
        }
    return RuleCascade(tuple(steps), tuple(reported))


def _with_metrics(
    docs: DataFrame, reported: Sequence[str]
) -> tuple[DataFrame, MetricLookup]:
    """Return ``docs`` with the reported metrics, and a lookup that computes the rest on demand."""
    text = text_or_empty()
    if reported:
        docs = with_struct_fields(
            docs, F.struct(*[compute_metric(name, text) for name in reported])
        )
    return docs, lambda name: (
        F.col(name) if name in reported else compute_metric(name, text)
    )


def _profile_rules(
    sample_df: DataFrame, predicates: list[Column]
) -> tuple[dict[tuple, int], list[float]]:
    """Return row counts per combination of results, and each predicate's mean nanoseconds."""
    # Array elements are evaluated in order, so timestamps are taken before and after each predicate.
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    entries = [nano_time]
    for predicate in predicates:
        entries += [F.coalesce(predicate, F.lit(False)).cast("long"), nano_time]
    log = F.col("log")
    result_indices = range(1, len(entries), 2)
    groups = (
        sample_df.select(F.array(*entries).alias("log"))
        .groupBy(F.array(*[log[i] for i in result_indices]))
        .agg(F.count("*"), *[F.sum(log[i + 1] - log[i - 1]) for i in result_indices])
        .collect()
    )
    outcome_counts = {tuple(outcome): count for outcome, count, *_ in groups}
    total_nanos = [
        sum(group[2 + i] for group in groups) for i in range(len(predicates))
    ]
    return outcome_counts, [
        max(nanos / max(sum(outcome_counts.values()), 1), 1.0) for nanos in total_nanos
    ]
