"""Classifier that decides which candidate spans to redact."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import bounded_sample, text_or_empty
from tablesync.llm.logistic import fit_logistic, sigmoid_numpy, sigmoid
from tablesync.llm.pii.candidates import PII_TYPES, find_candidate_spans
from tablesync.llm.pii.trees import BoostedTrees
from tablesync.sources.workspace import staged

# Candidate decision thresholds, ordered so that ties resolve to the one closest to 0.5.
_THRESHOLDS = sorted(
    (step / 20 for step in range(1, 20)), key=lambda value: abs(value - 0.5)
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling and a decision threshold for each PII type."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        false_negative_cost: float = 2.0,
        sample_size: int = 50_000,
    ) -> "SpanModel":
        """Train on ``text`` and all its ground-truth ``spans``, an array of ``kind, start, end``.

        At most ``sample_size`` candidates are used. Those from two thirds of the texts train the
        trees. The rest are held out to calibrate the scores and select the lowest-cost threshold
        for each PII type, where a missed span costs ``false_negative_cost`` times as much as an
        unnecessary redaction.
        """
        is_annotated = F.exists(
            "spans",
            lambda span: (span["kind"] == F.col("kind"))
            & (span["start"] == F.col("start"))
            & (span["end"] == F.col("end")),
        )
        text_hash = F.xxhash64("text").alias("text_hash")
        candidates_df = annotated_df.select(
            "spans", text_hash, find_candidate_spans(text_or_empty()).alias("all")
        )
        labelled_df = candidates_df.select(
            "spans", "text_hash", F.inline("all")
        ).select(
            "text_hash",
            "start",
            "kind",
            "features",
            F.coalesce(is_annotated, F.lit(False)).alias("label"),
        )
        sample = sorted(bounded_sample(staged(labelled_df), sample_size).collect())
        if not sample:
            raise ValueError("the annotated texts hold no candidate to learn from")
        text_hashes, _, kinds, features, labels = map(
            np.array, zip(*sample, strict=True)
        )
        is_holdout = text_hashes % 3 == 0

        trees = BoostedTrees.fit(
            features[~is_holdout], labels[~is_holdout].astype(float)
        )
        log_odds, kinds, labels = (
            trees.predict(features[is_holdout]),
            kinds[is_holdout],
            labels[is_holdout],
        )
        (slope,), intercept = fit_logistic(log_odds, labels.astype(float), ridge=1.0)
        scores = sigmoid_numpy(slope * log_odds + intercept)

        def error_cost(kind: str, threshold: float) -> float:
            misclassified = (kinds == kind) & ((scores >= threshold) != labels)
            return np.where(labels[misclassified], false_negative_cost, 1.0).sum()

        thresholds = {
            k: _THRESHOLDS[np.argmin([error_cost(k, t) for t in _THRESHOLDS])]
            for k in PII_TYPES
        }
        return cls(trees, slope, intercept, thresholds)

    def score(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate is PII."""
        return sigmoid(self.slope * self.trees.log_odds(features) + self.intercept)

    def threshold(self, kind: Column) -> Column:
        """Return the minimum score at which a candidate of this PII type is redacted."""
        return F.coalesce(
            *[F.when(kind == name, value) for name, value in self.thresholds.items()]
        )
