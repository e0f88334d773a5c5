"""Learn from manually labelled pairs whether a deleted and an inserted row are one renamed person.

A pair has ``first_name``, ``last_name`` and ``email_address``, each with the prefixes ``old_`` and
``new_``. Four comparisons map it to one of 240 patterns, so a single aggregation reduces any number
of labelled pairs to a small table of counts. Logistic regressions are fitted on that table, and
scoring is a lookup of the pattern's probability. The pairs are scanned twice in total.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tablesync.functions.cleansing import email_key
from tablesync.functions.literals import array_literal
from tablesync.sources.literal import create_literal_df
from tablesync.sources.table import ROWS, Table, TableVersion

# The table property that holds a stored model's metrics on held-out pairs.
QUALITY_OUTPUT = "quality"

_NAME_LEVELS = ("missing", "same", "close", "different")
_COMPARISON_LEVELS = {
    "first": _NAME_LEVELS,
    "last": _NAME_LEVELS,
    "whole": ("same", "swapped", "different"),
    "email": ("missing", "same", "same_mailbox", "same_domain", "different"),
}
_COMPARISON_PATTERNS = list(product(*_COMPARISON_LEVELS.values()))
_MAX_CLOSE_EDIT_DISTANCE = 2
_NEWTON_STEPS = 50


def _pattern_features(pattern: Sequence[str]) -> list[str]:
    """Return the intercept, one feature per comparison, and a first/last name interaction term."""
    first, last, whole, email = (
        f"{name}={level}" for name, level in zip(_COMPARISON_LEVELS, pattern)
    )
    return ["intercept", first, last, whole, email, f"{first},{last}"]


_FEATURES = sorted(
    {
        feature
        for pattern in _COMPARISON_PATTERNS
        for feature in _pattern_features(pattern)
    }
)
_DESIGN_MATRIX = np.array(
    [
        np.isin(_FEATURES, _pattern_features(pattern))
        for pattern in _COMPARISON_PATTERNS
    ],
    float,
)


@dataclass(frozen=True)
class RenameModel:
    """A logistic regression model with one log-odds weight per feature."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, counts: np.ndarray) -> "RenameModel":
        """Fit a logistic regression to pair counts indexed by pattern and label.

        A standard normal prior on each weight prevents overfitting rare patterns and tiny samples.
        """
        totals = counts.sum(axis=1)
        positives = counts[:, 1]
        weights = np.zeros(len(_FEATURES))
        for _ in range(_NEWTON_STEPS):
            probs = _predict_probabilities(weights)
            gradient = _DESIGN_MATRIX.T @ (positives - totals * probs) - weights
            hessian = (
                _DESIGN_MATRIX.T * (totals * probs * (1 - probs))
            ) @ _DESIGN_MATRIX
            step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
            weights += step / max(1.0, np.abs(step).max())
        return cls(dict(zip(_FEATURES, weights.tolist())))

    @classmethod
    def read(cls, version: TableVersion) -> "RenameModel":
        """Load a model stored by ``train_rename_model``."""
        return cls(dict(version.rows().take(len(_FEATURES))))

    def chances(self) -> list[float]:
        """Return the match probability of each comparison pattern."""
        return _predict_probabilities(
            np.array([self.weights[name] for name in _FEATURES])
        ).tolist()

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` column with each pair's match probability, from 0 to 1."""
        score = F.get(array_literal(self.chances(), DoubleType()), F.col("_pattern"))
        return _with_pattern_index(pairs).select(*pairs.columns, score.alias("score"))


def train_rename_model(
    table: Table, pairs: DataFrame, id_col: str, label_col: str, num_folds: int = 10
) -> DataFrame:
    """Train and publish a model on the pairs whose ``label_col`` is 0 or 1, and score all pairs.

    Labelled pairs get out-of-fold scores to avoid label leakage. The ROC AUC of those scores is
    published with the model. Training uses integer counts, so a rerun gives the same scores
    regardless of how the pairs are partitioned.
    """
    fold = F.when(
        F.col(label_col).isin(0, 1), F.pmod(F.hash(id_col), F.lit(num_folds))
    ).otherwise(num_folds)
    patterns_df = _with_pattern_index(pairs).withColumn("_fold", fold)
    counts_df = (
        patterns_df.where(F.col(label_col).isin(0, 1))
        .groupBy("_fold", "_pattern", label_col)
        .count()
    )
    counts = np.zeros((num_folds, len(_COMPARISON_PATTERNS), 2))
    for fold_index, pattern, label, pair_count in counts_df.collect():
        counts[fold_index, pattern, int(label)] = pair_count

    total_counts = counts.sum(axis=0)
    model = RenameModel.fit(total_counts)
    held_out_probs = [
        RenameModel.fit(total_counts - fold_counts).chances() for fold_counts in counts
    ]

    weights_df = create_literal_df(
        table.spark, model.weights.items(), "feature string, weight double"
    )
    draft = table.draft().write(ROWS, weights_df)
    draft.properties[QUALITY_OUTPUT] = {
        "labelled_pairs": int(total_counts.sum()),
        "held_out_auc": _roc_auc(np.ravel(held_out_probs), counts.reshape(-1, 2)),
    }
    draft.commit()
    probs_by_fold = array_literal(
        [*held_out_probs, model.chances()], ArrayType(DoubleType())
    )
    score = probs_by_fold[F.col("_fold")][F.col("_pattern")]
    return patterns_df.select(*pairs.columns, score.alias("score"))


def _predict_probabilities(weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_DESIGN_MATRIX @ weights))


def _roc_auc(scores: np.ndarray, counts: np.ndarray) -> float | None:
    """Return the ROC AUC, counting ties as half, or None if either class is absent."""
    rank = np.unique(scores, return_inverse=True)[1]
    negatives, positives = (
        np.bincount(rank, weights=counts[:, label]) for label in (0, 1)
    )
    if not (negatives.any() and positives.any()):
        return None
    return float(
        positives
        @ (np.cumsum(negatives) - negatives / 2)
        / (positives.sum() * negatives.sum())
    )


def _with_pattern_index(pairs: DataFrame) -> DataFrame:
    """Add ``_pattern``, each pair's index in ``_COMPARISON_PATTERNS``."""

    def normalize_side(side: str) -> Column:
        first, last = (
            _normalize_name(f"{side}_{name}_name").alias(name)
            for name in ("first", "last")
        )
        return F.struct(first, last, email_key(f"{side}_email_address").alias("email"))

    old, new = F.col("_old"), F.col("_new")
    conditions = {
        "first": _name_match_conditions(old["first"], new["first"]),
        "last": _name_match_conditions(old["last"], new["last"]),
        "whole": [
            F.concat(old["first"], old["last"]) == F.concat(new["first"], new["last"]),
            F.concat(old["first"], old["last"]) == F.concat(new["last"], new["first"]),
        ],
        "email": _email_match_conditions(old["email"], new["email"]),
    }
    pattern = F.lit(0)
    for name, levels in _COMPARISON_LEVELS.items():
        matched_levels = [
            F.when(condition, level) for level, condition in enumerate(conditions[name])
        ]
        pattern = pattern * len(levels) + F.coalesce(
            *matched_levels, F.lit(len(levels) - 1)
        )
    normalized_df = pairs.withColumns(
        {"_old": normalize_side("old"), "_new": normalize_side("new")}
    )
    return normalized_df.select(*pairs.columns, pattern.alias("_pattern"))


def _normalize_name(col_name: str) -> Column:
    return F.nullif(F.lower(F.regexp_replace(col_name, r"\P{L}+", "")), F.lit(""))


def _name_match_conditions(old: Column, new: Column) -> list[Column]:
    is_close = (
        (F.levenshtein(old, new, _MAX_CLOSE_EDIT_DISTANCE) >= 0)
        | old.contains(new)
        | new.contains(old)
    )
    return [old.isNull() | new.isNull(), old == new, is_close]


def _email_match_conditions(old: Column, new: Column) -> list[Column]:
    part_matches = [
        F.substring_index(old, "@", n) == F.substring_index(new, "@", n)
        for n in (1, -1)
    ]
    return [old.isNull() | new.isNull(), old == new, *part_matches]
