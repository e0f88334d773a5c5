"""Document quality classifier with empirical Bayes priors for each host and path.

A logistic model scores each text independently. The scores are aggregated by path, by host and over
the whole corpus. A host's rate of good documents is shrunk toward the corpus rate, and a path's
toward its host's, by an amount estimated from the between-site variance. That rate is the prior for
the site's documents, so it decides borderline texts but cannot override confident text scores.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import bounded_sample, document_key, text_or_empty
from tablesync.llm.expressions import let, make_struct
from tablesync.llm.logistic import fit_logistic, sigmoid
from tablesync.llm.measures import TEXT_METRICS, compute_metric
from tablesync.operators.skew import lookup
from tablesync.sources.workspace import staged

_RIDGE_PENALTY = 0.01

# Bounds on the prior weight, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9

# Site priors are clipped to this confidence so that strong text evidence always dominates.
_SITE_CERTAINTY = 0.99


def _smoothed_ratio(numerator: Column, denominator: Column, smoothing: int) -> Column:
    """Return a ratio capped at 1. Smoothing prevents extreme values for very short texts."""
    return F.least(numerator / (denominator + smoothing), F.lit(1.0))


_FEATURES = (
    lambda m: _smoothed_ratio(m["n_symbols"], m["n_words"], 5),
    lambda m: _smoothed_ratio(m["n_capitals"], m["word_chars"], 25),
    lambda m: _smoothed_ratio(m["n_digits"], m["word_chars"], 25),
    lambda m: _smoothed_ratio(m["n_repeat_words"], m["n_words"], 5),
    lambda m: _smoothed_ratio(m["n_repeat_words"], m["n_words"], 5) ** 4,
    lambda m: _smoothed_ratio(m["n_dup_lines"], m["n_lines"], 1),
    lambda m: _smoothed_ratio(m["word_chars"] / 20, m["n_words"], 1),
)


@dataclass(frozen=True)
class TextModel:
    """A logistic regression model over text features, with the log odds of its training labels."""

    weights: list[float]
    intercept: float
    label_log_odds: float

    @classmethod
    def fit(cls, examples_df: DataFrame) -> "TextModel":
        """Fit on a DataFrame of ``features`` and ``label`` that is small enough to collect."""
        rows = sorted((*features, label) for features, label in examples_df.collect())
        matrix = np.array(rows, float).reshape(-1, len(_FEATURES) + 1)
        num_positive = matrix[:, -1].sum()
        label_log_odds = math.log((num_positive + 1) / (len(matrix) - num_positive + 1))
        return cls(
            *fit_logistic(matrix[:, :-1], matrix[:, -1], _RIDGE_PENALTY), label_log_odds
        )

    def log_odds(self, features: Column) -> Column:
        """Return the log odds that a text is good, assuming the training distribution."""
        return sum(
            (features[i] * w for i, w in enumerate(self.weights)), F.lit(self.intercept)
        )


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first directory. Null if malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    sample_size: int = 50_000,
) -> DataFrame:
    """Score every document, training on ``labels`` (``doc_id``, and ``quality`` as 0 or 1).

    The text model is fitted on at most ``sample_size`` labelled rows; site rates are estimated from
    all documents. Returns, for every row: ``doc_id``, ``text_score`` (from the text alone),
    ``host_prior`` and ``path_prior`` (from the site's other documents), ``score`` (the posterior),
    ``kept`` (whether the score meets ``threshold``), ``doc_key`` and ``site``.

    Text that is null or has no words scores 0. A null host falls back to the corpus prior and a
    null path to the host prior. Null labels and ids are excluded from training, and conflicting
    labels resolve to 0. Without any labels, no document is penalized for its text. Duplicate rows
    are each counted and get the same result. Other columns are ignored.
    """
    features = let(
        F.struct(*[compute_metric(name, text_or_empty()) for name in TEXT_METRICS]),
        lambda metrics: F.when(
            metrics["n_words"] > 0, F.array(*[fn(metrics) for fn in _FEATURES])
        ),
    )
    features_df = staged(
        docs.select(
            document_key(), _site_struct(host, path), features.alias("features")
        )
    )

    label = F.min((F.col("quality") > 0).cast("int")).alias("label")
    doc_labels_df = labels.groupBy("doc_id").agg(label)
    examples_df = (
        features_df.select("doc_key.doc_id", "features")
        .join(doc_labels_df, "doc_id")
        .dropna()
    )
    model = TextModel.fit(
        bounded_sample(staged(examples_df), sample_size).drop("doc_id")
    )

    log_odds = model.log_odds(F.col("features"))
    # Decimal sums are exact, so scores do not depend on the partitioning.
    scored_df = features_df.withColumn("good", sigmoid(log_odds).cast("decimal(8,7)"))
    priors_df = _with_site_priors(scored_df)
    prior = F.greatest(
        F.least("path_prior", F.lit(_SITE_CERTAINTY)), F.lit(1 - _SITE_CERTAINTY)
    )
    posterior = sigmoid(log_odds - model.label_log_odds + F.log(prior / (1 - prior)))
    score = F.coalesce(F.round(posterior, 9), F.lit(0.0))
    return priors_df.select(
        "doc_key.doc_id",
        F.coalesce(F.col("good").cast("double"), F.lit(0.0)).alias("text_score"),
        "host_prior",
        "path_prior",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        "doc_key",
        "site",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, preserving all columns and duplicates."""
    rejected_df = classify_quality(docs, labels, host, path, threshold).where(
        ~F.col("kept")
    )
    keyed_df = docs.select(
        document_key(), _site_struct(host, path), F.struct("*").alias("doc")
    )
    return keyed_df.join(rejected_df, ["doc_key", "site"], "left_anti").select("doc.*")


def _site_struct(host: Column, path: Column) -> Column:
    return make_struct(host=host.cast("string"), path=path.cast("string")).alias("site")


def _with_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior rates of each row's host and path."""
    path_stats_df = staged(
        scored_df.where(F.col("good").isNotNull())
        .groupBy("site")
        .agg(F.count("*").alias("path_n"), F.sum("good").alias("path_good"))
        .withColumn("host", F.col("site.host"))
    )
    sum_exprs = [F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")]
    doc_count, score_sum = path_stats_df.agg(*sum_exprs).first()
    corpus_rate = F.lit((float(score_sum or 0) + 1) / ((doc_count or 0) + 2))

    host_stats_df = staged(
        path_stats_df.where(F.col("host").isNotNull()).groupBy("host").agg(*sum_exprs)
    )
    host_weight = _estimate_prior_weight(host_stats_df, "host", corpus_rate)
    site_stats_df = staged(lookup(path_stats_df, host_stats_df, ["host"], "inner"))
    has_path = F.col("site.path").isNotNull()
    path_weight = _estimate_prior_weight(
        site_stats_df.where(has_path),
        "path",
        _posterior_mean("host", corpus_rate, host_weight),
    )

    row_score = F.col("good")
    host_prior = F.coalesce(
        _posterior_mean("host", corpus_rate, host_weight, row_score), corpus_rate
    )
    path_rate = F.when(
        has_path, _posterior_mean("path", host_prior, path_weight, row_score)
    )
    path_prior = F.coalesce(path_rate, host_prior)
    priors = {
        "host_prior": F.round(host_prior, 9),
        "path_prior": F.round(path_prior, 9),
    }
    return lookup(scored_df, site_stats_df, ["site"]).withColumns(priors)


def _posterior_mean(
    level: str, parent_rate: Column, weight: float, excluded_score: Column | None = None
) -> Column:
    """Return a site's posterior mean under a beta prior with the given mean and weight."""
    score_sum = F.col(f"{level}_good")
    doc_count = F.col(f"{level}_n")
    if excluded_score is not None:
        score_sum = score_sum - excluded_score
        doc_count = doc_count - 1
    return (score_sum + weight * parent_rate) / (doc_count + weight)


def _estimate_prior_weight(
    stats_df: DataFrame, level: str, parent_rate: Column
) -> float:
    """Estimate the prior's pseudo-count of documents by the beta-binomial method of moments.

    The more the site rates vary beyond sampling noise (overdispersion), the lower the weight.
    """
    score_sum = F.col(f"{level}_good")
    doc_count = F.col(f"{level}_n")
    variance = parent_rate * (1 - parent_rate)
    excess_variance, max_excess_variance = stats_df.agg(
        F.sum(doc_count * (score_sum / doc_count - parent_rate) ** 2 - variance),
        F.sum((doc_count - 1) * variance),
    ).first()
    if not max_excess_variance or excess_variance <= 0:
        return _STRONGEST_PRIOR
    return round(
        min(
            max(max_excess_variance / excess_variance - 1, _WEAKEST_PRIOR),
            _STRONGEST_PRIOR,
        ),
        3,
    )
