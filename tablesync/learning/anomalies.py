"""Detect loads whose change counts are far above the baseline of a history table.

The expected count of each change type is proportional to the number of live versions before the
load. Rate and spread are estimated with quantiles, so a few bad loads do not skew the baseline.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.time_travel import LOAD_AT, summarize_load_activity

# Maps each change type to the anomaly reported when its count is too high.
_ANOMALY_LABELS = {
    "deleted": "mass_deletion",
    "inserted": "mass_insertion",
    "superseded": "mass_update",
}

# The fraction of loads assumed to be normal, and the corresponding two-sided z-score.
_BASELINE_COVERAGE = 0.8
_BASELINE_Z_SCORE = NormalDist().inv_cdf((1 + _BASELINE_COVERAGE) / 2)


def detect_load_anomalies(
    history: DataFrame, min_score: float = 4, min_factor: float = 2
) -> DataFrame:
    """Return every past load with its actual and expected counts, a ``score`` and a ``finding``.

    The score is the largest residual of any change type, in standard deviations. The finding labels
    it if it is both significant (``min_score``) and large (``min_factor`` times the expected count).
    A truncated extract shows up as a mass deletion, and the next extract as a mass insertion.
    Loads into an empty table are not scored.
    """
    closed = F.col("superseded") + F.col("deleted")
    loads = summarize_load_activity(history).select(
        LOAD_AT,
        (F.col("live_versions") - F.col("opened") + closed).alias("live_before"),
        "deleted",
        F.greatest(F.col("opened") - F.col("superseded"), F.lit(0)).alias("inserted"),
        "superseded",
    )
    exposure = F.nullif("live_before", F.lit(0))
    rates = _compute_quantiles(
        loads, {kind: F.col(kind) / exposure for kind in _ANOMALY_LABELS}, 0.5
    )
    expected = {kind: exposure * rate for kind, rate in rates.items()}
    residuals = {
        kind: _anscombe_transform(F.col(kind)) - _anscombe_transform(expected[kind])
        for kind in _ANOMALY_LABELS
    }
    spread = _compute_quantiles(
        loads,
        {kind: F.abs(residuals[kind]) for kind in _ANOMALY_LABELS},
        _BASELINE_COVERAGE,
    )

    def score_change_type(kind: str) -> Column:
        score = residuals[kind] / max(1.0, spread[kind] / _BASELINE_Z_SCORE)
        is_anomaly = (score >= min_score) & (F.col(kind) >= min_factor * expected[kind])
        return F.struct(
            score.alias("score"),
            F.when(is_anomaly, _ANOMALY_LABELS[kind]).alias("finding"),
        )

    worst = F.greatest(*map(score_change_type, _ANOMALY_LABELS))
    return loads.select(
        "*",
        *[value.alias(f"expected_{kind}") for kind, value in expected.items()],
        worst["score"].alias("score"),
        worst["finding"].alias("finding"),
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which stabilizes the variance of Poisson counts at about 1."""
    return 2 * F.sqrt(count + 3 / 8)


def _compute_quantiles(
    loads: DataFrame, values: dict[str, Column], probability: float
) -> dict[str, float]:
    quantiles_df = loads.agg(
        *[F.percentile_approx(v, probability).alias(name) for name, v in values.items()]
    )
    return {
        name: quantile or 0.0
        for name, quantile in quantiles_df.first().asDict().items()
    }
