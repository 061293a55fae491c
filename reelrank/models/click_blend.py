"""Logistic regression that learns similarity and popularity weights from clicks."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, greatest, lit, log1p

from reelrank.operators.popularity import look_up_popularity
from reelrank.operators.ranking import compute_pair_metrics
from reelrank.sources.scratch import materialize
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Commit, Snapshot, Table

BLEND_WEIGHTS_TABLE = Table(
    "blend_weights", "term STRING, weight DOUBLE, examples BIGINT"
)

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-7


def _feature_columns() -> list[Column]:
    return [lit(1.0), col("cosine"), log1p(greatest("popularity_score", lit(0)))]


def build_click_examples(
    feedback: DataFrame,
    requests: DataFrame,
    videos: DataFrame,
    popularity_totals: DataFrame,
) -> DataFrame:
    """Build one training example per displayed query-video pair with a non-null ``cosine``.

    Each example also has ``popularity_score``, ``showings`` (impressions) and ``clicks``.
    """
    pairs = (
        feedback.filter(col("clicked").isNotNull())
        .groupBy("query_id", "video_id")
        .agg(count("*").alias("showings"), count_if("clicked").alias("clicks"))
    )
    pair_metrics = compute_pair_metrics(
        look_up_popularity(pairs, popularity_totals), requests, videos
    )
    examples = materialize(
        pair_metrics.select("cosine", "popularity_score", "showings", "clicks")
    )
    return examples.filter(col("cosine").isNotNull())


@dataclass(frozen=True)
class ClickBlend:
    """Linear model of the log-odds of a click."""

    intercept: float
    cosine: float
    log_popularity: float

    def log_odds(self) -> Column:
        """Compute the click log-odds from the ``cosine`` and ``popularity_score`` columns."""
        terms = [
            weight * feature
            for weight, feature in zip(asdict(self).values(), _feature_columns())
        ]
        return sum(terms[1:], terms[0])

    @classmethod
    def fit(cls, examples: DataFrame) -> tuple[ClickBlend | None, int]:
        """Fit an L2-regularized logistic regression and return it with the impression count.

        The penalty is half the sum of squared weights, excluding the intercept. The model is None
        unless there are both clicked and unclicked impressions. Newton's method converges in a
        few passes, each a single aggregation of 13 sums.
        """
        impressions, clicks = examples.agg(F.sum("showings"), F.sum("clicks")).first()
        if not clicks or clicks == impressions:
            return None, impressions or 0
        penalty = np.diag([0.0, 1.0, 1.0])
        weights = np.array([np.log(clicks / (impressions - clicks)), 0.0, 0.0])
        step, best_loss = np.zeros(3), np.inf
        for _ in range(_MAX_ITERATIONS):
            candidate = weights - step
            loss, gradient, hessian = cls(*candidate.tolist())._derivatives(examples)
            loss += candidate @ penalty @ candidate / 2
            if loss > best_loss * (1 + 1e-9):
                step /= 2
                continue
            weights, best_loss = candidate, loss
            step = np.linalg.solve(hessian + penalty, gradient + penalty @ weights)
            if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                return cls(*(weights - step).tolist()), impressions
        raise RuntimeError(
            f"the blend weights did not converge in {_MAX_ITERATIONS} steps"
        )

    def _derivatives(self, examples: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the logistic loss, gradient and Hessian over the examples."""
        logit = col("odds")
        impressions = col("showings")
        clicks = col("clicks")
        probability = 1 / (1 + exp(-logit))
        softplus = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
        loss_terms = examples.withColumn("odds", self.log_odds()).select(
            *(feature.alias(f"x{i}") for i, feature in enumerate(_feature_columns())),
            (impressions * softplus - clicks * logit).alias("loss"),
            (impressions * probability - clicks).alias("error"),
            (impressions * probability * (1 - probability)).alias("spread"),
        )
        loss, *sums = loss_terms.selectExpr(
            "sum(loss)",
            *(f"sum(error * x{i})" for i in range(3)),
            *(f"sum(spread * x{i} * x{j})" for i in range(3) for j in range(3)),
        ).first()
        return loss, np.array(sums[:3]), np.reshape(sums[3:], (3, 3))


def save_blend(
    commit: Commit, blend: ClickBlend | None, num_examples: int
) -> DataFrame:
    """Write one row per term (no rows if ``blend`` is None) and return the saved table."""
    rows = [
        (term, weight, num_examples)
        for term, weight in (asdict(blend) if blend else {}).items()
    ]
    return commit.replace(
        BLEND_WEIGHTS_TABLE,
        create_small_table(commit.spark, rows, BLEND_WEIGHTS_TABLE.columns),
    )


def load_blend(snapshot: Snapshot) -> ClickBlend | None:
    """Load the blend from a snapshot, or return None if no weights are saved."""
    weights = {
        row["term"]: row["weight"]
        for row in snapshot.read(BLEND_WEIGHTS_TABLE).collect()
    }
    return ClickBlend(**weights) if weights else None
