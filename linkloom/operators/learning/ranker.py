"""Train a model that ranks the candidates of each vertex."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, floor, max_by, struct

from linkloom.sources.scratch import scratch_scope, snapshot

_log = logging.getLogger(__name__)


def _assemble_features(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into the feature vector column that Spark ML estimators expect."""
    cast_exprs = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in features)
    return array_to_vector(expr(f"array({cast_exprs})")).alias("features")


def linear_score(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Express a fitted linear model in SQL, so that scoring stays within whole-stage codegen."""
    terms = (
        f"{float(weight)}D * ({feature})" for feature, weight in zip(features, weights)
    )
    return expr(" + ".join(terms))


def best_candidate(score: Column) -> Column:
    """Return an aggregate for the highest-scoring ``candidate``; ties go to the largest value."""
    return max_by("candidate", struct(score, "candidate"))


def quantized_score(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Round :func:`linear_score` to integer units of 1e-9, so ties ignore summation order."""
    return floor(linear_score(features, weights) * 1e9 + 0.5)


def _fit_logistic(
    examples: DataFrame, features: Sequence[str], weight_expr: str
) -> list[float]:
    """Fit a logistic regression and return its coefficients.

    Examples are pre-aggregated on features rounded to one decimal to keep solver iterations cheap.
    """
    binned_features = {
        f"x{i}": F.round(expr(feature), 1) for i, feature in enumerate(features)
    }
    training = (
        examples.withColumns(binned_features)
        .groupBy(*binned_features, "is_hit")
        .agg(expr(f"sum({weight_expr}) AS count"))
        .select(
            _assemble_features(list(binned_features)),
            expr("double(is_hit) AS label"),
            "count",
        )
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-4, tol=1e-5, maxIter=40
    ).fit(training)
    return model.coefficients.toArray().round(4).tolist()


def fit_weights(
    examples: DataFrame, features: Sequence[str], weight_expr: str = "1"
) -> list[float] | None:
    """Fit a regularised logistic model of ``is_hit``; return None unless both classes are present.

    ``weight_expr`` is a SQL expression for each example's sample weight.
    """
    with scratch_scope(examples.sparkSession):
        materialised = snapshot(examples, hits=count_if("is_hit"))
        if 0 < materialised.metrics["hits"] < materialised.rows:
            return _fit_logistic(materialised.frame, features, weight_expr)
    _log.warning("the examples do not show both outcomes; ranking by the plain rule")
    return None


def fit_ranker(
    examples: DataFrame,
    features: Sequence[str],
    plain_rule: Column,
    weight_expr: str = "1",
) -> Column:
    """Return the score fitted by :func:`fit_weights`, or ``plain_rule`` if there is no model."""
    weights = fit_weights(examples, features, weight_expr)
    return plain_rule if weights is None else quantized_score(features, weights)
