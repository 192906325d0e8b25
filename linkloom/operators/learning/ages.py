"""Estimate a person's age from the known ages of their first- and second-degree contacts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, greatest, least, lit

from linkloom.functions.people import MAX_AGE, MIN_AGE
from linkloom.operators.graph.edges import build_triplets, to_undirected
from linkloom.operators.joins import with_group_totals
from linkloom.operators.learning.ranker import linear_score
from linkloom.sources.scratch import snapshot

# Offsets from the contacts' weighted mean age of the unweighted, degree-discounted, two-hop and
# global means. The last feature gives the two-hop mean more weight when few contact ages are known.
_FEATURES = (
    "by_head - by_weight",
    "by_closeness - by_weight",
    "second_circle - by_weight",
    "overall - by_weight",
    "(second_circle - by_closeness) / (1 + known_contacts)",
)

# The ridge penalty is equivalent to 15 training examples whose features are off by 20 years.
_RIDGE_PENALTY = 15 * 20**2


def _build_contact_features(
    edges: DataFrame, known_ages: DataFrame, global_mean: float
) -> DataFrame:
    """Return each vertex's features and ``known_age``. Its own age never leaks into them."""
    contacts = to_undirected(edges.filter("src != dst"))
    arcs = snapshot(build_triplets(contacts, known_ages)).frame.selectExpr(
        "stack(2, src, src_age, dst, dst_age, dst, dst_age, src, src_age)"
        " AS (contact, contact_age, vertex_id, age)",
        "weight",
    )
    enriched_arcs = with_group_totals(
        arcs,
        "contact",
        expr("1 / sqrt(count(1)) AS closeness"),
        expr("count(age) AS circle_size"),
        expr("sum(age) AS circle_total"),
    ).withColumn(
        "circle_age",
        expr("try_divide(circle_total - nvl(age, 0), circle_size - nvl2(age, 1, 0))"),
    )

    def weighted_mean(value: str, weight: str) -> Column:
        total_weight = f"sum(nvl2({value}, double({weight}), NULL))"
        return expr(
            f"nvl(sum({value} * double({weight})) / {total_weight}, {global_mean}D)"
        )

    return enriched_arcs.groupBy("vertex_id").agg(
        expr("max(age) AS known_age"),
        expr("count(contact_age) AS known_contacts"),
        weighted_mean("contact_age", "weight").alias("by_weight"),
        weighted_mean("contact_age", "1").alias("by_head"),
        weighted_mean("contact_age", "sqrt(weight) * closeness").alias("by_closeness"),
        weighted_mean("circle_age", "sqrt(weight) * closeness").alias("second_circle"),
        lit(global_mean).alias("overall"),
    )


def _fit_ridge_regression(training_df: DataFrame) -> Column:
    """Fit a ridge regression on the weighted mean's residuals and return the prediction column.

    The fewer training examples there are, the more the correction shrinks towards zero.
    """
    terms = [expr(term) for term in (*_FEATURES, "known_age - by_weight")]
    sums = training_df.agg(
        *(F.sum(row * column) for row in terms[:-1] for column in terms)
    ).first()
    moments = np.array([total or 0.0 for total in sums]).reshape(len(_FEATURES), -1)
    coefficients = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), moments[:, -1]
    )
    return col("by_weight") + linear_score(_FEATURES, coefficients)


def estimate_ages(
    edges: DataFrame, known_ages: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add ``estimated_age``, clamped to the valid range, to each target; null if no age is known.

    Args:
        known_ages: ``vertex_id`` and an ``age`` within the valid range.
    """
    known_ages = known_ages.select("vertex_id", "age")
    global_mean = known_ages.agg(avg("age")).first()[0]
    if global_mean is None:
        return targets.withColumn("estimated_age", lit(None).cast("double"))
    features = snapshot(_build_contact_features(edges, known_ages, global_mean))
    estimate = _fit_ridge_regression(features.frame.filter("known_age IS NOT NULL"))
    estimate = greatest(coalesce(estimate, lit(global_mean)), lit(MIN_AGE))
    return targets.join(features.frame, "vertex_id", "left").select(
        *targets.columns, least(estimate, lit(MAX_AGE)).alias("estimated_age")
    )
