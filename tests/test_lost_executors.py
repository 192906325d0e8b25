"""Tests that iterative jobs recover from losing an executor's cached blocks and shuffle output."""

import pytest
from pytest import approx

from linkloom.operators.graph import iteration
from linkloom.operators.graph.pagerank import page_rank
from linkloom.sources.scratch import snapshot
from tests import brute_force
from tests.support import as_dict, make_edges_df

EDGES = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 4, 1), (4, 5, 2), (5, 6, 1), (6, 4, 3)]


@pytest.fixture
def lost_caches(spark, monkeypatch):
    """Simulate executor loss before each iteration snapshot and record the evicted RDD IDs."""
    java_context = spark.sparkContext._jsc
    evicted_rdd_ids = []
    spark_env = java_context.sc().env()

    def evict_then_snapshot(df, **metrics):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return snapshot(df, **metrics)

    monkeypatch.setattr(iteration, "snapshot", evict_then_snapshot)
    return evicted_rdd_ids


def test_page_rank_recovers_from_executor_loss(spark, as_if_large, lost_caches):
    ranks = page_rank(make_edges_df(spark, EDGES), keep_all=True).select(
        "vertex_id", "rank"
    )

    assert lost_caches
    assert as_dict(ranks) == approx(brute_force.page_rank(EDGES))
