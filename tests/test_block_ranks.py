"""Tests that block-based PageRank gives the same ranks without row-based passes over arcs."""

from pyspark.sql.functions import col
from pytest import approx

from linkloom.jobs.pagerank import CheckpointedPageRank
from linkloom.operators.graph.blocks import BLOCK_MIN_ARCS_KEY
from linkloom.operators.graph.convergence import converged_page_rank
from linkloom.operators.graph.pagerank import LinkGraph, RankSettings, page_rank
from linkloom.operators.joins import kept_by_key
from linkloom.sources.tables import create_literal_table
from tests import brute_force
from tests.support import as_dict, make_clustered_edges, make_edges_df, session_settings

CHAIN_EDGES = [(1000, 1001, 1), (1001, 1002, 1)]
LINKS = [
    (f"page{src}", f"page{dst}", weight)
    for src, dst, weight in make_clustered_edges() + CHAIN_EDGES
]


def compute_ranks(links_df, **options):
    return as_dict(page_rank(links_df, **options).select("vertex_id", "rank"))


def compute_row_based_ranks(links_df, **options):
    with session_settings(links_df.sparkSession, {BLOCK_MIN_ARCS_KEY: "1000000"}):
        return compute_ranks(links_df, **options)


def test_ranks_converge_from_warm_start(spark, in_blocks, passes):
    initial_ranks_df = create_literal_table(
        spark, [("page1000", 9.0)], "vertex_id STRING, rank DOUBLE"
    )
    ranks_df = converged_page_rank(
        make_edges_df(spark, LINKS, "STRING"), initial_ranks_df
    )

    assert as_dict(ranks_df) == approx(
        brute_force.page_rank(LINKS, iterations=300), rel=0.001
    )
    assert not passes


def test_reset_probability_applies_only_to_trusted_vertices(spark, in_blocks, passes):
    links_df = make_edges_df(spark, make_clustered_edges() + CHAIN_EDGES)
    is_trusted = col("vertex_id") < 0
    ranks = compute_ranks(links_df, trusted=is_trusted)

    assert not passes
    assert ranks == approx(
        compute_row_based_ranks(links_df, trusted=is_trusted), rel=1e-12
    )


def test_pages_are_still_dropped_after_resuming_from_checkpoint(
    spark, in_blocks, passes, tmp_path
):
    links_df = make_edges_df(spark, LINKS, "STRING")
    settings = RankSettings(iterations=3)
    CheckpointedPageRank(spark, str(tmp_path), settings).run(links_df, stop_after=1)
    resumed_job = CheckpointedPageRank(spark, str(tmp_path), settings)
    resumed_job.run(links_df)
    ranks = as_dict(resumed_job.ranks(3).drop("iteration"))

    assert not passes and "page1002" not in ranks
    assert ranks == approx(
        compute_row_based_ranks(links_df, settings=settings), rel=1e-12
    )


def test_edge_weights_are_normalized_without_joining_links(spark, in_blocks, shuffled):
    edges = make_clustered_edges() + CHAIN_EDGES
    ranks_df = converged_page_rank(make_edges_df(spark, edges), tolerance=0.05)

    assert as_dict(ranks_df) == approx(
        brute_force.page_rank(edges, iterations=300), rel=0.05
    )
    assert not shuffled


def test_cached_name_lookup_is_not_reshuffled_on_join(spark, as_if_large):
    pages_df = spark.range(50).selectExpr("id * 3 AS src", "string(id) AS page")
    with kept_by_key(pages_df, "src") as names_df:
        joined_df = spark.range(20).selectExpr("id * 6 AS src").join(names_df, "src")
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert plan.split("InMemoryRelation")[0].count("Exchange") == 1
        assert as_dict(joined_df) == {6 * n: str(2 * n) for n in range(20)}
    assert not names_df.is_cached


def test_edges_with_numeric_ids_are_partitioned_without_extra_copy(
    spark, in_blocks, monkeypatch
):
    monkeypatch.setattr(LinkGraph, "blocks", None)
    links_df = make_edges_df(spark, make_clustered_edges())
    settings = RankSettings(iterations=1)
    expected = compute_row_based_ranks(links_df, settings=settings, keep_all=True)
    assert compute_ranks(links_df, settings=settings, keep_all=True) == approx(
        expected, rel=1e-12
    )
