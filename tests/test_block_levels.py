"""Tests that Louvain levels and downstream operators need few edge joins on large graphs."""

import pytest

from linkloom.operators.crawl import get_top_pages_by_community
from linkloom.operators.graph import components
from linkloom.operators.graph.blocks import BLOCK_MIN_ARCS_KEY
from linkloom.operators.graph.pagerank import LinkGraph
from linkloom.sources.tables import SCHEMAS, create_literal_table
from tests.support import as_dict, make_edges_df, session_settings

LABELS_SCHEMA = "vertex_id BIGINT, community BIGINT"


def test_split_communities_deduplicates_edges_before_labelling(spark, monkeypatch):
    captured_dfs = []
    original = components.with_communities
    monkeypatch.setattr(
        components,
        "with_communities",
        lambda *args: captured_dfs.append(args[0]) or original(*args),
    )
    edges_df = make_edges_df(spark, [(1, 2), (2, 1), (3, 4), (5, 5)] * 10)
    labels_df = create_literal_table(
        spark, [(vertex, 9) for vertex in range(1, 5)], LABELS_SCHEMA
    )
    components_df = components.split_communities(edges_df, labels_df).select(
        "vertex_id", "piece"
    )

    assert as_dict(components_df) == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    assert [df.count() for df in captured_dfs] == [3]


def test_top_pages_by_community_are_ranked_using_numeric_ids(spark, monkeypatch):
    captured_dfs, original = [], LinkGraph.build
    monkeypatch.setattr(
        LinkGraph,
        "build",
        lambda *args: captured_dfs.append(args[0]) or original(*args),
    )
    top_pages_df = get_top_pages_by_community(
        make_edges_df(spark, ["ab", "ba", "yx"], "STRING"), limit=1
    )

    assert as_dict(top_pages_df.select("page", "pages")) == {"a": 2, "x": 2}
    assert [dict(df.dtypes)["src"] for df in captured_dfs] == ["bigint"]


@pytest.fixture
def two_pairs(spark, tmp_path):
    """Yield a table directory with two disjoint edges, configured for block-based execution."""
    tables = {
        "edge_lines": [(1, "1\t2\t3"), (2, "3\t4\t3")],
        "graph_edges": [(1, 2, 3, None), (3, 4, 3, None)],
        "graph_vertices": [(1, 7), (2, 8), (3, 9), (4, 9)],
    }
    for name, rows in tables.items():
        create_literal_table(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with session_settings(spark, {BLOCK_MIN_ARCS_KEY: "8"}):
        yield str(tmp_path)
