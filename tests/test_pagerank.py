"""Tests for the PageRank operators and jobs, using graphs small enough to verify by hand."""

import pytest
from pytest import approx

from linkloom.jobs.pagerank import CrawlIndex, CheckpointedPageRank, rank_pages
from linkloom.operators.graph.convergence import converged_page_rank
from linkloom.operators.graph.pagerank import RankSettings, page_rank
from linkloom.sources.tables import SCHEMAS, create_literal_table
from tests import brute_force
from tests.support import (
    as_dict,
    make_edges_df,
    get_file_mtimes,
    collect_rows,
    make_text_file,
    written_lines,
)

# A four-page graph and its expected ranks after ten iterations.
FOUR_PAGE_LINKS = "A:B,C\nB:A,C\nC:A,B,D\nD:C\n"
FOUR_PAGE_RANKS = {
    "A": 0.9850243302878132,
    "B": 0.9850243302878132,
    "C": 1.4621033282930214,
    "D": 0.5678480111313515,
}


def read_output_ranks(output_dir):
    pairs = (line.strip("()").split(",") for line in written_lines(output_dir))
    return {page: float(rank) for page, rank in pairs}


def test_rank_pages_writes_page_rank_pairs(spark, tmp_path, caplog):
    source = make_text_file(tmp_path, f"{FOUR_PAGE_LINKS}\nno colon\n")
    ranks_df = rank_pages(spark, source, f"{tmp_path}/out")

    assert (
        as_dict(ranks_df)
        == read_output_ranks(tmp_path / "out")
        == approx(FOUR_PAGE_RANKS, abs=1e-12)
    )
    assert "1 malformed lines" in caplog.text


@pytest.mark.parametrize(
    ("links", "iterations", "expected"),
    [
        (["AB", "BC"], 2, {"C": 1}),
        (["AB", "BC"], 3, {}),
        (["AB", "BA", "XA"], 2, {"A": 1, "B": 1.7225}),
        (["AB", "AB", "AC"], 1, {"B": 0.15 + 0.85 * 2 / 3, "C": 0.15 + 0.85 / 3}),
    ],
    ids=["dropping out", "cascades", "unlinked source", "repeated link"],
)
def test_drops_pages_without_incoming_contributions(spark, links, iterations, expected):
    ranks_df = page_rank(
        make_edges_df(spark, links, "STRING"), settings=RankSettings(iterations)
    )
    assert as_dict(ranks_df.select("vertex_id", "rank")) == approx(expected)


def test_converges_within_tolerance_from_poor_initial_ranks_on_slow_mixing_graph(spark):
    edges = [
        *((n, n + 1, 1) for n in range(12)),
        (12, 10, 1),
        (20, 21, 1),
        (21, 20, 1),
        (0, 20, 3),
    ]
    initial_ranks_df = create_literal_table(
        spark, [(0, 50.0), (20, 0.0), (99, 1.0)], "vertex_id LONG, rank DOUBLE"
    )
    ranks_df = converged_page_rank(
        make_edges_df(spark, edges), initial_ranks_df, tolerance=0.01
    )

    assert as_dict(ranks_df) == approx(
        brute_force.page_rank(edges, iterations=300), rel=0.01
    )


def test_rank_settings_reject_invalid_damping():
    with pytest.raises(ValueError):
        RankSettings(damping=1)


def test_restart_recomputes_only_incomplete_iteration(spark, tmp_path):
    links_df = make_edges_df(
        spark, ["AB", "AC", "BA", "BC", "CA", "CB", "CD", "DC"], "STRING"
    )
    CheckpointedPageRank(spark, str(tmp_path)).run(links_df, stop_after=4)
    (tmp_path / "iteration_4" / "_SUCCESS").unlink()
    checkpoint_mtimes = get_file_mtimes(tmp_path / "iteration_3")

    job = CheckpointedPageRank(spark, str(tmp_path))
    assert job.finished_iterations() == 3 and not (tmp_path / "ranks").exists()
    job.run(links_df)

    assert read_output_ranks(tmp_path / "ranks") == approx(FOUR_PAGE_RANKS, abs=1e-12)
    assert get_file_mtimes(tmp_path / "iteration_3") == checkpoint_mtimes
    all_mtimes = get_file_mtimes(tmp_path)
    job.run(links_df)
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_stop_after_zero_runs_no_iterations(spark, tmp_path):
    job = CheckpointedPageRank(spark, str(tmp_path))
    job.run(make_edges_df(spark, ["AA"], "STRING"), stop_after=0)
    assert job.finished_iterations() == 0


def test_recrawl_replaces_links_and_removes_orphaned_pages(spark, tmp_path):
    def make_crawl_df(*rows):
        return create_literal_table(spark, list(rows), SCHEMAS["link_lines"])

    index = CrawlIndex(spark, str(tmp_path))
    index.merge(make_crawl_df((1, "2024-03-05 00:00:00", "a:gone")), batch_id=0)
    assert as_dict(index.refresh_ranks()).keys() == {"a", "gone"}

    for _ in range(2):
        index.merge(
            make_crawl_df((2, "2024-03-06 00:00:00", "a:b"), (3, None, "a:stale")),
            batch_id=1,
        )

    assert collect_rows(index.pages.read().drop("crawled_at")) == [("a", 2, ["b"], 3)]
    assert as_dict(index.refresh_ranks()) == approx({"a": 0.15, "b": 0.2775}, rel=0.001)
