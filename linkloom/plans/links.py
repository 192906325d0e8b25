"""Queries over the crawl in ``link_lines``. Duplicate links and self-links are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linkloom.functions.text import first_path_segment
from linkloom.jobs.graph_files import export_backlinks, load_adjacency_lists
from linkloom.jobs.page_ids import PageDictionary
from linkloom.jobs.pagerank import CrawlIndex, CheckpointedPageRank, rank_pages
from linkloom.operators.crawl import (
    audit_links,
    get_top_pages_by_community,
    is_home_page,
    build_site_links,
    get_top_pages,
)
from linkloom.operators.graph.convergence import compute_visit_probabilities
from linkloom.operators.graph.hubs import compute_hits
from linkloom.operators.graph.pagerank import page_rank
from linkloom.operators.graph.strong_components import strongly_connected_components
from linkloom.operators.graph.traversal import find_nearest_origins
from linkloom.plans.inputs import load_page_links
from linkloom.sources.adjacency_lists import parse_adjacency_lists
from linkloom.sources.replay import as_text_files
from linkloom.sources.scratch import new_scratch_path
from linkloom.sources.tables import load_table


def _load_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "link_lines")


def _to_page_ranks(ranks: DataFrame) -> DataFrame:
    return ranks.selectExpr("vertex_id AS page", "rank")


def _split_by_latest_crawl_day(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into two batches: earlier or undated lines, then the latest crawl day."""
    crawl_date = col("crawled_at").cast("date")
    is_latest = coalesce(
        crawl_date == lit(lines.agg(F.max(crawl_date)).first()[0]), lit(False)
    )
    return lines.filter(~is_latest), lines.filter(is_latest)


def adjacency_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl's text files into a table of links, quarantining malformed lines."""
    scratch_dir = new_scratch_path(spark, "links")
    source = as_text_files(_load_link_lines(spark, data_dir))
    return load_adjacency_lists(
        spark, source, f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    )


def link_recrawl_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each page's latest adjacency list, merging the latest day before older crawls."""
    index = CrawlIndex(spark, new_scratch_path(spark, "crawl"))
    for batch in reversed(
        _split_by_latest_crawl_day(_load_link_lines(spark, data_dir))
    ):
        index.merge(batch)
    return index.pages.read().drop("crawled_at")


def backlink_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each page's backlinks as adjacency lists with at most 1,000 sources per line."""
    return export_backlinks(
        load_page_links(spark, data_dir), new_scratch_path(spark, "backlinks")
    )


def link_edge_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign page ids, processing the latest crawl day last, and export links as an edge list."""
    lines = _load_link_lines(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "export")
    dictionary = PageDictionary(spark, f"{scratch_dir}/pages")
    for batch in _split_by_latest_crawl_day(lines):
        dictionary.extend(batch)
    return dictionary.export(lines, f"{scratch_dir}/edges")


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound and outbound links per page to find orphan, dangling and uncrawled pages."""
    return audit_links(parse_adjacency_lists(_load_link_lines(spark, data_dir)))


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's nearest home page and its click depth from that home page."""
    depths = find_nearest_origins(
        load_page_links(spark, data_dir), is_home_page("vertex_id")
    )
    return depths.selectExpr("vertex_id AS page", "depth", "origin AS home")


def link_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components of pages and flag the closed ones (rank sinks)."""
    return strongly_connected_components(
        load_page_links(spark, data_dir)
    ).withColumnRenamed("vertex_id", "page")


def link_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    return compute_hits(load_page_links(spark, data_dir)).withColumnRenamed(
        "vertex_id", "page"
    )


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations, dropping pages that receive no contributions."""
    return rank_pages(
        spark,
        as_text_files(_load_link_lines(spark, data_dir)),
        new_scratch_path(spark, "ranks"),
    )


def pagerank_resume(
    spark: SparkSession, data_dir: str, stop_after: int = 5
) -> DataFrame:
    """Stop PageRank partway, resume from its checkpoint, and report per-iteration metrics."""
    links = load_page_links(spark, data_dir)
    checkpoint_dir = new_scratch_path(spark, "ranking")
    CheckpointedPageRank(spark, checkpoint_dir).run(links, stop_after)
    resumed_job = CheckpointedPageRank(spark, checkpoint_dir)
    resumed_job.run(links)
    return resumed_job.report().withColumnRenamed("iteration", "round_no")


def pagerank_keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations; every page keeps a rank of at least the reset probability."""
    return _to_page_ranks(page_rank(load_page_links(spark, data_dir), keep_all=True))


def pagerank_personalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalised PageRank with home pages as the teleport set."""
    return _to_page_ranks(
        page_rank(load_page_links(spark, data_dir), trusted=is_home_page("vertex_id"))
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's random-surfer visit probability to within 0.1%."""
    return _to_page_ranks(compute_visit_probabilities(load_page_links(spark, data_dir)))


def pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ranks excluding the latest crawl day, then merge that day and refresh the ranks."""
    index = CrawlIndex(spark, new_scratch_path(spark, "crawl"))
    for batch in _split_by_latest_crawl_day(_load_link_lines(spark, data_dir)):
        index.merge(batch)
        index.refresh_ranks()
    return index.ranks.read()


def site_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the site-level link graph."""
    ranks = page_rank(build_site_links(load_page_links(spark, data_dir)), keep_all=True)
    return ranks.selectExpr("vertex_id AS site", "rank")


def top_pages_per_site(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the highest-ranked pages of each site."""
    ranks = _to_page_ranks(page_rank(load_page_links(spark, data_dir)))
    top_pages = get_top_pages(
        ranks.withColumn("site", first_path_segment("page")), "site", limit
    )
    return top_pages.select("site", "place", "page", "rank")


def page_community_leaders(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Detect page communities and return the size and highest-ranked pages of each."""
    return get_top_pages_by_community(load_page_links(spark, data_dir), limit)
