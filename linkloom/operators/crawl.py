"""Web crawl operators.

``adjacency_lists`` hold a ``page`` and its ``targets``; ``links`` are graph edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr, nullif, sort_array

from linkloom.functions.text import first_path_segment
from linkloom.operators.graph.louvain import detect_communities
from linkloom.operators.graph.numbering import VertexNumbers
from linkloom.operators.graph.pagerank import page_rank
from linkloom.operators.ranking import top_per_group, with_position
from linkloom.operators.records import sum_columns
from linkloom.sources.adjacency_lists import format_adjacency_line
from linkloom.sources.scratch import snapshot

CRAWLED_PAGE_SCHEMA = "page STRING, crawled_at TIMESTAMP_NTZ, line_id BIGINT, targets ARRAY<STRING>, crawls BIGINT"


def is_home_page(page_col: str) -> Column:
    """Check whether the page name ends with a slash."""
    return col(page_col).endswith("/")


def newest_crawls(crawls: DataFrame) -> DataFrame:
    """Keep the latest crawl per page, by ``crawled_at`` then ``line_id``, and sum ``crawls``."""
    latest_expr = (
        "max_by(struct(crawled_at, line_id, targets), struct(crawled_at, line_id))"
    )
    return (
        crawls.groupBy("page")
        .agg(expr(f"{latest_expr} AS newest"), expr("sum(crawls) AS crawls"))
        .select("page", "newest.*", "crawls")
    )


def audit_links(adjacency_lists: DataFrame) -> DataFrame:
    """Compute ``in_links``, ``out_links``, ``referrers`` and the ``crawled`` flag for each page.

    ``referrers`` counts the distinct linking pages, excluding the page itself.
    """
    link_counts = (
        adjacency_lists.selectExpr("page AS src", "explode_outer(targets) AS dst")
        .groupBy("src", "dst")
        .agg(expr("count(dst) AS links"))
    )
    endpoints = link_counts.selectExpr(
        "stack(2, src, 0L, links, false, true, dst, links, 0L, src != dst, false)"
        " AS (page, in_links, out_links, is_referral, crawled)"
    )
    return (
        endpoints.filter("page IS NOT NULL")
        .groupBy("page")
        .agg(
            expr("sum(in_links) AS in_links"),
            expr("sum(out_links) AS out_links"),
            expr("count_if(is_referral) AS referrers"),
            expr("bool_or(crawled) AS crawled"),
        )
    )


def build_backlink_lines(links: DataFrame, sources_per_line: int = 1000) -> DataFrame:
    """Format each page's distinct backlink sources as sorted, chunked adjacency lines."""
    backlinks = links.selectExpr("dst AS page", "src AS source").distinct()
    return (
        with_position(backlinks, ["page"], ["source"])
        .groupBy("page", expr(f"CAST(position div {sources_per_line} AS INT) AS piece"))
        .agg(
            format_adjacency_line("page", sort_array(collect_list("source"))).alias(
                "line"
            )
        )
    )


def build_site_links(links: DataFrame) -> DataFrame:
    """Map page links to site links.

    An intra-site link gets a null ``dst``, so it only declares the site as a vertex.
    """
    src_site = first_path_segment("src")
    dst_site = first_path_segment("dst")
    return links.select(
        src_site.alias("src"), nullif(dst_site, src_site).alias("dst"), "weight"
    )


def get_top_pages(ranks: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return the highest-ranked pages per group with their ``place``, breaking ties by name."""
    return top_per_group(ranks, [group_col], [desc("rank"), "page"], limit)


def get_top_pages_by_community(links: DataFrame, limit: int = 3) -> DataFrame:
    """Detect page communities and return each one's size, total rank and top pages."""
    merged_links = snapshot(sum_columns(links, "src", "dst")).frame
    # Louvain and PageRank share the numeric vertex ids, so links are joined to pages only once.
    id_mapping = VertexNumbers.assign(merged_links)
    edges = snapshot(id_mapping.encode(merged_links)).frame
    ranked_pages = snapshot(
        detect_communities(edges)
        .join(page_rank(edges, keep_all=True), "vertex_id")
        .selectExpr("community", "vertex_id AS page", "rank")
    ).frame
    community_totals = ranked_pages.groupBy("community").agg(
        expr("count(1) AS pages"), expr("sum(rank) AS total_rank")
    )
    top_pages = community_totals.join(
        get_top_pages(ranked_pages, "community", limit), "community"
    ).select("community", "pages", "total_rank", "place", "page", "rank")
    return id_mapping.decode(snapshot(top_pages).frame, "community", "page")
