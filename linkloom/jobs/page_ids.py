"""Convert crawled links to integer edge lists using stable page ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.operators.graph.edges import build_triplets
from linkloom.operators.ranking import with_position
from linkloom.operators.records import sum_columns
from linkloom.sources.adjacency_lists import (
    adjacency_lists_to_edges,
    parse_adjacency_lists,
)
from linkloom.sources.edge_lists import format_edge_line
from linkloom.sources.files import require_paths_absent
from linkloom.sources.merged_table import MergedTable
from linkloom.sources.scratch import snapshot
from linkloom.sources.text import write_lines


class PageDictionary:
    """A persistent, append-only mapping from ``page`` to a consecutive ``id`` starting at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.pages = MergedTable(spark, path, "page STRING, id BIGINT")

    def extend(self, lines: DataFrame) -> None:
        """Assign ids to new link endpoints in ``lines``, which must have a ``crawled_at`` column.

        Pages are ordered by the date of their first link (nulls first), then by name. The new ids
        are committed atomically, so a rerun never adds a page twice.
        """
        first_seen_df = (
            parse_adjacency_lists(lines)
            .filter("size(targets) > 0")
            .selectExpr(
                "explode(array_append(targets, page)) AS page",
                "date(crawled_at) AS day",
            )
            .groupBy("page")
            .agg(expr("IF(count(day) = count(1), min(day), NULL) AS day"))
        )
        existing_df = self.pages.read()
        new_pages = snapshot(first_seen_df.join(existing_df, "page", "left_anti"))
        if new_pages.rows:
            indexed_df = with_position(new_pages.frame, [], ["day", "page"])
            self.pages.merge(
                indexed_df.selectExpr(
                    "page", f"{existing_df.count() + 1}L + position AS id"
                )
            )
        new_pages.discard()

    def export(self, lines: DataFrame, output_path: str) -> DataFrame:
        """Write each distinct link as tab-separated page ids and an occurrence count.

        Returns:
            The ``src``, ``dst`` and ``weight`` of each edge, with ``src_page`` and ``dst_page``.

        Raises:
            LookupError: If a link references a page that is missing from the dictionary.
        """
        require_paths_absent(self.spark, output_path)
        links = snapshot(
            sum_columns(
                adjacency_lists_to_edges(parse_adjacency_lists(lines)), "src", "dst"
            )
        )
        edges = snapshot(
            build_triplets(
                links.frame, self.pages.read().toDF("vertex_id", "id")
            ).selectExpr(
                "src_id AS src",
                "dst_id AS dst",
                "weight",
                "src AS src_page",
                "dst AS dst_page",
            ),
            unknown=expr("count_if(src IS NULL OR dst IS NULL)"),
        )
        links.discard()
        if edges.metrics["unknown"]:
            raise LookupError(
                f"{edges.metrics['unknown']} links have an end without an id"
            )
        write_lines(edges.frame.select(format_edge_line()), output_path)
        return edges.frame
