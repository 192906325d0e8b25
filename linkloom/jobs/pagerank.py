"""PageRank jobs for crawled pages: one-shot, checkpointed and incremental."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.jobs.graph_files import read_links
from linkloom.jobs.restarts import save_or_validate_settings
from linkloom.operators.crawl import CRAWLED_PAGE_SCHEMA, newest_crawls
from linkloom.operators.graph.convergence import converged_page_rank
from linkloom.operators.graph.pagerank import (
    LinkGraph,
    RankSettings,
    page_rank,
    rank_step,
    initialize_source_ranks,
)
from linkloom.operators.joins import kept_by_key
from linkloom.sources import files
from linkloom.sources.adjacency_lists import (
    adjacency_lists_to_edges,
    parse_adjacency_lists,
)
from linkloom.sources.merged_table import MergedTable
from linkloom.sources.text import TextFiles, write_pairs

_log = logging.getLogger(__name__)

_ITERATION_SCHEMA = "iteration INT, page STRING, rank DOUBLE"


def rank_pages(
    spark: SparkSession,
    source: TextFiles,
    output_path: str,
    settings: RankSettings = RankSettings(),
    keep_all: bool = False,
) -> DataFrame:
    """Run PageRank on adjacency lists, write ``(page,rank)`` lines and return the ranks."""
    files.require_paths_absent(spark, output_path)
    ranks = page_rank(read_links(spark, source), settings=settings, keep_all=keep_all)
    page_ranks = ranks.selectExpr("vertex_id AS page", "rank")
    write_pairs(page_ranks, "page", "rank", output_path)
    return page_ranks


class CheckpointedPageRank:
    """PageRank that checkpoints every iteration and resumes from the last checkpoint on restart.

    Each iteration is written to an ``iteration_N`` table in the checkpoint directory. The final
    result is written to ``ranks`` as text pairs.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        settings: RankSettings = RankSettings(),
    ):
        self.spark = spark
        self.folder = checkpoint_dir
        self.settings = settings

    def finished_iterations(self) -> int:
        """Return the number of consecutive iterations that have been committed."""
        count = 0
        while count < self.settings.iterations and files.is_committed(
            self.spark, self._path(count + 1)
        ):
            count += 1
        return count

    def run(self, links: DataFrame, stop_after: int | None = None) -> None:
        """Run the remaining iterations, up to iteration ``stop_after`` if given.

        Raises:
            SettingsMismatchError: If the checkpoint directory was created with different settings.
        """
        save_or_validate_settings(self.spark, self.folder, asdict(self.settings))
        num_completed = self.finished_iterations()
        last_iteration = self.settings.iterations
        if stop_after is not None:
            last_iteration = min(last_iteration, stop_after)
        if num_completed < last_iteration:
            self._iterate(LinkGraph.build(links), num_completed, last_iteration)
        ranks_path = f"{self.folder}/ranks"
        if (
            last_iteration == self.settings.iterations
            and files.prepare_output_if_needed(self.spark, ranks_path)
        ):
            write_pairs(self.ranks(last_iteration), "page", "rank", ranks_path)

    def ranks(self, *iterations: int) -> DataFrame:
        """Read the checkpointed ``page`` and ``rank`` for the given completed iterations."""
        return self.spark.read.schema(_ITERATION_SCHEMA).parquet(
            *map(self._path, iterations)
        )

    def report(self) -> DataFrame:
        """Return the ``pages`` count, ``total_rank`` and ``max_rank`` per completed ``iteration``."""
        iterations = range(1, self.finished_iterations() + 1)
        iterations_df = self.spark.range(
            iterations.start, iterations.stop, numPartitions=1
        )
        return (
            self.ranks(*iterations)
            .unionByName(
                iterations_df.selectExpr("int(id) iteration"), allowMissingColumns=True
            )
            .groupBy("iteration")
            .agg(
                expr("count(rank) AS pages"),
                expr("nvl(sum(rank), 0) AS total_rank"),
                expr("nvl(max(rank), 0) AS max_rank"),
            )
        )

    def _path(self, iteration: int) -> str:
        return f"{self.folder}/iteration_{iteration}"

    def _iterate(
        self, graph: LinkGraph, num_completed: int, last_iteration: int
    ) -> None:
        pages = graph.vertices.frame.selectExpr("number AS src", "vertex_id AS page")
        state = (
            self.ranks(num_completed).join(pages, "page")
            if num_completed
            else initialize_source_ranks(graph)
        )
        with rank_step(graph, self.settings, None) as step, kept_by_key(
            pages, "src"
        ) as page_names:
            for iteration in range(num_completed + 1, last_iteration + 1):
                ranks = step(state.select("src", "rank")).join(page_names, "src")
                files.archive_incomplete_output(self.spark, self._path(iteration))
                state = files.write_table(
                    ranks.selectExpr(
                        f"{iteration} AS iteration", "src", "page", "rank"
                    ),
                    self._path(iteration),
                )
                _log.info("stored iteration %d", iteration)


class CrawlIndex:
    """Persistent tables of each crawled page's latest adjacency list and the derived ranks."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self.pages = MergedTable(
            spark, f"{index_dir}/pages", CRAWLED_PAGE_SCHEMA, newest_crawls
        )
        self.ranks = MergedTable(
            spark, f"{index_dir}/ranks", "page STRING, rank DOUBLE"
        )

    def merge(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of ``line_id``, ``crawled_at`` and ``line``, keeping the latest crawls.

        Pass an increasing ``batch_id`` so that a replayed batch does not inflate the crawl count.
        """
        self.pages.merge(
            parse_adjacency_lists(lines).selectExpr("*", "1L AS crawls"), batch_id
        )

    def refresh_ranks(self, tolerance: float = 0.001) -> DataFrame:
        """Recompute the ranks, warm-starting from the stored ones and removing unlinked pages."""
        previous_ranks = self.ranks.read().withColumnRenamed("page", "vertex_id")
        ranks = converged_page_rank(
            adjacency_lists_to_edges(self.pages.read()), previous_ranks, tolerance
        )
        self.ranks.replace(ranks.withColumnRenamed("vertex_id", "page"))
        return self.ranks.read()
