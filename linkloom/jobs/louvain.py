"""Multi-level Louvain on edge-list files, checkpointing every level so that a run can resume."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from fractions import Fraction
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.communities import format_edge, format_vertex_state
from linkloom.jobs.graph_files import read_edges
from linkloom.jobs.restarts import save_or_validate_settings
from linkloom.operators.graph import louvain
from linkloom.operators.graph.local_moving import LouvainSettings
from linkloom.operators.graph.louvain import ComputedLevel, Level
from linkloom.operators.graph.weighted_graph import WeightedGraph
from linkloom.sources import files
from linkloom.sources.edge_lists import format_edge_line
from linkloom.sources.tables import create_literal_table
from linkloom.sources.text import TextFiles, write_lines, write_pairs

# Schemas of each level's tables, in write order. Modularity is stored as an exact fraction so that
# a resumed run makes the same decisions as an uninterrupted one.
_LEVEL_SCHEMAS = {
    "vertices": (
        "vertex_id BIGINT, community BIGINT, sigma_tot BIGINT, internal_weight BIGINT, "
        "node_weight BIGINT"
    ),
    "edges": "src BIGINT, dst BIGINT, weight BIGINT",
    "summary": "modularity STRING, passes INT, vertices BIGINT, communities BIGINT",
}


def write_history(levels: Sequence[Level], path: str) -> DataFrame:
    """Write one file with a ``(level,modularity)`` line per level, and return the full history."""
    history = louvain.history(levels)
    write_pairs(history, "level", "modularity", path)
    return history


def run_single_level(
    graph: WeightedGraph, summary_path: str, initial_labels: DataFrame | None = None
) -> ComputedLevel:
    """Run local moving once, and write its ``modularity`` and ``passes`` to ``summary_path``."""
    files.require_paths_absent(graph.edges.frame.sparkSession, summary_path)
    level = louvain.run_level(graph, start=initial_labels)
    files.write_table(louvain.history([level]), summary_path)
    return level


def write_levels_as_text(
    spark: SparkSession,
    source: TextFiles,
    output: str,
    settings: LouvainSettings = LouvainSettings(),
) -> DataFrame:
    """Run Louvain on an edge list, and write every level as human-readable text.

    ``level_N_vertices`` contains ``(vertex,{state})`` lines, ``level_N_edges`` one
    ``Edge(a,b,weight)`` line per edge excluding self-loops, and ``qvalues`` the modularity of each
    level.

    Returns:
        A scan of the vertex and edge directories: each ``line`` with its ``level`` and ``kind``.
    """
    files.require_paths_absent(spark, output)
    levels, line_dfs = [], []
    for level in louvain.run_levels(
        WeightedGraph.build(read_edges(spark, source)), settings
    ):
        levels.append(level)
        vertex_dir, edge_dir = (
            f"{output}/level_{level.number}_{n}" for n in ("vertices", "edges")
        )
        states = level.states().withColumn("state", format_vertex_state())
        write_pairs(states, "vertex_id", "state", vertex_dir)
        write_lines(
            level.edges.filter("src != dst").select(format_edge().alias("line")),
            edge_dir,
        )
        for kind, path in (("vertex", vertex_dir), ("edge", edge_dir)):
            lines = TextFiles(path).read(spark)
            line_dfs.append(
                lines.selectExpr(
                    f"{level.number} AS level", f"'{kind}' AS kind", "line"
                )
            )
    write_history(levels, f"{output}/qvalues")
    return reduce(DataFrame.union, line_dfs)


class LouvainRun:
    """A resumable Louvain run that keeps all of its state in the output directory.

    Each level writes ``level_N_vertices``, ``level_N_edges`` and ``level_N_summary``, and is
    finished only when all three are committed. On completion, the run also writes ``communities``
    (the best community of each original vertex) and ``qvalues`` (the modularity of each level).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: LouvainSettings = LouvainSettings(),
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def run(
        self, source: TextFiles | None = None, stop_after_level: int | None = None
    ) -> None:
        """Start or resume the run. ``source`` is read only if no level is finished.

        Raises:
            SettingsMismatchError: If the existing run was started with different settings.
        """
        levels = self.finished_levels()
        if source is None and not levels:
            raise FileNotFoundError(
                f"no finished level in {self.folder}, and no input was given"
            )
        save_or_validate_settings(self.spark, self.folder, asdict(self.settings))
        if louvain.needs_another_level(levels, self.settings):
            if stop_after_level is not None and stop_after_level < len(levels):
                return
            graph = louvain.graph_after(levels[-1]) if levels else self._load(source)
            for level in louvain.run_levels(graph, self.settings, finished=levels):
                self._save(level)
                levels.append(level)
                if level.number == stop_after_level:
                    return
        if files.prepare_output_if_needed(self.spark, f"{self.folder}/communities"):
            files.write_table(
                louvain.best_communities(levels), f"{self.folder}/communities"
            )
        if files.prepare_output_if_needed(self.spark, f"{self.folder}/qvalues"):
            write_history(levels, f"{self.folder}/qvalues")

    def finished_levels(self) -> list[Level]:
        """Return the fully committed levels in order, starting from level 0."""
        return [
            self._restore(level_number) for level_number in self._finished_numbers()
        ]

    def states(self) -> DataFrame:
        """Return the saved vertex states of every finished ``level``."""
        level_dfs = (
            self._read(level_number, "vertices").selectExpr(
                f"{level_number} AS level", "*"
            )
            for level_number in self._finished_numbers()
        )
        return reduce(DataFrame.unionByName, level_dfs)

    def communities(self) -> DataFrame:
        """Return the community label of each original vertex. Requires a completed run."""
        schema = "vertex_id BIGINT, community BIGINT"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/communities")

    def export_states(self, level_number: int, output: str) -> None:
        """Write a level's vertices as human-readable ``(vertex_id,{state})`` lines."""
        states = self._read(level_number, "vertices").withColumn(
            "state", format_vertex_state()
        )
        write_pairs(states, "vertex_id", "state", output)

    def export_edges(self, level_number: int, output: str) -> None:
        """Write a level's edges as a weighted edge list that can be reloaded."""
        write_lines(
            self._read(level_number, "edges").select(format_edge_line()), output
        )

    def _load(self, source: TextFiles) -> WeightedGraph:
        return WeightedGraph.build(read_edges(self.spark, source))

    def _path(self, level_number: int, table: str) -> str:
        return f"{self.folder}/level_{level_number}_{table}"

    def _read(self, level_number: int, table: str) -> DataFrame:
        return self.spark.read.schema(_LEVEL_SCHEMAS[table]).parquet(
            self._path(level_number, table)
        )

    def _finished_numbers(self) -> list[int]:
        def is_level_committed(level_number: int) -> bool:
            paths = (self._path(level_number, table) for table in _LEVEL_SCHEMAS)
            return all(files.is_committed(self.spark, path) for path in paths)

        return list(takewhile(is_level_committed, count()))

    def _save(self, level: ComputedLevel) -> None:
        summary = (
            str(level.modularity),
            level.passes,
            level.vertices,
            level.communities,
        )
        tables = {
            "vertices": level.states(),
            "edges": level.edges,
            "summary": create_literal_table(
                self.spark, [summary], _LEVEL_SCHEMAS["summary"]
            ),
        }
        for name in tables:
            files.archive_incomplete_output(self.spark, self._path(level.number, name))
        for name, df in tables.items():
            files.writer_with_success_marker(df).parquet(self._path(level.number, name))

    def _restore(self, level_number: int) -> Level:
        summary = self._read(level_number, "summary").first()
        return Level(
            number=level_number,
            labels=self._read(level_number, "vertices").select(
                "vertex_id", "community"
            ),
            edges=self._read(level_number, "edges"),
            modularity=Fraction(summary.modularity),
            passes=summary.passes,
            vertices=summary.vertices,
            communities=summary.communities,
        )
