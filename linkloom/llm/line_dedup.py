"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

A line's id is a 63-bit hash. A unique line cannot be part of a repeat, so only contiguous spans of
repeated lines are indexed, and only the earliest of any identical spans. The full texts are
shuffled once, to join them with the line numbers to delete. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    dense_rank,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    nvl,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linkloom.llm.corpus import pack_row, releasing_shuffles
from linkloom.llm.expressions import bind
from linkloom.llm.suffix_array import (
    find_later_occurrences,
    count_maximal_repeats,
    numbered,
    build_suffix_array,
)
from linkloom.operators.joins import lookup_join
from linkloom.sources.scratch import snapshot

NON_BLANK_PATTERN = r"\S"


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def _find_repeated_line_sequences(
    docs: DataFrame, min_lines: int, long_line_chars: int
) -> DataFrame:
    """Return the ``symbols`` of each span of repeated lines, and the line number of each symbol.

    A long line is encoded as ``min_lines`` symbols, so a single minimum length enforces both the
    ``min_lines`` and the ``long_line_chars`` thresholds.
    """
    lines = snapshot(
        docs.select(_document_key(), "text")
        .select("doc", posexplode(split("text", "\n")).alias("line", "content"))
        .filter(col("content").rlike(NON_BLANK_PATTERN))
        .select(
            "doc",
            "line",
            xxhash64("content").alias("line_id"),
            (length("content") >= long_line_chars).alias("is_long"),
        )
        .withColumn(
            "place", dense_rank().over(Window.partitionBy("doc").orderBy("line"))
        )
    )
    repeated_ids = snapshot(
        lines.frame.groupBy("line_id").count().filter("count > 1").select("line_id")
    )
    span_id = col("place") - dense_rank().over(
        Window.partitionBy("doc").orderBy("line")
    )
    spans = snapshot(
        lines.frame.join(repeated_ids.frame, "line_id", "left_semi")
        .withColumn("stretch", span_id)
        .withColumn("part", expr(f"explode(sequence(1, IF(is_long, {min_lines}, 1)))"))
        .withColumn("symbol", expr("shiftrightunsigned(xxhash64(line_id, part), 1)"))
        .groupBy("doc", "stretch")
        .agg(expr("sort_array(collect_set(struct(line, part, symbol))) AS spelled"))
        .filter(size("spelled") >= min_lines)
        .selectExpr("doc", "spelled.line AS lines", "spelled.symbol AS symbols")
    )
    lines.discard()
    repeated_ids.discard()
    return spans.frame


def _get_covered_offsets(repeats: DataFrame) -> DataFrame:
    """Merge each sequence's overlapping repeat intervals and list the offsets they cover."""
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    prev_max_end = F.max("end").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("end", expr("offset + length"))
        .withColumn("start", greatest("offset", prev_max_end))
        .filter("start < end")
        .groupBy("sequence")
        .agg(
            expr("flatten(collect_list(sequence(int(start), int(end) - 1))) AS covered")
        )
    )


def _summarize_repeats(
    spans: DataFrame, sequences: DataFrame, suffixes: DataFrame
) -> DataFrame:
    """Return the number of ``repeats`` and the ``longest`` length for each span of a ``doc``.

    A span that has an exact duplicate counts as a single repeat of its full length.
    """
    repeat_stats = sequences.join(
        count_maximal_repeats(suffixes), "sequence", "left"
    ).selectExpr(
        "xxhash64(symbols) AS spelling",
        "IF(copies > 1, 1, repeats) AS repeats",
        "IF(copies > 1, size(symbols), longest) AS longest",
    )
    span_hashes = spans.selectExpr("doc", "xxhash64(symbols) AS spelling")
    return lookup_join(span_hashes, snapshot(repeat_stats).frame, "spelling").drop(
        "spelling"
    )


def _find_lines_to_delete(
    docs: DataFrame, min_lines: int, long_line_chars: int, report_runs: bool
) -> DataFrame:
    """Return the ``deleted`` line numbers, if any, of each ``doc`` with deletions or run stats."""
    spans = _find_repeated_line_sequences(docs, min_lines, long_line_chars)
    first_occurrences = (
        spans.groupBy("symbols")
        .agg(expr("min(struct(doc, lines)) AS origin"), expr("count(1) AS copies"))
        .selectExpr("symbols", "copies", "origin.*", "origin.lines[0] AS first_line")
    )
    sequences = snapshot(
        numbered(first_occurrences, "sequence", "doc", "first_line")
    ).frame
    suffixes = build_suffix_array(sequences).frame

    covered_offsets = _get_covered_offsets(find_later_occurrences(suffixes, min_lines))
    retained_lines = sequences.join(covered_offsets, "sequence", "left").selectExpr(
        "doc",
        "array_except(lines, transform(nvl(covered, array()), i -> lines[i])) AS spared",
    )
    deleted_sql = (
        "array_except(flatten(collect_list(lines)), flatten(collect_list(spared)))"
    )
    combined = spans.select("doc", "lines").unionByName(
        retained_lines, allowMissingColumns=True
    )
    agg_exprs = [f"nullif({deleted_sql}, array()) AS deleted"]
    if report_runs:
        combined = combined.unionByName(
            _summarize_repeats(spans, sequences, suffixes), allowMissingColumns=True
        )
        agg_exprs += ["sum(repeats) AS n_repeated_runs", "max(longest) AS longest_run"]
    changes = combined.groupBy("doc").agg(*map(expr, agg_exprs))
    return snapshot(changes.dropna("all", subset=changes.columns[1:])).frame


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    long_line_chars: int = 100,
    report_runs: bool = False,
) -> DataFrame:
    """Remove repeated lines from each row's ``text``, and add or overwrite ``n_deleted_lines``.

    A run of lines is deleted if the same run starts earlier in the corpus, in the same document or
    another. By default a single line counts as a run. Runs shorter than ``min_lines`` are kept
    unless they contain a line of at least ``long_line_chars`` characters. Runs do not cross document
    boundaries. Blank lines are ignored when matching and always kept, as are null and empty texts.

    Documents are ordered by ``doc_id``, nulls first, and then by text hash. Rows with the same id
    and text are treated as one document and get the same result. Long texts are not truncated,
    other columns pass through unchanged, and empty input gives an empty result.

    Args:
        report_runs: Add ``n_repeated_runs`` and ``longest_run``, computed over the maximal runs
            that also occur elsewhere, whether earlier or later. These distinguish copied passages
            from scattered boilerplate.
    """
    if min_lines < 1 or report_runs and min_lines > 1:
        raise ValueError("min_lines must be at least 1, and exactly 1 to report runs")
    with releasing_shuffles(docs.sparkSession):
        deletions = _find_lines_to_delete(docs, min_lines, long_line_chars, report_runs)

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "deleted")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    deduplicated_text = bind(split("row.text", "\n"), join_retained_lines)
    row = (
        col("row")
        .withField(
            "text",
            when(isnull("deleted"), col("row.text")).otherwise(deduplicated_text),
        )
        .withField("n_deleted_lines", expr("bigint(nvl(array_size(deleted), 0))"))
    )
    for col_name in deletions.columns[2:]:
        row = row.withField(col_name, nvl(col_name, lit(0)))
    # Force a sort-merge join: the deletion lists grow with the corpus, but compress so well that
    # the planner would broadcast them.
    joined = docs.select(pack_row(), _document_key()).join(
        deletions.hint("merge"), "doc", "left"
    )
    return joined.select(inline(array(row)))
