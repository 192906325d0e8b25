"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.text import WHITE_SPACE
from linkloom.jobs import graph_files, records, text, tweets
from linkloom.jobs.louvain import LouvainRun, write_levels_as_text
from linkloom.jobs.memberships import MembershipTable
from linkloom.jobs.page_ids import PageDictionary
from linkloom.jobs.pagerank import CrawlIndex, CheckpointedPageRank, rank_pages
from linkloom.jobs.people import AGES_BY_DECADE_SQL, write_people_report
from linkloom.jobs.restarts import SettingsMismatchError
from linkloom.operators.graph import louvain
from linkloom.operators.graph.hubs import compute_hits
from linkloom.operators.graph.local_moving import LouvainSettings
from linkloom.operators.graph.pagerank import RankSettings
from linkloom.operators.graph.spanning_forest import maximum_spanning_forest
from linkloom.operators.graph.strong_components import strongly_connected_components
from linkloom.operators.records import summarise_integers
from linkloom.operators.sql import query_people
from linkloom.plans.catalog import get_named_queries
from linkloom.session import build_session
from linkloom.sources.edge_lists import format_edge_line
from linkloom.sources.files import require_paths_absent, write_table
from linkloom.sources.json_lines import load_schema, write_records
from linkloom.sources.quarantine import MalformedInputError
from linkloom.sources.scratch import scratch_scope
from linkloom.sources.sequence_files import write_sequence_files
from linkloom.sources.text import TextFiles, write_lines
from linkloom.streaming.catalog import STREAMING_JOBS, open_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]
AddCommand = Callable[..., ArgumentParser]

_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    MalformedInputError,
    SettingsMismatchError,
)


def _run_word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words in text files and write (word,n) lines."""
    text.write_word_counts(spark, args.input, args.output, args.separator)


def _count_blank_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the total and empty lines in text files."""
    return text.count_blank_lines(spark, args.input)


def _drop_blank_lines(spark: SparkSession, args: Namespace) -> None:
    """Copy text files without their empty lines, and report written and dropped line counts."""
    counts = text.drop_blank_lines(spark, args.input, args.output)
    print(
        f"wrote {counts.written_lines} lines and dropped {counts.blank_lines} blank ones"
    )


def _increment_csv(spark: SparkSession, args: Namespace) -> None:
    """Add one to every cell of headerless integer CSV."""
    records.increment_csv(spark, args.input, args.output, args.quarantine, args.strict)


def _increment_table(spark: SparkSession, args: Namespace) -> None:
    """Load headerless integer CSV into named columns, and add one to each."""
    options = args.columns, args.quarantine, args.strict
    records.increment_csv_table(spark, args.input, args.output, *options)


def _compute_mean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the count, sum and truncated mean of an integer column of a Parquet table."""
    return summarise_integers(spark.read.parquet(args.input), args.column, args.by)


def _run_people_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query on a Parquet table of people, registered as the view person."""
    return query_people(spark.read.parquet(args.input), args.request)


def _run_people_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a JSON report on JSON Lines person records, and export them as SequenceFiles."""
    return write_people_report(spark, args.input, args.output, args.request)


def _export_json(spark: SparkSession, args: Namespace) -> None:
    """Write the rows of a Parquet table as JSON Lines."""
    require_paths_absent(spark, args.output)
    write_records(spark.read.parquet(args.input).select(args.columns), args.output)


def _write_pairs(spark: SparkSession, args: Namespace) -> None:
    """Write a text and an integer column of a Parquet table as SequenceFiles."""
    require_paths_absent(spark, args.output)
    write_sequence_files(
        spark.read.parquet(args.input), args.key, args.value, args.output
    )


def _suffix_pairs(spark: SparkSession, args: Namespace) -> None:
    """Write SequenceFiles of text keys and integer values as (key,value) lines."""
    records.suffix_stored_pairs(spark, args.input, args.output, args.suffix)


def _load_links(spark: SparkSession, args: Namespace) -> None:
    """Load adjacency lists into a Parquet table of links."""
    graph_files.load_adjacency_lists(
        spark, args.input, args.output, args.quarantine, args.strict
    )


def _load_edges(spark: SparkSession, args: Namespace) -> None:
    """Load an edge list into a Parquet table of weighted edges."""
    graph_files.load_edge_list(
        spark, args.input, args.output, args.quarantine, args.strict
    )


def _export_backlinks(spark: SparkSession, args: Namespace) -> None:
    """Reverse adjacency lists."""
    graph_files.export_backlinks(graph_files.read_links(spark, args.input), args.output)


def _encode_links(spark: SparkSession, args: Namespace) -> None:
    """Encode a Parquet table of crawled lines as an edge list, extending the page id dictionary."""
    require_paths_absent(spark, args.output)
    lines = spark.read.parquet(args.input)
    dictionary = PageDictionary(spark, args.dictionary)
    dictionary.extend(lines)
    dictionary.export(lines, args.output)


def _run_strong_components(spark: SparkSession, args: Namespace) -> None:
    """Write a table of the strongly connected component of each page in adjacency lists."""
    require_paths_absent(spark, args.output)
    write_table(
        strongly_connected_components(graph_files.read_links(spark, args.input)),
        args.output,
    )


def _run_hits(spark: SparkSession, args: Namespace) -> None:
    """Write a table of the HITS hub and authority scores of each page in adjacency lists."""
    require_paths_absent(spark, args.output)
    links = graph_files.read_links(spark, args.input)
    write_table(compute_hits(links, args.rounds), args.output)


def _run_spanning_forest(spark: SparkSession, args: Namespace) -> None:
    """Reduce an edge list to its maximum spanning forest."""
    require_paths_absent(spark, args.output)
    forest = maximum_spanning_forest(graph_files.read_edges(spark, args.input))
    write_lines(forest.select(format_edge_line()), args.output)


def _run_pagerank(spark: SparkSession, args: Namespace) -> None:
    """Run PageRank on adjacency lists and write (page,rank) lines."""
    settings = RankSettings(args.iterations, args.damping, args.reset)
    if args.restartable:
        job = CheckpointedPageRank(spark, args.output, settings)
        job.run(graph_files.read_links(spark, args.input))
    else:
        rank_pages(spark, args.input, args.output, settings, args.keep_all)


def _run_louvain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect communities in an edge list, checkpointing every level."""
    if not args.resume:
        require_paths_absent(spark, args.output)
    run = LouvainRun(
        spark, args.output, LouvainSettings(args.min_progress, args.allowed_stalls)
    )
    run.run(args.input, args.stop_after_level)
    return louvain.history(run.finished_levels())


def _run_louvain_text(spark: SparkSession, args: Namespace) -> None:
    """Detect communities in an edge list, and write every level as human-readable text."""
    settings = LouvainSettings(args.min_progress, args.allowed_stalls)
    write_levels_as_text(spark, args.input, args.output, settings)


def _export_level(spark: SparkSession, args: Namespace) -> None:
    """Write the vertex states and the edges of a saved Louvain level as text."""
    require_paths_absent(spark, args.output)
    run = LouvainRun(spark, args.input)
    if args.level not in range(len(run.finished_levels())):
        raise FileNotFoundError(f"no finished level {args.level} in {args.input}")
    run.export_states(args.level, f"{args.output}/vertices")
    run.export_edges(args.level, f"{args.output}/edges")


def _run_tweet_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query on JSON Lines files, registered as the view tweet."""
    schema = load_schema(spark, args.schema) if args.schema else None
    return tweets.query_tweets(spark, args.input, args.request, schema)


def _infer_schema(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer and store the nested schema of JSON Lines files."""
    return tweets.infer_and_save_schema(spark, args.input, args.output)


def _ingest_tweets(spark: SparkSession, args: Namespace) -> None:
    """Parse a Parquet table of feed lines into a table of tweets, partitioned by day."""
    tweets.ingest_feed(spark.read.parquet(args.input), args.output, args.quarantine)


def _merge_tweets(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet table of feed lines into a stored archive of tweets."""
    archive = tweets.TweetArchive(spark, args.output)
    if args.start_from:
        archive.start_from(spark.read.parquet(args.start_from))
    archive.merge_feed(spark.read.parquet(args.input))


def _update_groups(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a Parquet table of group changes into a stored table of vertices."""
    memberships = MembershipTable(spark, args.output)
    if args.start_from:
        memberships.start_from(spark.read.parquet(args.start_from))
    return memberships.apply(spark.read.parquet(args.input)).groupBy("outcome").count()


def _refresh_ranks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a Parquet table of crawled lines into a stored crawl, and refresh its ranks."""
    index = CrawlIndex(spark, args.output)
    index.merge(spark.read.parquet(args.input))
    return index.refresh_ranks(args.tolerance).orderBy("rank", ascending=False)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update stored tables from files arriving in a directory."""
    job, stream = open_stream(
        spark, args.job, args.input, args.output, args.vertices, args.files_per_batch
    )
    job.start(stream, args.every).awaitTermination()
    return job.result()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of the standard tables."""
    require_paths_absent(spark, args.save)
    result = get_named_queries()[args.name](spark, args.data_dir)
    return write_table(result, args.save) if args.save else result


def _add_command(
    subparsers: Action,
    name: str,
    command: Command,
    reads: type | None = TextFiles,
    writes: bool = True,
) -> ArgumentParser:
    help_text = inspect.getdoc(command)
    parser = subparsers.add_parser(name, help=help_text, description=help_text)
    parser.set_defaults(command=command)
    if reads:
        parser.add_argument("input", type=reads, help="file, folder or glob to read")
    if writes:
        parser.add_argument("output", help="folder to write")
    return parser


def _add_file_commands(add: AddCommand) -> None:
    add("word-count", _run_word_count).add_argument(
        "--separator", default=WHITE_SPACE, help="regular expression between words"
    )
    add("blank-lines", _count_blank_lines, writes=False)
    add("drop-blank-lines", _drop_blank_lines)
    add("suffix-pairs", _suffix_pairs, reads=str).add_argument("--suffix", default="")
    table_parser = add("increment-table", _increment_table)
    table_parser.add_argument("--columns", nargs="+", required=True)
    for parser in (
        table_parser,
        add("increment-csv", _increment_csv),
        add("load-links", _load_links),
        add("load-edges", _load_edges),
    ):
        parser.add_argument("--quarantine", help="folder for malformed lines")
        parser.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )

    sql_parser = add("tweet-sql", _run_tweet_sql, writes=False)
    sql_parser.add_argument("request", help="SQL text, such as 'SELECT id FROM tweet'")
    sql_parser.add_argument(
        "--schema", help="folder written by infer-schema, to skip inference"
    )
    add("infer-schema", _infer_schema)


def _add_record_commands(add: AddCommand) -> None:
    mean_parser = add("mean", _compute_mean, reads=str, writes=False)
    mean_parser.add_argument("column")
    mean_parser.add_argument("--by", nargs="+", default=[], help="columns to group by")
    add("people-sql", _run_people_sql, reads=str, writes=False).add_argument(
        "request", help="SQL text, such as 'SELECT age_in_two_years(age) FROM person'"
    )
    add("people-report", _run_people_report, reads=str).add_argument(
        "--request",
        default=AGES_BY_DECADE_SQL,
        help="SQL about person; by default, ages by decade",
    )
    add("to-json", _export_json, reads=str).add_argument(
        "--columns", nargs="+", default=["*"]
    )
    pairs_parser = add("store-pairs", _write_pairs, reads=str)
    pairs_parser.add_argument("--key", default="pair_key")
    pairs_parser.add_argument("--value", default="pair_value")


def _add_graph_commands(add: AddCommand) -> None:
    add("backlinks", _export_backlinks)
    add("number-links", _encode_links, reads=str).add_argument(
        "--dictionary",
        required=True,
        help="folder of the page ids, kept from run to run",
    )
    add("strong-components", _run_strong_components)
    add("hubs", _run_hits).add_argument("--rounds", type=int, default=10)
    add("backbone", _run_spanning_forest)

    pagerank_parser = add("pagerank", _run_pagerank)
    pagerank_parser.add_argument(
        "--iterations", type=int, default=RankSettings.iterations
    )
    pagerank_parser.add_argument("--damping", type=float, default=RankSettings.damping)
    pagerank_parser.add_argument("--reset", type=float, default=RankSettings.reset)
    mode = pagerank_parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--keep-all", action="store_true", help="keep pages that nobody links to"
    )
    mode.add_argument(
        "--restartable", action="store_true", help="store every iteration"
    )

    louvain_parser = add("louvain", _run_louvain)
    for parser in (louvain_parser, add("louvain-text", _run_louvain_text)):
        parser.add_argument(
            "--min-progress", type=int, default=LouvainSettings.min_progress
        )
        parser.add_argument(
            "--allowed-stalls", type=int, default=LouvainSettings.allowed_stalls
        )
    louvain_parser.add_argument("--stop-after-level", type=int)
    louvain_parser.add_argument(
        "--resume", action="store_true", help="continue a stopped run"
    )
    add("export-level", _export_level, reads=str).add_argument(
        "--level", type=int, default=0
    )


def _add_table_commands(add: AddCommand) -> None:
    ingest_parser = add("ingest-tweets", _ingest_tweets, reads=str)
    ingest_parser.add_argument(
        "--quarantine", help="folder for lines that hold no tweet"
    )
    for upsert_parser in (
        add("merge-tweets", _merge_tweets, reads=str),
        add("update-groups", _update_groups, reads=str),
    ):
        upsert_parser.add_argument(
            "--start-from", help="Parquet table that fills a new output first"
        )
    refresh_parser = add("refresh-ranks", _refresh_ranks, reads=str)
    refresh_parser.add_argument(
        "--tolerance", type=float, default=0.001, help="relative error of a rank"
    )

    stream_parser = add("stream", _run_stream, reads=str)
    stream_parser.add_argument("--job", required=True, choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; by default, stop when up to date"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--vertices", help="Parquet table of vertex_id and group_id"
    )

    query_parser = add("query", _run_query, reads=None, writes=False)
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", help="folder to write the whole result to, as Parquet"
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler as ``command``."""
    parser = ArgumentParser(
        prog="linkloom", description="Text, record and graph jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    add = partial(_add_command, parser.add_subparsers(required=True, metavar="COMMAND"))
    _add_file_commands(add)
    _add_record_commands(add)
    _add_graph_commands(add)
    _add_table_commands(add)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    spark = build_session(master=args.master)
    try:
        with scratch_scope(spark):
            result = args.command(spark, args)
            if result is not None:
                result.show(args.show, truncate=False)
    except _USER_ERRORS as error:
        print(f"linkloom: {error}", file=sys.stderr)
        return 1
    return 0
