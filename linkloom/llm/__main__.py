"""Run a corpus query from the command line: ``python -m linkloom.llm QUERY TABLES OUTPUT``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from linkloom.llm import queries
from linkloom.session import build_session
from linkloom.sources.files import require_paths_absent, write_table
from linkloom.sources.scratch import scratch_scope

_QUERIES = (
    queries.quality_verdicts,
    queries.texts_without_repeated_lines,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.byte_bpe_round_trip,
    queries.token_counts,
    queries.token_file_index,
    queries.source_mix,
    queries.vector_codes,
    queries.hard_negatives,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query over a folder of corpus tables, and write its result as Parquet."""
    parser = ArgumentParser(prog="linkloom.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "tables", help="folder that holds documents.parquet and the like"
        )
        subparser.add_argument("output", help="folder to write")
    args = parser.parse_args(argv)

    spark = build_session("linkloom.llm")
    require_paths_absent(spark, args.output)
    with scratch_scope(spark):
        write_table(args.query(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
