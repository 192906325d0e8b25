"""End-to-end tests for the CLI commands. Malformed input lines are synthetic."""

import json
from collections import Counter

import pytest

from linkloom.cli import main
from linkloom.jobs.page_ids import PageDictionary
from linkloom.jobs.tweets import TweetArchive
from linkloom.plans.groups_sql import UPDATED_GROUPS
from linkloom.plans.tweets_sql import LAST_DELIVERIES, MERGED_ARCHIVE
from linkloom.sources.sequence_files import read_sequence_files, write_sequence_files
from linkloom.sources.tables import SCHEMAS, create_literal_table
from tests.awkward_tables import march_timestamp
from tests.support import (
    as_dict,
    get_file_mtimes,
    collect_rows,
    make_text_file,
    written_lines,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command on the given file content and writes to ``out``."""

    def run_command(command, content, *options):
        return main(
            [
                command,
                make_text_file(tmp_path, content).path,
                f"{tmp_path}/out",
                *options,
            ]
        )

    return run_command


def parse_printed_rows(capsys):
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]]


def test_word_count(run, tmp_path):
    assert run("word-count", "a b  a\n\n \nA b.") == 0
    assert written_lines(tmp_path / "out") == ["(A,1)", "(a,2)", "(b,1)", "(b.,1)"]


def test_blank_lines(spark, tmp_path, capsys):
    assert main(["blank-lines", make_text_file(tmp_path, "a\n\n \n\nb").path]) == 0
    assert parse_printed_rows(capsys) == [["5", "2"]]


def test_drop_blank_lines(run, tmp_path, capsys):
    assert run("drop-blank-lines", "a\n\n \n\na") == 0
    assert written_lines(tmp_path / "out") == [" ", "a", "a"]
    assert capsys.readouterr().out == "wrote 3 lines and dropped 2 blank ones\n"


def test_increment_csv(run, tmp_path):
    content = '\N{BYTE ORDER MARK}1,2\n009,"-1",5\n1.5\n'
    assert run("increment-csv", content, "--quarantine", f"{tmp_path}/bad") == 0
    assert written_lines(tmp_path / "out") == ['"10","0","6"', '"2","3"']
    assert written_lines(tmp_path / "bad") == ["1.5"]


@pytest.mark.parametrize(
    ("command", "content", "table", "malformed"),
    [
        ("load-links", "a:b,b\n \nc:\n:d\n", [("a", "b", 2)], [":d"]),
        (
            "load-edges",
            "1 \t2\n\t\n # note\n1 2 0\n",
            [(1, 2, 1)],
            [" # note", "1 2 0"],
        ),
    ],
)
def test_loaders_quarantine_malformed_lines(
    spark, run, tmp_path, command, content, table, malformed
):
    assert run(command, content, "--quarantine", f"{tmp_path}/bad") == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == table
    assert written_lines(tmp_path / "bad") == malformed


@pytest.mark.parametrize(
    ("command", "good"),
    [("increment-csv", "1,2"), ("load-links", "a:b"), ("load-edges", "1 2")],
)
def test_strict_mode_fails_without_leaving_output(run, tmp_path, capsys, command, good):
    assert run(command, f"{good}\nbroken\n", "--strict") == 1
    assert "1 malformed lines" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
    assert run(command, good, "--strict") == 0


@pytest.mark.parametrize(
    "command",
    [
        "word-count",
        "increment-csv",
        "suffix-pairs",
        "load-edges",
        "pagerank",
        "louvain",
    ],
)
def test_existing_output_is_not_overwritten(run, tmp_path, capsys, command):
    make_text_file(tmp_path / "out", "earlier result")
    mtimes_before = get_file_mtimes(tmp_path / "out")

    assert run(command, "") == 1
    assert "already exists" in capsys.readouterr().err
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_suffix_pairs(spark, tmp_path):
    pairs = create_literal_table(spark, [("a", 21), ("b", 8)], "key STRING, value INT")
    write_sequence_files(pairs, "key", "value", f"{tmp_path}/pairs")

    assert (
        main(["suffix-pairs", f"{tmp_path}/pairs", f"{tmp_path}/out", "--suffix", "%s"])
        == 0
    )
    assert written_lines(tmp_path / "out") == ["(a,21%s)", "(b,8%s)"]


def test_backlinks(run, tmp_path):
    assert run("backlinks", "b:a,c,a\na:a") == 0
    assert written_lines(tmp_path / "out") == ["a:a,b", "c:b"]


def test_pagerank(run, tmp_path):
    assert run("pagerank", "a:b", "--iterations", "1", "--keep-all") == 0
    assert written_lines(tmp_path / "out") == ["(a,0.15)", "(b,1.0)"]


def test_louvain(spark, run, tmp_path, capsys):
    assert (
        run("louvain", "1 2\n3 4\n", "--min-progress", "1", "--allowed-stalls", "1")
        == 0
    )
    assert parse_printed_rows(capsys) == [["0", "0.5", "2", "4", "2"]]
    assert as_dict(spark.read.parquet(f"{tmp_path}/out/communities")) == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
    }


def test_tweet_sql_uses_inferred_schema(run, tmp_path, capsys):
    assert (
        run("infer-schema", '{"id": 9007199254740993, "user": {"lang": "en"}}\n') == 0
    )
    assert parse_printed_rows(capsys) == [["id", "integer"], ["user.lang", "string"]]

    query = "SELECT id, user.lang FROM tweet"
    assert (
        main(
            ["tweet-sql", f"{tmp_path}/input.txt", query, "--schema", f"{tmp_path}/out"]
        )
        == 0
    )
    assert parse_printed_rows(capsys) == [["9007199254740993", "en"]]


def test_stream_resumes_from_checkpoint(spark, tmp_path, capsys):
    for batch_index, expected in enumerate(("2", "4")):
        make_text_file(tmp_path / "inbox", "a a\n", f"{batch_index}.txt")
        assert (
            main(
                [
                    "stream",
                    f"{tmp_path}/inbox",
                    f"{tmp_path}/out",
                    "--job",
                    "word-counts",
                ]
            )
            == 0
        )
        assert parse_printed_rows(capsys) == [["a", expected]]


def test_ingest_and_merge_deduplicate_tweets(spark, awkward, tmp_path):
    feed_path = f"{awkward.folder}/tweet_lines.parquet"
    assert main(["ingest-tweets", feed_path, f"{tmp_path}/table"]) == 0
    assert main(["merge-tweets", feed_path, f"{tmp_path}/archive"]) == 0

    expected = len(awkward.sql(LAST_DELIVERIES))
    assert spark.read.parquet(f"{tmp_path}/table").count() == expected
    assert TweetArchive(spark, f"{tmp_path}/archive").read().count() == expected


def test_update_groups_reports_outcome_counts(spark, awkward, tmp_path, capsys):
    for outcome in ("inserted", "kept"):
        updates_path = f"{awkward.folder}/vertex_updates.parquet"
        assert main(["update-groups", updates_path, f"{tmp_path}/table"]) == 0
        assert parse_printed_rows(capsys) == [[outcome, "7"]]


def test_refresh_ranks_prints_top_pages(spark, tmp_path, capsys):
    create_literal_table(
        spark, [(1, None, "a:a")], SCHEMAS["link_lines"]
    ).write.parquet(f"{tmp_path}/new")
    assert main(["refresh-ranks", f"{tmp_path}/new", f"{tmp_path}/crawl"]) == 0
    [[page, rank]] = parse_printed_rows(capsys)
    assert (page, float(rank)) == ("a", pytest.approx(1.0, rel=1e-6))


def test_query_saves_result_as_parquet(spark, sample, tmp_path):
    assert (
        main(["query", "square_values", sample.folder, "--save", f"{tmp_path}/out"])
        == 0
    )
    assert [(spark.read.parquet(f"{tmp_path}/out").count(),)] == sample.sql(
        "SELECT count(*) FROM kv_pairs"
    )


def test_upserts_can_start_from_an_existing_table(spark, awkward, tmp_path, capsys):
    def upsert(command, updates, base_table):
        updates, base_table = (
            f"{awkward.folder}/{name}.parquet" for name in (updates, base_table)
        )
        assert (
            main(
                [command, updates, f"{tmp_path}/{command}", "--start-from", base_table]
            )
            == 0
        )

    upsert("update-groups", "vertex_updates", "graph_vertices")
    expected_counts = Counter(row[-1] for row in awkward.sql(UPDATED_GROUPS))
    assert {
        outcome: int(n) for outcome, n in parse_printed_rows(capsys)
    } == expected_counts

    for _ in range(2):
        upsert("merge-tweets", "tweet_lines", "tweets")
    archived_tweets = (
        TweetArchive(spark, f"{tmp_path}/merge-tweets")
        .read()
        .select("tweet_id", "origin")
    )
    assert as_dict(archived_tweets) == {
        row[0]: row[-1] for row in awkward.sql(MERGED_ARCHIVE)
    }


def test_export_level_writes_text_files(run, tmp_path):
    assert run("louvain", "1 2\n2 1 2\n") == 0
    assert (
        main(["export-level", f"{tmp_path}/out", f"{tmp_path}/text", "--level", "5"])
        == 1
    )
    assert main(["export-level", f"{tmp_path}/out", f"{tmp_path}/text"]) == 0

    state = "{community:1, communitySigmaTot:6, internalWeight:0, nodeWeight:3}"
    assert written_lines(tmp_path / "text" / "vertices") == [
        f"(1,{state})",
        f"(2,{state})",
    ]
    assert written_lines(tmp_path / "text" / "edges") == ["1\t2\t3"]


@pytest.mark.parametrize(
    ("begun", "other"),
    [
        (["louvain", "1 2", "--resume"], ["--allowed-stalls", "3"]),
        (
            ["pagerank", "a:a", "--restartable", "--iterations", "1"],
            ["--damping", "0.5"],
        ),
    ],
)
def test_restart_rejects_changed_settings(run, capsys, begun, other):
    assert (run(*begun), run(*begun), run(*begun, *other)) == (0, 0, 1)
    assert "was begun with" in capsys.readouterr().err


def test_records_can_be_averaged_queried_and_exported(spark, tmp_path, capsys):
    people_path = f"{tmp_path}/people"
    rows = [(1, "a", 3), (2, "b", 4), (3, "c", None)]
    create_literal_table(spark, rows, SCHEMAS["people"]).write.parquet(people_path)

    assert main(["mean", people_path, "age"]) == 0
    assert parse_printed_rows(capsys) == [["2", "7", "3"]]
    assert (
        main(
            ["people-sql", people_path, "SELECT max(age_in_two_years(age)) FROM person"]
        )
        == 0
    )
    assert parse_printed_rows(capsys) == [["6"]]
    assert main(["to-json", people_path, f"{tmp_path}/json"]) == 0
    assert (
        written_lines(tmp_path / "json")[-1] == '{"person_id":3,"name":"c","age":null}'
    )
    assert (
        main(
            [
                "store-pairs",
                people_path,
                f"{tmp_path}/pairs",
                "--key=name",
                "--value=age",
            ]
        )
        == 0
    )
    assert main(["suffix-pairs", f"{tmp_path}/pairs", f"{tmp_path}/text"]) == 0
    assert written_lines(tmp_path / "text") == ["(a,3)", "(b,4)"]


def assert_rerun_fails(run_job, output_dir):
    """Assert that rerunning the job fails without modifying its existing output."""
    mtimes_before = get_file_mtimes(output_dir)
    assert run_job() == 1
    assert get_file_mtimes(output_dir) == mtimes_before


def test_louvain_text(run, tmp_path):
    content = "1 2 4\n2 1\n3 4 5\n2 3\n4 4\nnot an edge\n"
    assert run("louvain-text", content) == 0

    output_dir = tmp_path / "out"
    assert {path.name for path in output_dir.iterdir()} == {
        "level_0_vertices",
        "level_0_edges",
        "qvalues",
    }
    assert written_lines(output_dir / "level_0_edges") == [
        "Edge(1,2,5)",
        "Edge(2,3,1)",
        "Edge(3,4,5)",
    ]
    assert written_lines(output_dir / "level_0_vertices") == [
        "(1,{community:1, communitySigmaTot:11, internalWeight:0, nodeWeight:5})",
        "(2,{community:1, communitySigmaTot:11, internalWeight:0, nodeWeight:6})",
        "(3,{community:3, communitySigmaTot:13, internalWeight:0, nodeWeight:6})",
        "(4,{community:3, communitySigmaTot:13, internalWeight:2, nodeWeight:5})",
    ]
    (modularity_file,) = (output_dir / "qvalues").glob("part-*")
    assert modularity_file.read_text() == f"(0,{(22 * 24 - 11**2 - 13**2) / 24**2})\n"
    assert_rerun_fails(lambda: run("louvain-text", content), output_dir)


def test_people_report(spark, run, tmp_path):
    people = [
        ("a", 19),
        ("a", 10),
        ("a", 10),
        ("A\n", 12),
        (None, 120),
        ("", -1),
        (None, -2),
    ]
    content = "".join(
        f"{json.dumps({'name': name, 'age': age})}\n" for name, age in people
    )
    assert run("people-report", content) == 0

    assert written_lines(tmp_path / "out/report") == [
        '{"decade":-1,"records":2,"names":1,"mean_age":-1}',
        '{"decade":10,"records":4,"names":2,"mean_age":12}',
        '{"decade":120,"records":1,"names":0,"mean_age":120}',
    ]
    exported = read_sequence_files(spark, f"{tmp_path}/out/records", "name", "age")
    assert Counter(collect_rows(exported)) == Counter(
        row for row in people if row[0] is not None
    )
    assert_rerun_fails(lambda: run("people-report", content), tmp_path / "out")


def test_people_report_runs_custom_query(run, tmp_path):
    query = "SELECT name, age_in_two_years(age) AS later FROM person"
    assert run("people-report", '{"age": 7}', "--request", query) == 0
    assert written_lines(tmp_path / "out/report") == ['{"name":null,"later":9}']


def test_increment_table(run, tmp_path):
    content = '\N{BYTE ORDER MARK}1,"2147483647"\n-5\n1,2,3\na,b\n'
    options = "--columns", "a", "b", "--quarantine", f"{tmp_path}/bad"
    assert run("increment-table", content, *options) == 0
    assert written_lines(tmp_path / "out") == ['"-4",""', '"2","2147483648"']
    assert written_lines(tmp_path / "bad") == ["1,2,3", "a,b"]


def test_page_ids_are_stable_across_crawls_and_reruns(spark, tmp_path):
    def run_number_links(crawl, output):
        paths = f"{tmp_path}/{crawl}", f"{tmp_path}/{output}"
        return main(["number-links", *paths, "--dictionary", f"{tmp_path}/ids"])

    lines = [
        (1, None, "z:y,y"),
        (2, march_timestamp(4), "m:z"),
        (3, march_timestamp(5), "a:m"),
    ]
    for name, rows in (("early", lines[:2]), ("all", lines)):
        create_literal_table(spark, rows, SCHEMAS["link_lines"]).write.parquet(
            f"{tmp_path}/{name}"
        )
    runs = [("early", "first"), ("all", "second"), ("all", "again")]

    assert [run_number_links(*dir_names) for dir_names in runs] == [0, 0, 0]
    assert written_lines(tmp_path / "first") == ["2\t1\t2", "3\t2\t1"]
    assert written_lines(tmp_path / "again") == ["2\t1\t2", "3\t2\t1", "4\t3\t1"]
    page_ids = PageDictionary(spark, f"{tmp_path}/ids").pages.read()
    assert as_dict(page_ids) == {"y": 1, "z": 2, "m": 3, "a": 4}
    assert_rerun_fails(lambda: run_number_links("all", "first"), tmp_path)


def test_graph_structure_commands(spark, tmp_path):
    links_path = make_text_file(tmp_path, "a:b\nb:a\n").path
    assert main(["strong-components", links_path, f"{tmp_path}/parts"]) == 0
    assert main(["hubs", links_path, f"{tmp_path}/hubs", "--rounds", "1"]) == 0
    edges_path = make_text_file(tmp_path, "1 2 3\n2 3 2\n3 1 1\n", "edges.txt").path
    assert main(["backbone", edges_path, f"{tmp_path}/forest"]) == 0

    assert as_dict(spark.read.parquet(f"{tmp_path}/parts")) == {"a": "a", "b": "a"}
    assert as_dict(spark.read.parquet(f"{tmp_path}/hubs")) == {"a": 0.5, "b": 0.5}
    assert written_lines(tmp_path / "forest") == ["1\t2\t3", "2\t3\t2"]
