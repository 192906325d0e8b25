"""Tests for file formats, scratch storage and merged tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from linkloom.jobs.graph_files import read_edges, read_links
from linkloom.jobs.records import increment_csv
from linkloom.jobs.text import drop_blank_lines
from linkloom.jobs.tweets import query_tweets, infer_and_save_schema
from linkloom.operators.records import increment_columns, sum_columns
from linkloom.session import create_small_data_session
from linkloom.sources import files, json_lines
from linkloom.sources.csv import read_csv, write_quoted_csv
from linkloom.sources.merged_table import BUCKET_ROWS_KEY, MergedTable
from linkloom.sources.replay import as_text_files
from linkloom.sources.scratch import new_scratch_path, scratch_scope, snapshot
from linkloom.sources.sequence_files import read_sequence_files, write_sequence_files
from linkloom.sources.tables import create_literal_table
from tests import brute_force
from tests.support import (
    as_dict,
    counted_jobs,
    get_file_mtimes,
    collect_rows,
    session_settings,
    make_text_file,
    written_lines,
)


def test_text_reader_preserves_blank_lines_and_accepts_any_line_ending(spark, tmp_path):
    lines_df = make_text_file(tmp_path, "a\r\n\n b\rlast").read(spark)
    assert collect_rows(lines_df) == [("a",), ("",), (" b",), ("last",)]


@pytest.mark.parametrize(
    "line", ["", "a\rb", "a\nb\n", "\N{BYTE ORDER MARK}a", "\t1\t"]
)
def test_replayed_text_round_trips(spark, line):
    df = create_literal_table(
        spark, [(1, line), (2, line)], "line_id BIGINT, line STRING"
    )
    assert collect_rows(as_text_files(df).read(spark).select("line")) == [
        (line,),
        (line,),
    ]


def test_fixed_schema_csv_is_incremented_and_fully_quoted(spark, tmp_path):
    source = make_text_file(tmp_path, "\N{BYTE ORDER MARK}1,2\n85,7")
    df = read_csv(spark, source.path, "a INT, b INT")
    write_quoted_csv(increment_columns(df), f"{tmp_path}/out")

    assert written_lines(tmp_path / "out") == ['"2","3"', '"86","8"']


def test_quoted_csv_preserves_spaces_commas_and_quotes(spark, tmp_path):
    rows = [(' a "b", c ', "\\")]
    schema = "a STRING, b STRING"
    write_quoted_csv(create_literal_table(spark, rows, schema), f"{tmp_path}/out")
    assert collect_rows(read_csv(spark, f"{tmp_path}/out", schema)) == rows


def test_fixed_schema_csv_fails_on_malformed_value(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(
            spark, make_text_file(tmp_path, "1,1.5").path, "a INT, b INT"
        ).collect()


def test_sequence_files_use_text_and_int_writables(spark, tmp_path):
    valid_rows = [("", 0), ("é 😀\n", -(2**31)), ("k", 7), ("k", 7)]
    pairs_df = create_literal_table(
        spark, [*valid_rows, (None, 1), ("k", None)], "k STRING, v BIGINT"
    )
    write_sequence_files(pairs_df, "k", "v", f"{tmp_path}/pairs")

    header = next((tmp_path / "pairs").glob("part-*")).read_bytes()[:80]
    assert (
        header.startswith(b"SEQ")
        and b"io.Text" in header
        and b"io.IntWritable" in header
    )
    assert (
        collect_rows(read_sequence_files(spark, f"{tmp_path}/pairs", "k", "v"))
        == valid_rows
    )


def test_saved_schema_round_trips(spark, tmp_path):
    lines_df = make_text_file(
        tmp_path, '{"a": {"b": [1]}}\n{"a": {"b": [2.5]}, "rare": true}'
    ).read(spark)
    schema = json_lines.infer_schema(lines_df)
    json_lines.save_schema(spark, schema, f"{tmp_path}/schema")

    assert json_lines.load_schema(spark, f"{tmp_path}/schema") == schema
    assert list(json_lines.iter_leaf_paths(schema)) == [
        ("a.b[]", "double"),
        ("rare", "boolean"),
    ]


def test_reads_json_with_unusual_field_names(spark, tmp_path):
    records = [
        '{"id": 1, "a": 1, "A": {"b": 1, "B": "x"}, "x.y": 2, "`": 3, "": 4}',
        '{"id": 2, "_corrupt_record": 5, "line": 6, "keys": 7}',
    ]
    source = make_text_file(tmp_path, "\n".join(records))
    assert collect_rows(query_tweets(spark, source, "SELECT id FROM tweet")) == [
        (1,),
        (2,),
    ]
    leaves_df = infer_and_save_schema(spark, source, f"{tmp_path}/schema")
    assert sorted(collect_rows(leaves_df)) == sorted(
        brute_force.collect_json_leaves(records)
    )


def test_schema_inference_preserves_big_integers_and_merges_duplicate_paths(
    spark, tmp_path
):
    big_int = "1" * 40
    records = [
        f'{{"long": -{big_int}, "fraction": {big_int}.5, "power": {big_int}e1, "{big_int}": "\\"{big_int}"}}',
        '{"a.b": 1, "a.c": null, "a.d": 1, "a.e": {"f": 1}, "g[]": true, "g": []}',
        '{"a": {"b": "x", "c": 2, "d": 0.5, "e": 1}}',
    ]
    leaves_df = infer_and_save_schema(
        spark, make_text_file(tmp_path, "\n".join(records)), f"{tmp_path}/schema"
    )

    assert as_dict(leaves_df) == {
        **{
            "long": "integer",
            "fraction": "double",
            "power": "double",
            big_int: "string",
        },
        **{
            "a.b": "string",
            "a.c": "integer",
            "a.d": "double",
            "a.e": "string",
            "g[]": "boolean",
        },
    }


def test_schema_inference_scans_typical_feed_once(spark, tmp_path):
    # All records, including the malformed one, are synthetic test data.
    records = [
        "",
        "null",
        '{"cut": ',
        *['{"id": 1, "at": [0.5], "none": null, "a.b": []}'] * 2,
    ]
    records += [f'{{"id": {"9" * 38}, "text": "{"1" * 40}", "user": {{"url": null}}}}']
    source = make_text_file(tmp_path, "\n".join(records))
    with counted_jobs(spark) as jobs:
        leaves_df = infer_and_save_schema(spark, source, f"{tmp_path}/schema")

    assert len(jobs) == 2, "one job infers the schema, and one stores it"
    assert sorted(collect_rows(leaves_df)) == sorted(
        brute_force.collect_json_leaves(records)
    )


@pytest.mark.parametrize(
    "records, expected",
    [
        ([], {}),
        ([f'{{"n": 12, "long": [{"1" * 39}]}}'], {"n": "integer", "long[]": "integer"}),
        ([f'{{"cut": {"1" * 39}', '{"n": 0.5}'], {"n": "double"}),
        (['{"a.b": null, "a": {"b": 1}}'], {"a.b": "integer"}),
        (['{"a[]": true, "a": [null]}'], {"a[]": "boolean"}),
    ],
)
def test_leaf_type_correction_does_not_change_saved_schema(
    spark, tmp_path, records, expected
):
    # All records, including the malformed one, are synthetic test data.
    source = make_text_file(tmp_path, "\n".join(records))
    leaves_df = infer_and_save_schema(spark, source, f"{tmp_path}/schema")

    assert as_dict(leaves_df) == expected
    saved_schema = json_lines.load_schema(spark, f"{tmp_path}/schema")
    assert saved_schema == json_lines.infer_schema(source.read(spark))


def test_replayed_byte_order_mark_does_not_affect_other_lines(spark, tmp_path):
    lines = ["junk", "\N{BYTE ORDER MARK}junk"]
    df = create_literal_table(
        spark, list(enumerate(lines)), "line_id BIGINT, line STRING"
    )
    source = as_text_files(df)
    read_edges(spark, source, f"{tmp_path}/edges")
    read_links(spark, source, f"{tmp_path}/links")
    drop_blank_lines(spark, source, f"{tmp_path}/text")
    increment_csv(spark, source, f"{tmp_path}/unused", f"{tmp_path}/csv")

    for name in ("edges", "links", "text", "csv"):
        assert written_lines(tmp_path / name) == lines


def get_snapshot_dir(saved_snapshot):
    return Path(urlparse(saved_snapshot.frame.inputFiles()[0]).path).parent


def test_snapshot_collects_metrics_and_can_be_discarded(spark):
    saved_snapshot = snapshot(spark.range(5), total=F.sum("id"))
    assert (
        saved_snapshot.rows,
        saved_snapshot.metrics["total"],
        saved_snapshot.frame.count(),
    ) == (5, 10, 5)

    saved_snapshot.discard()
    assert not get_snapshot_dir(saved_snapshot).exists()


def test_scratch_scope_deletes_only_snapshots_created_in_scope(spark):
    outer_snapshot = snapshot(spark.range(1))
    with scratch_scope(spark):
        inner_snapshot = snapshot(spark.range(1))

    assert (
        get_snapshot_dir(outer_snapshot).exists()
        and not get_snapshot_dir(inner_snapshot).exists()
    )


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    cluster_session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(cluster_session, "x").startswith("hdfs:///shared/linkloom-")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "x")


def test_local_scratch_path_falls_back_to_temp_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    path = new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
    assert Path(urlparse(path).path).parents[1].is_dir()


class TestMergedTable:
    SCHEMA = "word STRING, n BIGINT"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return MergedTable(
            spark, str(tmp_path), self.SCHEMA, lambda df: sum_columns(df, "word"), 2
        )

    def counts(self, table, **counts):
        return create_literal_table(table.spark, list(counts.items()), self.SCHEMA)

    def test_starts_empty(self, table):
        assert table.read().dtypes == [("word", "string"), ("n", "bigint")]
        assert (collect_rows(table.read()), table.next_batch_id()) == ([], 0)

    def test_batch_replay_is_idempotent(self, table):
        table.merge(self.counts(table, a=1), 0)
        table.merge(self.counts(table, a=2, b=1), 1)
        mtimes_before = get_file_mtimes(table.path)
        table.merge(self.counts(table, a=2, b=1), 1)

        assert as_dict(table.read()) == {"a": 3, "b": 1}
        assert get_file_mtimes(table.path) == mtimes_before

    def test_rejects_reset_batch_ids(self, table):
        table.merge(self.counts(table, a=1), 5)
        with pytest.raises(ValueError, match="is at batch 5"):
            table.merge(self.counts(table, a=1), 0)

    def test_uncommitted_batch_is_ignored_and_can_be_retried(self, table):
        table.merge(self.counts(table, a=1))
        table.merge(self.counts(table, a=100))
        max(Path(table.path).glob("*/_SUCCESS")).unlink()
        assert as_dict(table.read()) == {"a": 1}

        table.merge(self.counts(table, a=2))
        assert as_dict(table.read()) == {"a": 3}

    def test_compaction_preserves_totals_and_state_before_last_batch(self, table):
        for n in (1, 10, 100, 1000):
            table.merge(self.counts(table, a=n, b=1))

        assert as_dict(table.read()) == {"a": 1111, "b": 4}
        assert as_dict(table.read(before=3)) == {"a": 111, "b": 3}
        assert as_dict(table.read(self.counts(table, b=0).select("word"))) == {"b": 4}
        input_dirs = {
            Path(urlparse(uri).path).parent for uri in table.read().inputFiles()
        }
        assert len(input_dirs) <= 2 and table.superseded()
        assert not input_dirs & set(map(Path, table.superseded()))

    def test_replace_drops_existing_keys(self, table):
        table.merge(self.counts(table, a=1))
        table.replace(self.counts(table, b=2))
        assert as_dict(table.read()) == {"b": 2}

    def test_tiered_compaction_of_appended_batches_does_not_rewrite_base(
        self, spark, tmp_path
    ):
        table = MergedTable(spark, str(tmp_path), self.SCHEMA, compact_after=1)
        table.start_from(self.counts(table, a=0))
        for n in range(1, 8):
            table.merge(self.counts(table, a=n))

        assert sorted(collect_rows(table.read())) == [("a", n) for n in range(8)]
        assert sorted(collect_rows(table.read(before=4))) == [
            ("a", n) for n in range(4)
        ]
        dir_prefixes = {
            Path(uri).parent.name.split("-")[0] for uri in table.read().inputFiles()
        }
        assert dir_prefixes == {"base", "tier2", "tier1", "batch"}


def test_list_directory_returns_names_verbatim(spark, tmp_path):
    names = ["a, b", "100%20", "day=3", "two\nlines", " padded ", "#?"]
    for name in names:
        (tmp_path / name).mkdir()

    assert sorted(files.list_directory(spark, str(tmp_path))) == sorted(names)
    assert files.list_directory(spark, f"{tmp_path}/day=3") == []
    assert files.list_directory(spark, f"{tmp_path}/missing") == []


def test_merge_skips_count_when_max_rows_fits_one_bucket(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id BIGINT", bucket_by="id")
    with session_settings(spark, {BUCKET_ROWS_KEY: "50"}):
        with counted_jobs(spark) as jobs:
            table.merge(spark.range(50), max_rows=50)
        table.merge(spark.range(50, 250), max_rows=1000)

    assert len(jobs) == 1
    assert [len(table.read_batch(batch_id).collect()) for batch_id in (0, 1)] == [
        50,
        200,
    ]
    assert len(list(tmp_path.glob("*/hash_range_of_4=*"))) == 4


def test_small_data_session_inherits_config_without_modifying_parent(spark):
    with session_settings(
        spark, {BUCKET_ROWS_KEY: "7", "spark.sql.session.timeZone": "Asia/Tokyo"}
    ):
        conf_before = spark.conf.getAll
        small_session = create_small_data_session(spark)
        assert spark.conf.getAll == conf_before
    snapshot_df = snapshot(spark.range(3)).frame_in(small_session)

    assert small_session.conf.get(BUCKET_ROWS_KEY) == "7"
    assert small_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert small_session.conf.get("spark.sql.codegen.wholeStage") == "false"
    assert snapshot_df.sparkSession is small_session and sorted(
        collect_rows(snapshot_df)
    ) == [(0,), (1,), (2,)]
    assert spark.active().conf.get("spark.sql.codegen.wholeStage") == "true"
