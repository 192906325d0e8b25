"""Fixtures for the shared Spark session and the datasets that queries are tested against."""

import multiprocessing
import os
from pathlib import Path

import pytest

from linkloom.operators.graph.blocks import BLOCK_MIN_ARCS_KEY
from linkloom.operators.graph.iteration import CachedArcs
from linkloom.operators.joins import HOT_KEY_ROWS_KEY, HotKeys
from linkloom.sources.scratch import scratch_scope
from tests import awkward_tables, sessions
from tests.support import LARGE_DATA_SETTINGS, TableSet, session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.001", help="folder of tables under TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def session():
    return sessions.start_session()


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def passes(monkeypatch):
    """Record the arc count of each pass over cached arcs."""
    arc_counts = []
    original_with_source = CachedArcs.with_source

    def spy_with_source(arcs, state):
        arc_counts.append(arcs.arc_count)
        return original_with_source(arcs, state)

    monkeypatch.setattr(CachedArcs, "with_source", spy_with_source)
    return arc_counts


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Disable broadcast joins and record the join key of every lookup that needs a shuffle."""
    join_keys, original_scatter = [], HotKeys.scatter

    def spy_scatter(hot_keys, df, key):
        join_keys.append(key)
        return original_scatter(hot_keys, df, key)

    monkeypatch.setattr(HotKeys, "scatter", spy_scatter)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield join_keys


@pytest.fixture
def in_blocks(spark):
    """Partition a few hundred arcs into several blocks, treating high-degree vertices as hubs."""
    with session_settings(spark, {BLOCK_MIN_ARCS_KEY: "150", HOT_KEY_ROWS_KEY: "9"}):
        yield


@pytest.fixture(scope="session")
def folders(request, session, tmp_path_factory):
    """Return the directories of the sample, edge-case and empty datasets."""
    temp_dirs = {name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")}
    awkward_tables.write(temp_dirs["awkward"], awkward_tables.ROWS_BY_TABLE)
    awkward_tables.write(temp_dirs["empty"], {})
    return temp_dirs | {
        "sample": Path(os.environ["TEST_DATA_DIR"], request.config.option.sample)
    }


@pytest.fixture(scope="session")
def sample(session, folders):
    return TableSet(session, folders["sample"])


@pytest.fixture(scope="session")
def awkward(session, folders):
    return TableSet(session, folders["awkward"])


@pytest.fixture(scope="session")
def table_sets(session, folders):
    return sessions.open_tables(session, folders)


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request, table_sets):
    return table_sets[request.param]


def case_of(item):
    """Return a test's (query, dataset name), or None if it is not parametrized by both."""
    params = item.callspec.params if hasattr(item, "callspec") else {}
    return (
        (params["query"], params["tables"])
        if {"query", "tables"} <= params.keys()
        else None
    )


@pytest.fixture(scope="session", autouse=True)
def answers(request):
    """Start the queries of all selected tests in a subprocess, isolated from monkeypatching."""
    cases = list(dict.fromkeys(filter(None, map(case_of, request.session.items))))
    if not cases:
        yield None
        return
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(
            sessions.answer_all, (cases, request.getfixturevalue("folders"))
        )


@pytest.fixture
def rows(request, query, tables, answers):
    """Return the result rows for the current test's query and dataset."""
    result = answers.get()[case_of(request.node)]
    if isinstance(result, str):
        pytest.fail(result, pytrace=False)
    return result
