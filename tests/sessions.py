"""Spark sessions for tests, and a runner that executes queries concurrently with other tests."""

import traceback
from concurrent.futures import ThreadPoolExecutor

from linkloom.session import build_session
from linkloom.sources.scratch import scratch_scope
from tests.support import LARGE_DATA_SETTINGS, TableSet

# This zone's DST transition on 10 March 2024 exposes any dependence on the session time zone.
DST_TIME_ZONE_SETTINGS = {"spark.sql.session.timeZone": "America/New_York"}

# On tiny inputs the optimising JIT compiler uses as much CPU time as the entire workload.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_session():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
    }
    spark = build_session("linkloom-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def open_tables(spark, folders):
    """Return a TableSet per named folder. The "awkward" set uses large-data and DST settings."""
    large_data_session = spark.newSession()
    for key, value in (LARGE_DATA_SETTINGS | DST_TIME_ZONE_SETTINGS).items():
        large_data_session.conf.set(key, value)
    sessions = {"awkward": large_data_session}
    return {
        name: TableSet(sessions.get(name, spark), folder)
        for name, folder in folders.items()
    }


def answer_all(cases, folders):
    """Run each query on its table set and return its rows, or its traceback on failure.

    Queries run concurrently because a single query leaves cores idle.
    """
    table_sets = open_tables(start_session(), folders)

    def run_query(query, name):
        try:
            with scratch_scope(table_sets[name].spark):
                return table_sets[name].run(query).collect()
        except Exception:
            return traceback.format_exc()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(zip(cases, pool.map(run_query, *zip(*cases))))
