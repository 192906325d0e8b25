"""Tests for the memory and shuffle cleanup helpers shared by the corpus operators."""

from contextlib import ExitStack

import pytest

from linkloom.llm import corpus

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_native_memory_is_trimmed_on_linux(spark):
    if spark._jvm.System.getProperty("os.name") != "Linux":
        pytest.skip("only Linux JVMs are sure to have the command")
    assert corpus.trim_native_memory(spark)


def test_trim_is_skipped_when_jvm_command_is_unavailable(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_JVM_COMMANDS", "com.sun.management:type=Missing")
    assert not corpus.trim_native_memory(spark)


def test_releasing_shuffles_trims_native_memory_on_exit(spark, monkeypatch):
    trim_calls = []
    monkeypatch.setattr(corpus, "trim_native_memory", trim_calls.append)
    with corpus.releasing_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true" and not trim_calls
    assert trim_calls == [spark]


def test_releasing_shuffles_restores_config_on_error(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with pytest.raises(KeyError), corpus.releasing_shuffles(spark):
        raise KeyError
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_value


def test_overlapping_contexts_restore_config_after_last_exit(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(corpus.releasing_shuffles(spark))
        second.enter_context(corpus.releasing_shuffles(spark))
        first.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_value
