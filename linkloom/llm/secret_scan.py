"""Incrementally scan all file versions for credentials, once per distinct content and rule.

Each version's text is content-addressed by its SHA-256 hash, ``blob``. The scan store is a
directory that records the (blob, rule version) pairs already scanned and the spans found. Each run
scans only the missing pairs, appends them as a new batch, and joins the findings back to every
path. The store contains offsets only, never the secrets themselves. Everything runs in the JVM.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    isnull,
    length,
    lit,
    nvl,
    raise_error,
    regexp_extract,
    sha2,
    struct,
    transform,
    when,
)

from linkloom.llm.corpus import releasing_shuffles, text_or_empty
from linkloom.llm.expressions import regex_matches, sort_array_by
from linkloom.operators.joins import lookup_join
from linkloom.sources import files
from linkloom.sources.scratch import observe_metrics, snapshot
from linkloom.sources.tables import create_literal_table

_SCAN_ENTRY_SCHEMA = "blob STRING, rule_version STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex rule that reports matches whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that editing a rule triggers a rescan."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: Column) -> Column:
        """Return ``kind``, ``start`` and ``end`` for each full match that meets ``min_length``."""

        def meets_min_length(match: Column) -> Column:
            value = match["value"]
            secret = (
                regexp_extract(value, self.pattern, self.group) if self.group else value
            )
            return length(secret) >= self.min_length

        def to_span(match: Column) -> Column:
            start = match["start"].alias("start")
            end = match["end"].alias("end")
            return struct(lit(self.kind).alias("kind"), start, end)

        return transform(
            F.filter(regex_matches(text, self.pattern), meets_min_length), to_span
        )


# Assignments to credential-like names, AWS access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials that have a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


def _content_hash() -> Column:
    return sha2(text_or_empty(), 256).alias("blob")


@dataclass(frozen=True)
class SecretScanStore:
    """Scan results persisted under ``path`` and filtered to the current ``rules``.

    A batch is visible only after its write commits, so an interrupted run is safe to retry. Entries
    for rules that have since been changed or removed are ignored.
    """

    spark: SparkSession
    path: str
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES

    def entries(self) -> DataFrame:
        """Read the stored ``spans`` for each scanned ``blob`` and current ``rule_version``."""
        batch_dirs = [
            f"{self.path}/{name}"
            for name in files.list_directory(self.spark, self.path)
        ]
        committed_dirs = [
            batch_dir
            for batch_dir in batch_dirs
            if files.is_committed(self.spark, batch_dir)
        ]
        if not committed_dirs:
            return create_literal_table(self.spark, [], _SCAN_ENTRY_SCHEMA)
        is_current_rule = col("rule_version").isin(
            [rule.version for rule in self.rules]
        )
        return (
            self.spark.read.schema(_SCAN_ENTRY_SCHEMA)
            .parquet(*committed_dirs)
            .filter(is_current_rule)
        )

    def scan(self, versions: DataFrame) -> int:
        """Scan the (``text``, rule) pairs missing from the store and return the number scanned."""

        def build_entry_if_unscanned(rule_index: int, rule: SecretRule) -> Column:
            version = lit(rule.version)
            spans = rule.spans(col("text"))
            is_unscanned = isnull("seen") | ~col("seen")[rule_index]
            return when(
                is_unscanned,
                struct(version.alias("rule_version"), spans.alias("spans")),
            )

        entries = array_compact(
            array(*starmap(build_entry_if_unscanned, enumerate(self.rules)))
        )
        with releasing_shuffles(self.spark):
            pending_blobs = self._unfinished(versions).dropDuplicates(["blob"])
            batch, observation = observe_metrics(
                pending_blobs.select("blob", inline(entries))
            )
            files.writer_with_success_marker(batch).parquet(
                f"{self.path}/batch-{uuid.uuid4().hex}"
            )
        return observation.get["rows"]

    def findings(self, versions: DataFrame, *id_cols: str) -> DataFrame:
        """Return ``id_cols``, ``blob`` and ``spans`` for each row of already scanned ``versions``.

        ``id_cols`` can be a document id, or a path and a revision; null and duplicate ids are
        allowed. Span offsets are in code points, and spans are sorted by start, then by rule order.
        Null or empty text yields no spans, and long texts are not truncated. Extra columns are
        ignored, and empty input produces an empty result. The query fails if a text has not been
        scanned with every rule, since it could still contain secrets.
        """
        kinds = lit([rule.kind for rule in self.rules])
        sorted_spans = sort_array_by(
            flatten(collect_set("spans")),
            lambda span: struct(span["start"], array_position(kinds, span["kind"])),
        )
        spans_by_blob = (
            self.entries()
            .filter("size(spans) > 0")
            .groupBy("blob")
            .agg(sorted_spans.alias("spans"))
        )
        scanned_blobs = (
            self._progress()
            .filter("finished")
            .select("blob")
            .join(spans_by_blob, "blob", "left")
        )
        scanned_blobs = snapshot(
            scanned_blobs.withColumn("spans", nvl("spans", array()))
        ).frame
        version_hashes = snapshot(
            versions.select(struct(*id_cols).alias("path"), _content_hash())
        ).frame
        unscanned_error = raise_error(concat(lit("scan this blob first: "), "blob"))
        return lookup_join(version_hashes, scanned_blobs, "blob", "left").select(
            "path.*", "blob", coalesce("spans", unscanned_error).alias("spans")
        )

    def _progress(self) -> DataFrame:
        """Return each stored ``blob`` with per-rule ``seen`` flags and a ``finished`` flag."""
        seen_flags = array(
            *(bool_or(col("rule_version") == rule.version) for rule in self.rules)
        )
        blob_status = self.entries().groupBy("blob").agg(seen_flags.alias("seen"))
        return blob_status.withColumn("finished", array_min("seen"))

    def _unfinished(self, versions: DataFrame) -> DataFrame:
        """Return texts not yet scanned with every rule. Only hashes are joined with the store."""
        texts = versions.select(_content_hash(), text_or_empty().alias("text"))
        if not self.entries().inputFiles():
            return texts.withColumn("seen", lit(None).cast("ARRAY<BOOLEAN>"))
        blob_status = (
            texts.select("blob").distinct().join(self._progress(), "blob", "left")
        )
        return lookup_join(
            texts, snapshot(blob_status.filter("finished IS NOT TRUE")).frame, "blob"
        )
