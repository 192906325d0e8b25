"""Predefined queries that run each operator on a full table from a corpus directory."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from linkloom.llm.byte_bpe import ByteBpe
from linkloom.llm.corpus import load_table, resolve_tokenizer_path
from linkloom.llm.decontamination import find_contamination
from linkloom.llm.expressions import sort_array_by
from linkloom.llm.hard_negatives import mine_hard_negatives
from linkloom.llm.line_dedup import delete_repeated_lines
from linkloom.llm.near_duplicates import find_near_duplicates
from linkloom.llm.personal_data import find_personal_data
from linkloom.llm.personal_data_labelers import BASE_KINDS, KINDS
from linkloom.llm.quality import evaluate_quality, build_language_profiles
from linkloom.llm.secret_scan import BASE_RULES, SecretScanStore
from linkloom.llm.source_mixing import assign_cyclic_weights, mix_sources
from linkloom.llm.token_counts import count_tokens
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from linkloom.llm.vector_codes import compress_vectors
from linkloom.operators.joins import lookup_join
from linkloom.sources.scratch import new_scratch_path, snapshot

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
CONTEXT_LIMIT = 4096
SOURCE_WEIGHTS = [1, 2, 3]

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def _span_summary_columns(
    base_spans: Column, spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    """Build columns that count and hash the base spans and list all spans as ``kind:start:end``."""

    def format_spans(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_kind(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    counts = [count_kind(kind).alias(f"n_{kind}") for kind in base_kinds]
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("ARRAY<STRING>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files and read back each document's offset, length and checksum."""
    docs = load_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, path, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_RANKS))
    encoded = tokenizer.encode(load_table(spark, data_dir, "documents"))
    return tokenizer.decode(encoded).select("doc_id", *round_trip_digests())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        load_table(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents into a new scan store and report the secrets found in each."""
    docs = load_table(spark, data_dir, "documents")
    store = SecretScanStore(spark, new_scratch_path(spark, "ledger"))
    store.scan(docs)
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(base_kinds))
    summary_cols = _span_summary_columns(base_spans, col("spans"), base_kinds)
    return store.findings(docs, "doc_id").select("doc_id", *summary_cols)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, sorted by kind and then by position."""
    kind_names = lit([kind.name for kind in KINDS])
    sorted_spans = sort_array_by(
        col("spans"), lambda span: array_position(kind_names, span["kind"])
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])
    summary_cols = _span_summary_columns(
        base_spans, col("spans"), [kind.name for kind in BASE_KINDS]
    )
    pii_df = find_personal_data(load_table(spark, data_dir, "documents"))
    return pii_df.withColumn("spans", sorted_spans).select("doc_id", *summary_cols)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to models trained on them."""
    return classify_urls(load_table(spark, data_dir, "pages"), URL_RULES)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each text, and count the repeated runs."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs, report_runs=True)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against its language profile, built from the same corpus."""
    docs = load_table(spark, data_dir, "documents")
    return evaluate_quality(docs, build_language_profiles(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and identify the one to keep per group."""
    return find_near_duplicates(load_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items contained in each document."""
    docs, benchmark_items = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to four bytes and report the error per vector and per label."""
    compressed = compress_vectors(load_table(spark, data_dir, "embeddings"))
    serialized_codebooks = ",".join(map(str, compressed.codebooks.ravel()))
    # Wrap the label in a struct to make the join null-safe.
    codes = compressed.codes.selectExpr(
        "row.vec_id", "code", "error", "struct(row.label) AS label"
    )
    label_errors = snapshot(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    ).frame
    return lookup_join(codes, label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets for the embeddings whose id is a multiple of ``anchor_every``."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2 and 3, and report how much of each document is used."""
    docs = load_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
