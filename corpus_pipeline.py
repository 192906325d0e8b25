"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one. All but the last return the ``documents``
columns and pass extra columns through unchanged, whatever their names. Every stage processes long
texts without truncation, accepts nulls in any column, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from linkloom.llm.byte_bpe import ByteBpe
from linkloom.llm.corpus import load_table, resolve_tokenizer_path
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.line_dedup import delete_repeated_lines
from linkloom.llm.near_duplicates import (
    drop_original_near_duplicates,
    drop_near_duplicates,
)
from linkloom.llm.quality import QualityRules, drop_low_quality, build_language_profiles
from linkloom.llm.queries import BYTE_RANKS, round_trip_digests
from linkloom.sources.scratch import snapshot


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or do not match their language profile.

    Null and empty texts are dropped, and a null language is treated as a separate language.
    Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, build_language_profiles(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars``, and drop documents that become too short.

    Each line is kept in the document with the smallest id (nulls first), with ties broken by a hash
    of the text. Duplicate rows count as one document and are all kept. Null and empty texts pass
    through unchanged.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    is_modified = col("n_deleted_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
    row = col("others").withField("text", col("text")).withField("n_chars", n_chars)
    has_min_words = col("text").rlike(rf"\A(?:\s*+\S++){{{QualityRules.min_words}}}")
    deduped_df = delete_repeated_lines(packed_df).filter(~is_modified | has_min_words)
    return deduped_df.select(*(row[name].alias(name) for name in docs.columns))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Line deduplication has already removed the lines that near duplicates share, so documents are
    compared twice: on their original text in the ``documents`` table, and on their current text.
    Duplicate rows collapse to one row, as do all null and blank texts. Null ids sort last.
    """
    original_docs = load_table(spark, sf_dir, "documents")
    return drop_near_duplicates(drop_original_near_duplicates(docs, original_docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and of the decoded text.

    Every input row produces an output row, including duplicates. Null and empty texts have no ids.
    """
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_RANKS))
    return tokenizer.decode(tokenizer.encode(docs)).select(
        "doc_id", *round_trip_digests(), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = load_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        stage_snapshot = snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs = stage_snapshot.frame
        previous_snapshot = stage_snapshot
    return docs
