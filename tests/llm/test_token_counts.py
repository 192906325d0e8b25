"""Test token counts against SentencePiece encoding of the full text."""

from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from linkloom.llm import queries
from linkloom.llm.corpus import resolve_tokenizer_path
from linkloom.llm.token_counts import count_tokens, get_single_token_pieces
from tests.llm.support import sort_rows, documents, read_table_rows


@pytest.fixture
def model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


def reference_token_counts(model, rows):
    encode = SentencePieceProcessor(model_file=model).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


def test_counts_match_full_text_encoding(spark, model, mixed_rows):
    actual = count_tokens(documents(spark, mixed_rows), model).collect()
    assert sort_rows(actual) == sort_rows(reference_token_counts(model, mixed_rows))


def test_single_token_words_encode_to_one_token_with_reference_model(model):
    words = [
        piece[1:]
        for piece in get_single_token_pieces(Path(model).read_bytes())
        if piece[0] == " "
    ]
    encoded = SentencePieceProcessor(model_file=model).encode(list(filter(None, words)))

    assert len(encoded) > 10_000
    assert {len(ids) for ids in encoded} == {1}


def test_empty_table_returns_no_counts(spark, model):
    assert count_tokens(documents(spark, []), model).collect() == []


def test_query_flags_long_documents(spark, sample, model):
    counts = reference_token_counts(
        model, read_table_rows(sample, "documents", "doc_id", "text")
    )
    expected = [(*row, row[2] > 4096) for row in counts]
    assert sort_rows(sample.run(queries.token_counts).collect()) == sort_rows(expected)
