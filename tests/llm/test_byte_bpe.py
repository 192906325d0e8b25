"""Test byte-level BPE encoding against tiktoken and decoding against the original bytes."""

import random
from hashlib import sha256
from itertools import pairwise

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from linkloom.llm import queries
from linkloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from linkloom.llm.corpus import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    random_text_rows,
    read_table_rows,
)
from tests.support import get_physical_plan

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(resolve_tokenizer_path(queries.BYTE_RANKS))


def build_reference_encoder(tokenizer):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.mark.parametrize("room", [0, 2000], ids=["no dictionary", "small dictionary"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, room):
    rows = EDGE_CASE_ROWS[:-1] + random_text_rows()
    encode = build_reference_encoder(vocabulary)
    encoded_df = vocabulary.encode(documents(spark, rows), dictionary_bytes=room)
    actual = vocabulary.decode(encoded_df).collect()

    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_merges_follow_rank_order_when_later_merge_enables_earlier_one(spark):
    rng = random.Random(3)
    token_texts = ["".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(150)]
    tokens = dict.fromkeys(token_text.encode() for token_text in token_texts)
    tokenizer = ByteBpe(
        SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    rows = [
        (n, "".join(rng.choices("aabc", k=n % 40))) for n in range(400)
    ] + EDGE_CASE_ROWS[-1:]
    rows += [
        (n, "".join(rng.choices("aabc", k=n))) for n in (64, 65, 97, 4096, 4097, 20_000)
    ]

    expected = [
        (doc_id, build_reference_encoder(tokenizer)(text)) for doc_id, text in rows
    ]
    assert sort_rows(tokenizer.encode(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


def test_merge_at_end_of_long_word_can_change_all_preceding_tokens(spark):
    letters = [chr(code_point) for code_point in range(0x100, 0x180)]
    pairs = [(first + second).encode() for first, second in pairwise(letters)]
    tokens = [letter.encode() for letter in letters] + pairs[::-1]
    tokenizer = ByteBpe(
        SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    rows = [(n, "".join(letters[:n])) for n in (33, 49, 127, 128)]

    expected = [
        (doc_id, build_reference_encoder(tokenizer)(text)) for doc_id, text in rows
    ]
    assert sort_rows(tokenizer.encode(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


def test_handles_empty_null_and_invalid_input(spark):
    tokenizer = ByteBpe(SINGLE_BYTE_RANKS)
    assert tokenizer.encode(documents(spark, [])).collect() == []
    null_ids = lit(None).cast("array<int>")
    assert (
        tokenizer.decode(spark.range(1).withColumn("ids", null_ids)).first().decoded
        is None
    )
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        tokenizer.decode(spark.range(1).withColumn("ids", lit([97, 256]))).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_round_trip_query_matches_reference_hashes_on_sample(spark, sample, vocabulary):
    encode = build_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text"):
        ids = encode(text or "")
        hash_inputs = ",".join(map(str, ids)), text or ""
        expected.append(
            (doc_id, len(ids), *(sha256(x.encode()).hexdigest() for x in hash_inputs))
        )

    hash_inputs = sample.run(queries.byte_bpe_round_trip)
    plan = get_physical_plan(hash_inputs)
    assert len(plan) < 50_000 and plan.count("hex(") == 1
    assert " AS ranks#" not in plan and " AS pieces#" not in plan
    assert sort_rows(hash_inputs.collect()) == sort_rows(expected)
