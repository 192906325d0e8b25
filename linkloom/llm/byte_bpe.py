"""Byte-level BPE with merging and decoding implemented as Spark higher-order functions.

The first scan counts the corpus's distinct words and encodes the most frequent ones once into a
size-bounded dictionary. The second scan pre-tokenizes each text again, looks up token ids for words
in the dictionary, and encodes rare words inline with the same expression. Texts are never shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from linkloom.llm import words
from linkloom.llm.corpus import (
    take_most_frequent,
    valid_utf8_text,
    pack_row,
    releasing_shuffles,
)
from linkloom.llm.expressions import (
    bind,
    nested_literal,
    literal_map,
    look_up,
    with_constant,
)
from linkloom.llm.words import Batches, TokenizedTexts
from linkloom.sources.scratch import snapshot

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The fold copies its array on every merge, so long words are processed in chunks of these sizes.
_CHUNK_BYTES = (4096, 32)

# The backtrack distance grows 8x per attempt, so this many attempts reach the start of any word.
_MAX_BACKTRACKS = 11

_NO_RANK = 2**31 - 1
_START_BITS = 31


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts with ``SPLIT_PATTERN``, running the regex only on distinct segments."""
    segments = words.cut(texts)
    find_all = regex.compile(SPLIT_PATTERN).findall
    matches = [find_all(segment) for segment in words.decode_strings(segments.distinct)]
    segment_words = pa.array(matches, pa.list_(pa.string()))
    encoded = segment_words.values.cast(pa.binary()).dictionary_encode()
    word_codes = segments.spell(
        pa.ListArray.from_arrays(segment_words.offsets, encoded.indices)
    )
    return TokenizedTexts(
        encoded.dictionary, word_codes.values.to_numpy(), word_codes.offsets.to_numpy()
    )


def _count_words(batches: Batches) -> Batches:
    for block in words.blocks(batches):
        tokenized = _pretokenize(block["text"])
        yield pa.record_batch(
            {"word": tokenized.distinct, "count": np.bincount(tokenized.codes)}
        )


def _lookup_token_ids(shared: Broadcast, batches: Batches) -> Batches:
    """Yield each text as runs of ``known`` token ids and the ``rare`` words between those runs."""
    for block in words.blocks(batches):
        tokenized = _pretokenize(block["text"])
        dict_indices = words.find_dictionary_indices(
            shared.value["words"], tokenized.distinct
        )
        ids = (
            shared.value["ids"]
            .take(pa.array(dict_indices, mask=dict_indices < 0))
            .take(tokenized.codes)
        )
        rare_indices = np.flatnonzero(dict_indices[tokenized.codes] < 0)
        rare_offsets = np.searchsorted(rare_indices, tokenized.offsets)
        runs = words.concat_lists(
            ids, np.sort(np.concatenate([tokenized.offsets, rare_indices + 1]))
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "known": words.list_array(
                    runs, rare_offsets + np.arange(len(block) + 1)
                ),
                "rare": words.list_array(
                    tokenized.distinct.take(tokenized.codes[rare_indices]), rare_offsets
                ),
            }
        )


def _apply_merges(
    ranks: Column, word: Column, map_piece: Callable[[Column], Column]
) -> Column:
    """Apply BPE merges to a hex-encoded word, then apply ``map_piece`` to each resulting piece.

    The lowest-ranked pair is merged until no pair has a rank. The state holds one packed integer
    per piece plus an end sentinel. The low bits store the piece's start offset, and the high bits
    store the rank of the piece joined with the next one. The minimum entry is therefore the next
    merge (leftmost on ties), and each merge only looks up the two pairs that it changes.
    """

    def get_offset(entry: Column) -> Column:
        return entry.bitwiseAND((1 << _START_BITS) - 1)

    def get_piece(start_entry: Column, end_entry: Column) -> Column:
        offset, length = (
            n.cast("int")
            for n in (get_offset(start_entry), get_offset(end_entry - start_entry))
        )
        return substring(word, offset, length)

    def pack_entry(start_entry: Column, end_entry: Column) -> Column:
        pair_rank = coalesce(
            look_up(ranks, get_piece(start_entry, end_entry)), lit(_NO_RANK)
        ).cast("bigint")
        return shiftleft(pair_rank, _START_BITS) + get_offset(start_entry)

    def merge_at(state: Column, i: Column) -> Column:
        def update_entry(entry: Column, k: Column) -> Column:
            is_changed = shiftright(i - k, 1) == 0
            return when(is_changed, pack_entry(state[k], get(state, k + 3))).otherwise(
                entry
            )

        return transform(array_remove(state, state[i]), update_entry)

    def merge_step(state: Column, _: Column) -> Column:
        min_entry = array_min(state)
        merged = bind(
            array_position(state, min_entry).cast("int") - 1, partial(merge_at, state)
        )
        return when(min_entry < _NO_RANK << _START_BITS, merged).otherwise(state)

    def extract_pieces(state: Column) -> Column:
        pieces = transform(
            state, lambda entry, k: map_piece(get_piece(entry, get(state, k + 1)))
        )
        return array_compact(pieces)

    end = octet_length(word) + 1
    offsets = sequence(lit(1), end, lit(2))
    initial_state = transform(
        offsets, lambda pos: pack_entry(pos, when(pos + 4 <= end, pos + 4))
    )
    return aggregate(
        sequence(lit(3), end, lit(2)), initial_state, merge_step, extract_pieces
    )


def _apply_merges_in_chunks(
    ranks: Column, word: Column, chunk_sizes: Sequence[int]
) -> Column:
    """Split a long word into BPE pieces in near-linear time.

    A sequence of pieces matches the whole-word result if and only if every adjacent pair is
    unchanged when re-encoded on its own. Each chunk is therefore merged together with the last few
    pieces before it. If the first of those is unchanged, all earlier pieces remain valid; otherwise
    the fold backtracks further.
    """
    if not chunk_sizes:
        return _apply_merges(ranks, word, lambda piece: piece)

    def append_chunk(pieces: Column, chunk: Column) -> Column:
        def remerge_tail(prefix_len: Column) -> Column:
            def check_boundary(tail: Column) -> Column:
                is_stable = (prefix_len == 0) | (tail[0] == get(pieces, prefix_len))
                return when(
                    is_stable, struct(prefix_len.alias("kept"), tail.alias("tail"))
                )

            suffix = concat(
                array_join(F.slice(pieces, prefix_len + 1, size(pieces)), ""), chunk
            )
            return bind(
                bind(
                    suffix, lambda w: _apply_merges_in_chunks(ranks, w, chunk_sizes[1:])
                ),
                check_boundary,
            )

        def backtrack(result: Column, attempt: Column) -> Column:
            prefix_len = greatest(size(pieces) - 2 * F.pow(8, attempt), lit(0)).cast(
                "int"
            )
            return coalesce(result, bind(prefix_len, remerge_tail))

        return aggregate(
            lit(list(range(_MAX_BACKTRACKS))),
            lit(None).cast("STRUCT<kept: INT, tail: ARRAY<STRING>>"),
            backtrack,
            lambda result: concat(F.slice(pieces, 1, result["kept"]), result["tail"]),
        )

    chunks = regexp_extract_all(word, lit(f".{{1,{2 * chunk_sizes[0]}}}"), 0)
    return aggregate(chunks, array().cast("ARRAY<STRING>"), append_chunk)


def _encode_hex_word(ranks: Column, word: Column) -> Column:
    get_rank = partial(look_up, ranks)
    chunked_ids = transform(
        _apply_merges_in_chunks(ranks, word, _CHUNK_BYTES), lambda p: get_rank(p)
    )
    return (
        when(get_rank(word).isNotNull(), array(get_rank(word)))
        .when(
            octet_length(word) <= 4 * _CHUNK_BYTES[-1],
            _apply_merges(ranks, word, get_rank),
        )
        .otherwise(chunked_ids)
    )


def _encode_word(word: Column) -> Column:
    return bind(
        col("ranks"), lambda ranks: bind(F.hex(word), partial(_encode_hex_word, ranks))
    )


@dataclass(frozen=True)
class ByteBpe:
    """A vocabulary that maps byte strings to ranks, which are also their token ids."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a ``.tiktoken`` file, where each line holds a base64-encoded piece and its rank."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls({base64.b64decode(piece): int(rank) for piece, rank in entries})

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, replacing any existing one.

        Null input decodes to null. An out-of-vocabulary id raises an error.
        """
        piece_by_rank = {
            rank: base64.b64encode(piece).decode() for piece, rank in self.ranks.items()
        }
        ordered_pieces = [
            piece_by_rank.get(rank) for rank in range(max(piece_by_rank) + 1)
        ]
        # Only strings can be concatenated in a single pass. The casts preserve the raw bytes.
        pieces = nested_literal(ordered_pieces, "ARRAY<BINARY>").cast("ARRAY<STRING>")
        oov_error = raise_error(lit("a token id is not in the vocabulary"))
        token_pieces = transform(
            "row.ids", lambda token_id: coalesce(get("pieces", token_id), oov_error)
        )
        decoded = array_join(token_pieces, "").cast("binary").alias("decoded")
        # The explode prevents the constant from being pushed down and copied into every input row.
        packed_df = df.drop("decoded").select(explode(array(pack_row())).alias("row"))
        return with_constant(packed_df, "pieces", pieces).select("row.*", decoded)

    def encode(self, docs: DataFrame, dictionary_bytes: int = 8 << 20) -> DataFrame:
        """Return the ``doc_id`` and token ``ids`` of every row, without special tokens.

        Null or empty text produces no token ids, and long text is never truncated. Rows with a null
        or duplicate ``doc_id`` are kept, other columns are ignored, and empty input produces empty
        output.

        Args:
            dictionary_bytes: Maximum total size of the words whose token ids are collected and
                broadcast. Affects performance only.
        """
        texts = docs.select(col("doc_id").cast("bigint"), valid_utf8_text())
        dictionary = self._dictionary(texts.select("text"), dictionary_bytes)
        shared = docs.sparkSession.sparkContext.broadcast(
            {
                "words": dictionary["word"].cast(pa.binary()).combine_chunks(),
                "ids": dictionary["ids"].cast(pa.list_(pa.int32())).combine_chunks(),
            }
        )

        def append_rare_word(known_ids: Column, word: Column) -> Column:
            return when(word.isNull(), known_ids).otherwise(
                concat(known_ids, _encode_word(word))
            )

        runs_df = texts.mapInArrow(
            partial(_lookup_token_ids, shared),
            "doc_id BIGINT, known ARRAY<ARRAY<INT>>, rare ARRAY<BINARY>",
        )
        ids = flatten(zip_with("known", "rare", append_rare_word))
        return self._with_ranks(runs_df).select("doc_id", ids.alias("ids"))

    def _with_ranks(self, df: DataFrame) -> DataFrame:
        ranks = {piece.hex().upper(): rank for piece, rank in self.ranks.items()}
        return with_constant(df, "ranks", literal_map(ranks, "INT"))

    def _dictionary(self, texts: DataFrame, max_bytes: int) -> pa.Table:
        """Return the most frequent repeated words that fit in ``max_bytes``, with their ``ids``."""
        with releasing_shuffles(texts.sparkSession):
            repeated_words = snapshot(
                texts.mapInArrow(_count_words, "word BINARY, count BIGINT")
                .groupBy("word")
                .agg(expr("sum(count) AS count"))
                .filter("count > 1")
            )
        frequent_df = self._with_ranks(
            take_most_frequent(
                repeated_words.frame, "count", F.length("word"), max_bytes
            )
        )
        dictionary = frequent_df.select(
            "word", _encode_word(col("word")).alias("ids")
        ).toArrow()
        repeated_words.discard()
        return dictionary
