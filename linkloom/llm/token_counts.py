"""Exact SentencePiece token counts that skip BPE merges where the count is already known.

Two shortcuts are precomputed from the vocabulary before any text is read. First, merges only
produce vocabulary pieces, so no token spans a byte pair that occurs in no piece; splitting at those
pairs gives pre-tokens that encode independently. Second, a pre-token known to encode to a single
token counts as one. Only the remaining distinct pre-tokens of each block go through BPE.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from linkloom.llm import words
from linkloom.llm.corpus import valid_utf8_text
from linkloom.llm.words import Batches

_SPACE_MARK = "▁"

# A serialised normaliser spec: no character map, no dummy prefix, whitespace preserved. Protocol
# buffers merge on concatenation, so appending it adapts a model to already normalised text.
_NO_NORMALISATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


def _load_unnormalized_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)


def _pieces(model: bytes) -> list[str]:
    """Return all pieces except byte, control and unknown ones, with space markers as spaces."""
    encoder = _load_unnormalized_processor(model)
    ids = range(encoder.get_piece_size())
    if not any(map(encoder.is_byte, ids)):
        raise ValueError(
            "the model needs byte fallback, or unknown characters fuse across cuts"
        )
    special_checks = encoder.is_byte, encoder.is_control, encoder.is_unknown
    regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
    return [encoder.id_to_piece(i).replace(_SPACE_MARK, " ") for i in regular_ids]


def get_single_token_pieces(model: bytes) -> list[str]:
    """Return the pieces that encode to a single token. Not every piece is reachable by merges."""
    pieces = _pieces(model)
    encoded = _load_unnormalized_processor(model).encode(pieces, num_threads=1)
    return [piece for piece, ids in zip(pieces, encoded) if len(ids) == 1]


def _find_separable_byte_pairs(model: bytes) -> np.ndarray:
    """Return a mask of the byte pairs that no token can span, indexed by ``first << 8 | second``."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for piece in map(str.encode, _pieces(model)):
        separable[list(piece[:-1]), list(piece[1:])] = False
    return separable.ravel()


def _count_batch_tokens(shared: Broadcast, batches: Batches) -> Batches:
    model, single_token_pieces, separable = shared.value
    normaliser = SentencePieceProcessor(model_proto=model)
    encoder = _load_unnormalized_processor(model)

    def find_split_points(data: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(separable[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1
        )

    for block in words.blocks(batches):
        normalised = pa.array(
            map(normaliser.normalize, block["text"].to_pylist()), pa.string()
        )
        pretokens = words.cut(
            pc.replace_substring(normalised, _SPACE_MARK, " "), find_split_points
        )
        needs_encoding = (
            words.find_dictionary_indices(single_token_pieces, pretokens.distinct) < 0
        )
        to_encode = words.decode_strings(pretokens.distinct.filter(needs_encoding))
        counts = np.ones(len(pretokens.distinct), np.int64)
        counts[needs_encoding] = list(
            map(len, encoder.encode(to_encode, num_threads=1))
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "n_tokens": np.diff(
                    words.lengths_to_offsets(counts[pretokens.codes])[pretokens.offsets]
                ),
            }
        )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, in one scan with no shuffle.

    The model must be a SentencePiece BPE file with byte fallback. BOS and EOS tokens are not
    counted, so null or empty text has zero tokens. Long texts are not truncated. Rows with null or
    duplicate ids are preserved, other columns are ignored, and empty input gives an empty result.
    """
    model = Path(model_path).read_bytes()
    model_data = (
        model,
        pa.array(get_single_token_pieces(model), pa.binary()),
        _find_separable_byte_pairs(model),
    )
    return docs.select(col("doc_id").cast("bigint"), valid_utf8_text()).mapInArrow(
        partial(
            _count_batch_tokens, docs.sparkSession.sparkContext.broadcast(model_data)
        ),
        "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT",
    )
