"""Split Arrow batches of texts into words so a tokenizer processes each distinct word only once."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Approximate bytes of text a task processes at a time. A longer text is still processed whole.
BLOCK_BYTES = 4 << 20


def _is_stable_letter(character: str) -> bool:
    """Check for a letter in every Unicode version, including after NFC and lowercasing."""
    is_legacy_letter = unicodedata.ucd_3_2_0.category(character).startswith("L")
    return (
        is_legacy_letter and unicodedata.normalize("NFC", character).lower().isalpha()
    )


_LETTER_MASK = np.array([_is_stable_letter(chr(code)) for code in range(1 << 16)])
_WHITESPACE_MASK = np.isin(np.arange(256), list(b" \t\n\r"))
_PUNCTUATION_MASK = np.isin(np.arange(256), list(b".,;:!?#$%&*"))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    Text ``i`` is the concatenation of the ``distinct`` words at
    ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def spell(self, word_tokens: pa.ListArray) -> pa.ListArray:
        """Expand each word into its list in ``word_tokens``, returning one flat list per text."""
        return concat_lists(word_tokens.take(self.codes), self.offsets)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Slice batches into blocks based on the byte size of a string or binary column."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        split_points = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return list_array(lists.values, lists.offsets.to_numpy()[offsets])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of non-null string or binary values.

    This is the inverse of :func:`binary_array`.
    """
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def decode_strings(words: pa.Array) -> list[str]:
    """Decode UTF-8 values to Python strings, many times faster than ``to_pylist``."""
    return words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def word_ends(data: np.ndarray) -> np.ndarray:
    """Find UTF-8 byte offsets that are safe split points for a word-based pre-tokenizer.

    These lie between a letter and whitespace or punctuation, or between visible ASCII and
    whitespace. Other boundaries are left for the tokenizer to find.
    """
    positions = np.flatnonzero((_WHITESPACE_MASK | _PUNCTUATION_MASK)[data[1:]]) + 1
    previous = data[positions - 1].astype(np.int32)
    multibyte = np.flatnonzero(previous >= 0x80)
    second_last, third_last = (
        data.take(positions[multibyte] - k, mode="clip").astype(np.int32)
        for k in (2, 3)
    )
    low_bits = (second_last & 0x3F) << 6 | previous[multibyte] & 0x3F
    three_byte_codes = np.where(
        third_last >> 4 == 0xE, (third_last & 0x0F) << 12 | low_bits, 0
    )
    previous[multibyte] = np.where(second_last >= 0xC0, low_bits, three_byte_codes)
    is_visible_ascii = (previous > 0x20) & (previous < 0x7F)
    return positions[
        _LETTER_MASK[previous] | is_visible_ascii & _WHITESPACE_MASK[data[positions]]
    ]


def cut(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray] = word_ends
) -> TokenizedTexts:
    """Split texts losslessly at the byte offsets returned by ``find_boundaries``."""
    data, text_offsets = get_binary_buffers(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[find_boundaries(data)] = True
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    words = binary_array(data, starts).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def find_dictionary_indices(dictionary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each distinct word in a much larger dictionary, or -1 if it is missing.

    The hash table is built on the words, so the dictionary needs no memory beyond its own bytes.
    """
    word_indices = pc.index_in(dictionary, value_set=words).fill_null(-1).to_numpy()
    matched_entries = np.flatnonzero(word_indices >= 0)
    positions = np.full(len(words), -1)
    positions[word_indices[matched_entries]] = matched_entries
    return positions
