"""Byte-aligned variable-length integer encoding with separate control bytes.

Each control byte describes four unsigned 32-bit values, using two bits per value (lowest bits
first) to store its byte length minus one. The data stream holds each value in little-endian order
with high-order zero bytes dropped (Lemire, Kurz and Rupp, "Stream VByte"). Each list is zero-padded
to a multiple of four values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from linkloom.llm.words import binary_array, get_binary_buffers, lengths_to_offsets

# Lookup tables by control byte: the four value lengths, and a mask of which of 16 bytes are stored.
_LENGTH_TABLE = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)


def _non_padding_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask over the padded lists that is true for values and false for padding."""
    run_lengths = np.column_stack([counts, -counts % 4]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), run_lengths)


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode concatenated lists of lengths ``counts`` into per-list control and data bytes."""
    is_value = _non_padding_mask(counts)
    padded = np.zeros(len(is_value), "<u4")
    padded[is_value] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8)[_BYTE_MASKS.take(control, axis=0).ravel()]
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    data_offsets = lengths_to_offsets(_LENGTH_TABLE.sum(axis=1)[control])[
        control_offsets
    ]
    return binary_array(control, control_offsets), binary_array(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode lists into a flat array of values, using one table lookup per control byte."""
    byte_mask = _BYTE_MASKS.take(get_binary_buffers(control)[0], axis=0).ravel()
    padded = np.zeros(len(byte_mask), np.uint8)
    padded[byte_mask] = get_binary_buffers(data)[0]
    return padded.view("<u4")[_non_padding_mask(counts)]
