"""Grouping and packing of NumPy columns, for use inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks carry the code that they run, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = Sequence[np.ndarray]


def _is_sorted(column: np.ndarray) -> bool:
    return bool((column[1:] >= column[:-1]).all())


def _rank_keys(key: np.ndarray) -> np.ndarray:
    """Numbers of 31 bits that compare as the integers of a key do."""
    if len(key) and int(key.max()) - int(key.min()) < 1 << 31:
        return key.astype(np.int64) - key.min()
    return distinct(key)[1]


def argsort_by_keys(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """The row numbers in ascending order of one or two integer keys."""
    code = first
    if second is not None:
        minor = _rank_keys(second)
        code = _rank_keys(first) * (minor.max(initial=0) + 1) + minor
    rows = np.arange(len(code))
    bits = len(code).bit_length()
    if _is_sorted(code):
        return rows
    if int(code.max()) - int(code.min()) >= 1 << (63 - bits):
        return np.argsort(code)
    # Sorting values is several times faster than sorting row numbers by them.
    return np.sort((code.astype(np.int64) - code.min()) << bits | rows) & (
        (1 << bits) - 1
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The first row of each run of equal keys."""
    is_first = np.ones(len(keys[0]), bool)
    is_first[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_first)


def distinct(*keys: np.ndarray) -> Columns:
    """The distinct rows of one or two keys in ascending order, and each row's number among them."""
    order = argsort_by_keys(*keys)
    starts, numbers = find_run_starts(*(keys := take_rows(keys, order))), np.empty(
        len(order), np.int64
    )
    numbers[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return [*take_rows(keys, starts), numbers]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The row numbers of some stretches of rows, one stretch after another."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def reduce_by_key(
    keys: Columns, *values: np.ndarray, how: np.ufunc = np.add
) -> Columns:
    """The distinct rows of one or two keys in ascending order, and their reduced values."""
    order = argsort_by_keys(*keys)
    starts = find_run_starts(*(keys := [key[order] for key in keys]))
    return [key[starts] for key in keys] + [
        how.reduceat(each[order], starts) for each in values
    ]


def concat_tables(*tables: Columns) -> Columns:
    """The rows of several tables that have the same columns."""
    return [np.concatenate(pieces) for pieces in zip(*tables)]


def take_rows(table: Columns, rows: np.ndarray) -> Columns:
    """Some rows of a table, by number or by mask."""
    return [column[rows] for column in table]


def find_first_indices(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each value first stands among some others, or -1."""
    return pc.index_in(pa.array(values), pa.array(among)).fill_null(-1).to_numpy()


def pack(column: np.ndarray) -> tuple:
    """Compress a column byte plane by byte plane. Of rising integers, the gaps are kept."""
    as_gaps = column.dtype.kind == "i" and _is_sorted(column)
    values = np.diff(column, prepend=column.dtype.type(0)) if as_gaps else column
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, column.itemsize)
        .T.tobytes()
    )
    return (
        column.dtype.str,
        as_gaps,
        len(planes),
        pa.compress(planes, "zstd", asbytes=True),
    )


def unpack(packed: tuple) -> np.ndarray:
    """The column that :func:`pack` was given."""
    kind, as_gaps, size, data = packed
    planes = np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8)
    values = planes.reshape(np.dtype(kind).itemsize, -1).T.flatten().view(kind)
    return values.cumsum(dtype=kind) if as_gaps else values
