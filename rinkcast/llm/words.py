"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than space and the control characters tab to
carriage return, with A-Z lower-cased. Texts are hashed in slices of about a
megabyte, so memory stays bounded however many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = (9, 10, 11, 12, 13, 32)


def with_id(rows: DataFrame, columns: str) -> StructType:
    """A schema of the column ``id`` of ``rows``, of any type, and more columns."""
    return StructType([StructField("id", rows.schema["id"].dataType), *StructType.fromDDL(columns).fields])


@lru_cache(maxsize=2)
def _byte_values(marks: bool = True) -> np.ndarray:
    """A random odd number for each byte, 0 for those between words; without ``marks`` for punctuation too."""
    values = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[list(SPACES)] = 0
    if not marks:
        values[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return values


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        table = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        known = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_BYTES`` of text each; a longer text forms its own range."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, marks: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and each row's first word number."""
    filled = np.empty(len(data) + 2, dtype=bool)
    filled[0] = filled[-1] = False
    filled[1:-1] = _byte_values(marks)[data] != 0
    inner = filled[1:-1]
    starts, ends = inner & ~filled[:-2], inner & ~filled[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inner[edges]
    ends[edges - 1] = inner[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray, marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, in order, and the number of each row's first word."""
    starts, _, rows = word_spans(data, offsets, marks)
    if not len(starts):
        return np.empty(0, np.uint64), rows
    sums = np.add.reduceat(_byte_values(marks)[data] * powers(BASE, len(data)), starts)
    return mix(sums * powers(INVERSE, len(data))[starts]), rows


def hashed_rows(column: pa.Array, marks: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of a text column: first row, end row, word hashes, word number of each row.

    Without ``marks``, punctuation separates words and all letters are lower-cased.
    """
    data, offsets = text_bytes(column if marks else pc.utf8_lower(column))
    for first, last in slices(offsets):
        part = offsets[first:last + 1]
        words, rows = hash_words(data[part[0]:part[-1]], part - part[0], marks)
        yield first, last, words, rows


def shingle_sets(words: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Each row's sorted distinct shingles of ``size`` words; fewer words form one shingle."""
    chained = words.copy()
    for step in range(1, size):
        chained = chained[:-1] * np.uint64(BASE) + words[step:] if len(chained) else chained
    chained = mix(chained)
    found = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= size:
            part = np.sort(chained[a:b - size + 1])
            found.append(part[np.append(True, part[1:] != part[:-1])])
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mix(np.array([whole ^ word], np.uint64))[0]
            found.append(np.array([whole], np.uint64))
        else:
            found.append(np.empty(0, np.uint64))
    return found
