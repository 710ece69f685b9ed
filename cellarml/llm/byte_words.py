"""Find and hash the words of many texts at once, as NumPy operations on Arrow's text buffers.

Python strings cost about as much to create as all other work on a short
word. These functions work on the UTF-8 bytes of a block of rows instead. A
block holds about ``BLOCK_BYTES`` of text, or one longer text, which bounds
the memory of a task whatever the size of an Arrow batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cellarml.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__].__name__)

BLOCK_BYTES = 1 << 20

#: Bytes that end a word: ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that end a word where only letters and digits count: all other ASCII characters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A-Z to a-z, other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x5851F42D4C957F2D
OTHER_BASE = 0x2545F4914F6CDD1D


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets of the rows and of the end, bytes) of each block; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, offsets[row : stop + 1] - offsets[row], data[offsets[row] : offsets[stop]]
        row = stop


def split_words(data: np.ndarray, rows: np.ndarray, ends_word: np.ndarray = WHITE_SPACE):
    """Start and end of every word in a block, and the index of each row's first word."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~ends_word[data]
    new_row = np.zeros(len(data) + 1, dtype=bool)
    new_row[rows] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_row[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_row[1:])) + 1
    return starts, ends, np.searchsorted(starts, rows)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """64-bit hash of each span of values: a polynomial, read off running sums, so long spans cost no more."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values) - 1), out=total[1:])
    return scramble((total[ends] - total[starts]) * powers(pow(base, -1, 2**64), len(values))[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(BYTE_VALUES[data], starts, ends)


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that word_hashes gives to these words, none of them empty."""
    encoded = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in encoded], dtype=np.int64)
    return word_hashes(np.frombuffer(b"".join(encoded), np.uint8), np.concatenate(([0], ends[:-1])).astype(np.int64), ends)
