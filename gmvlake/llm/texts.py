"""Texts of an Arrow column as byte arrays, split into words without Python strings.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single ASCII bytes, so splitting
UTF-8 bytes gives the same words as splitting characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gmvlake.llm.hashing import RollingHash, random_words

#: Bytes of text handled at once; one longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Byte values of A-Z mapped to a-z, all others unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_CODES = random_words(11, 256)
_hasher = RollingHash()
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it


def give_back_memory() -> None:
    """Return freed memory to the system: workers live on between tasks, and their allocators would keep it."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, and the offset of each text and of the end; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.zeros(1, np.int64) if not len(column) else np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


@dataclass
class Words:
    """Words of several texts: bounds in ``data``, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, of its lower-case form if asked."""
        codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
        return _hasher.slices(codes[self.data], self.starts, self.ends)


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """The words of each text in ``data``; ``separators`` marks the bytes between words."""
    inside = np.concatenate([[False], ~separators[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``size`` bytes of text: first row, end row, bytes, offsets."""
    data, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, rows)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    give_back_memory()


def stretches(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a block in parts of bounded size: number of the first text, bytes, offsets.

    A block of several texts is one part. A single text longer than ``size`` comes in parts that end
    after a separator, so no word is cut; a longer word makes a part of its own.
    """
    if len(offsets) != 2 or len(data) <= size:
        yield 0, data, offsets
        return
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and not separators[data[end - 1]]:
            ahead = np.flatnonzero(separators[data[end:end + size]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + size, len(data))
        yield 0, data[start:end], np.array([0, end - start])
        start = end
