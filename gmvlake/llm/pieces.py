"""Texts cut into short pieces that tokenize independently, each distinct piece once.

Byte-level pre-tokens never reach across the last white-space character
before a word, nor from a letter to a punctuation mark, so texts are cut there.
Corpora repeat most of their pieces; a Python worker does the work for each
piece once and looks it up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from sys import getsizeof
from typing import Any

import numpy as np
import pyarrow as pa

#: Bytes of text cut at once; larger blocks repeat more of their pieces.
PIECE_BLOCK_BYTES = 4 << 20

#: Bytes that the remembered pieces of a worker may take before it starts afresh.
REMEMBERED_BYTES = 96 << 20
#: About what the table of pieces needs for each entry besides the objects.
_ENTRY_BYTES = 64

#: Bytes that are, or may begin, a white-space character.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Second bytes of the letters from U+00C0 to U+00FF, all after 0xC3.
_LATIN = np.zeros(256, bool)
_LATIN[[b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*b"!\"#$%&'()*+,-./:;=?@"]] = True


def cut(data: np.ndarray, offsets: np.ndarray, special: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of each text in ``data``, and the number of the first piece of each text and of the end.

    ``special`` marks the bytes of special tokens: no cut is made before one of them.
    """
    n = len(data)
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    if n:
        word = ~(_MAYBE_SPACE | special)[data[1:]] & ~begins[1:-1]
        space, line = word & (data[:-1] == 0x20), word & (data[:-1] == 0x0A)
        begins[:n - 1] |= space | line
        begins[1:n] |= line
        letter = _LETTER[data[:-1]]
        letter[1:] |= _LATIN[data[1:-1]] & (data[:-2] == 0xC3)
        begins[1:n] |= letter & (_MARK & ~special)[data[1:]]
    at = np.flatnonzero(begins[:n])
    first = np.searchsorted(at, offsets)
    bounds = np.append(at, n).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces.dictionary_encode(), first


def begins_word(character: str, special: np.ndarray) -> bool:
    """Whether a text may be cut before a space that this character follows."""
    byte = character.encode()[0]
    return not (_MAYBE_SPACE[byte] or special[byte])


class Remembered:
    """Results of a function over lists of pieces, kept for pieces seen before."""

    def __init__(self, function: Callable[[list[str]], list[Any]], size: Callable[[Any], int] = getsizeof) -> None:
        self.function, self.size, self.known, self.used = function, size, {}, 0

    def __call__(self, pieces: pa.Array) -> list[Any]:
        wanted = pieces.to_pylist()
        if self.used > REMEMBERED_BYTES:
            self.known, self.used = {}, 0
        new = [p for p in wanted if p not in self.known]
        results = self.function([p.decode() for p in new]) if new else []
        self.known.update(zip(new, results))
        self.used += sum(map(getsizeof, new)) + sum(map(self.size, results)) + _ENTRY_BYTES * len(new)
        return list(map(self.known.__getitem__, wanted))


def ragged(starts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the chosen parts of a flat array end to end, and where each part begins and ends."""
    length = sizes[chosen]
    bounds = np.concatenate([[0], np.cumsum(length)])
    return np.repeat(starts[chosen] - bounds[:-1], length) + np.arange(bounds[-1]), bounds


def gather(parts: list[bytes], dtype: type, chosen: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids held as bytes in ``parts``, those of each ``i`` of ``chosen`` end to end, and where each text's begin."""
    flat = np.frombuffer(b"".join(parts), dtype)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // flat.itemsize
    at, bounds = ragged(np.cumsum(sizes) - sizes, sizes, chosen)
    return flat[at], bounds[first]
