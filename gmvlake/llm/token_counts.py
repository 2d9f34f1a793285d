"""Token counts by merging many pre-tokens at once in flat arrays.

All distinct pre-tokens of a block lie end to end in one array. In every
step, each of them merges all occurrences of its own lowest-ranked pair; those
without such a pair are done. What is left of each is its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmvlake.llm.pieces import PIECE_BLOCK_BYTES, Remembered, cut
from gmvlake.llm.texts import blocks
from gmvlake.llm.vocabulary import Vocabulary


class Counter:
    """Counts tokens of pre-tokens in batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        a, b, self.result = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        keys = a << 32 | b
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.start = np.array(vocabulary.byte_ids, np.int64)

    def _ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each symbol; the number of merges where none does."""
        pairs = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.append(np.where(self.keys[at] == pairs, self.order[at], len(self.keys)), len(self.keys))

    def count(self, pretokens: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        sizes = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        counts, row = sizes.copy(), np.flatnonzero(sizes > 1)
        if not len(self.keys):
            return counts
        symbols, size = self.start[np.frombuffer(b"".join([pretokens[i] for i in row]), np.uint8)], sizes[row]
        while len(row):
            ends = np.cumsum(size)
            ranks = self._ranks(symbols)
            ranks[ends - 1] = len(self.keys)
            least = np.minimum.reduceat(ranks, ends - size)
            hit = (ranks == np.repeat(least, size)) & (ranks < len(self.keys))
            # In a run of one repeated symbol every second pair merges, from the left.
            index = np.arange(len(hit))
            hit &= (index - np.maximum.accumulate(np.where(hit, -1, index))) % 2 == 1
            symbols[hit] = self.result[ranks[hit]]
            merged = np.add.reduceat(hit.astype(np.int64), ends - size)
            kept = np.append(True, ~hit[:-1])
            size = size - merged
            counts[row] = size
            going = (merged > 0) & (size > 1)
            symbols = symbols[kept][np.repeat(going, size)]
            row, size = row[going], size[going]
        return counts

    def count_pieces(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each text piece, special tokens included."""
        parts = [self.vocabulary.pretokens(p) for p in pieces]
        number: dict[str, int] = {}
        for part in parts:
            for token in part:
                if isinstance(token, str):
                    number.setdefault(token, len(number))
        counts = self.count([token.encode() for token in number]).tolist()
        return [sum(counts[number[t]] if isinstance(t, str) else 1 for t in part) for part in parts]


@cache
def remembered_counter(vocabulary: Vocabulary) -> Remembered:
    """One counter for each worker, with the pieces it has seen."""
    return Remembered(Counter(vocabulary).count_pieces)


def _counts(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    remembered = remembered_counter(vocabulary)
    for batch in batches:
        for row, end, data, offsets in blocks(batch, size=PIECE_BLOCK_BYTES):
            pieces, first = cut(data, offsets, vocabulary.special_bytes)
            found = np.array(remembered(pieces.dictionary), np.int64)[pieces.indices.to_numpy()] if len(pieces) else np.zeros(0, np.int64)
            sums = np.concatenate([[0], np.cumsum(found)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(row, end - row), "n_bytes": pa.array(np.diff(offsets)), "n_tokens": pa.array(np.diff(sums[first]))})


def token_counts(documents: DataFrame, vocabulary: Vocabulary, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    A null text is empty and has no tokens. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    counted = rows.mapInArrow(partial(_counts, vocabulary=vocabulary), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
