"""Byte-pair encoding as a transducer with bounded lookahead, and its inverse.

Whether a token is final depends only on a bounded number of bytes after it.
``Encoder`` computes that number from the merge list, keeps one window of
bytes and emits tokens as soon as they are final, so its memory does not grow with
a run of letters or signs. ``TextDecoder`` turns tokens back into text piece by piece.
"""

from __future__ import annotations

import codecs
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmvlake.llm.pieces import PIECE_BLOCK_BYTES, Remembered, cut, gather, ragged
from gmvlake.llm.texts import blocks
from gmvlake.llm.vocabulary import Vocabulary


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Bytes after a token's end that can still change it.

    Different continuations of a text can only differ leftwards through a chain
    of merges of rising rank: each joins the token before the point of difference to one that
    begins there, and moves the point to the start of the former. The longest such
    chain over the merge list bounds how far a difference reaches.
    """
    left = {result: a for a, _, result in reversed(vocabulary.merges)}
    reach: dict[int, int] = {}
    for a, b, _ in vocabulary.merges:
        before, token = 0, b
        while token is not None:
            before, token = max(before, reach.get(token, 0)), left.get(token)
        reach[a] = max(reach.get(a, 0), before + len(vocabulary.token_bytes[a]))
    return max(reach.values(), default=0)


class Encoder:
    """Encodes a stream of pre-token bytes with constant memory."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.ranks, self.bytes, self.start = vocabulary.ranks, vocabulary.token_bytes, vocabulary.byte_ids
        self.results = [result for _, _, result in vocabulary.merges]
        self.lookahead = sufficient_lookahead(vocabulary)
        self.window = 2 * (self.lookahead + max(map(len, self.bytes)))

    def _merge(self, piece: bytes) -> list[int]:
        ids = [self.start[b] for b in piece]
        rank, none = self.ranks.get, len(self.results)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i] = self.results[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def encode(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one pre-token that arrives in chunks."""
        held = b""
        for chunk in chunks:
            for at in range(0, len(chunk), self.window):
                held += chunk[at:at + self.window]
                while len(held) >= self.window:
                    done = 0
                    for token in self._merge(held[:self.window]):
                        if done + len(self.bytes[token]) > self.window - self.lookahead:
                            break
                        done += len(self.bytes[token])
                        yield token
                    held = held[done:]
        yield from self._merge(held)

    def encode_text(self, text: str) -> list[int]:
        """Token ids of a text; strings of special tokens become their ids."""
        ids: list[int] = []
        for token in self.vocabulary.pretokens(text):
            ids.extend([token] if isinstance(token, int) else self.encode([token.encode()]))
        return ids

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [array("i", self.encode_text(p)).tobytes() for p in pieces]


@cache
def remembered_encoder(vocabulary: Vocabulary) -> Remembered:
    """One encoder for each worker, with the pieces it has seen."""
    return Remembered(Encoder(vocabulary).encode_pieces)


class TextDecoder:
    """Text of token ids that arrive in parts; bytes of unfinished characters wait for the next part."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.sizes = np.array([len(b) for b in vocabulary.token_bytes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(vocabulary.token_bytes), np.uint8)
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def decode(self, ids: np.ndarray, final: bool = False) -> str:
        at, _ = ragged(self.starts, self.sizes, ids)
        return self.state.decode(self.flat[at].tobytes(), final)


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    remembered = remembered_encoder(vocabulary)
    for batch in batches:
        for row, end, data, offsets in blocks(batch, size=PIECE_BLOCK_BYTES):
            pieces, first = cut(data, offsets, vocabulary.special_bytes)
            ids, bounds = gather(remembered(pieces.dictionary), np.int32, pieces.indices.to_numpy(), first)
            yield batch.slice(row, end - row), ids, bounds


def _ids(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for rows, ids, bounds in _encoded(batches, vocabulary):
        yield pa.RecordBatch.from_pydict({"doc_id": rows.column(0), "token_ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids, pa.int32()))})


def _digests(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, part: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    decoder = TextDecoder(vocabulary)
    numbers = pa.array([str(i) for i in range(len(vocabulary.token_bytes))])
    for rows, ids, bounds in _encoded(batches, vocabulary):
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), numbers.take(pa.array(ids)))
        texts = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            digest = hashlib.sha256()
            for at in range(a, b, part):
                digest.update(decoder.decode(ids[at:min(at + part, b)]).encode())
            digest.update(decoder.decode(ids[:0], final=True).encode())
            texts.append(digest.hexdigest())
        yield pa.RecordBatch.from_pydict({
            "doc_id": rows.column(0), "n_tokens": pa.array(np.diff(bounds)),
            "ids_sha256": pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in pc.binary_join(lists, ",")], pa.string()),
            "decoded_sha256": pa.array(texts, pa.string())})


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row; a null text is empty. Other columns are ignored."""
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(partial(_ids, vocabulary=vocabulary), "doc_id long, token_ids array<int>")


def round_trip_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Digests of every text's ids and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas)
    and ``decoded_sha256``; a null text is empty. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(partial(_digests, vocabulary=vocabulary), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
