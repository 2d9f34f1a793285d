"""Passages repeated across documents, found by doubling the window length.

A window is ``length`` consecutive words of one document. A word is repeated
when some window covering it also starts in a document with a smaller id.

1. At half the length, each document keeps one window out of every stretch
   of ``length`` words: the one with the smallest hash there. Equal stretches
   choose equal half windows, so a stretch can only be repeated if its choice is.
2. Half windows found in more than one document are extended: only the full
   windows around them are hashed, from the hashes of their two halves, and
   those found again in a later document mark their words as repeated.

The smallest id of each hash is kept by partial aggregation, so a passage in
any share of all documents costs one row for each document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmvlake.llm.hashing import RollingHash, mix
from gmvlake.llm.tables import broadcast_if_small, written
from gmvlake.llm.texts import Words, blocks, split_words

_hasher = RollingHash()


def _choices(words: Words, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all half windows; first words of all full windows; the half window each chooses."""
    hashes = words.hashes()
    if len(hashes) < 2 * half:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(len(hashes) - half + 1)
    halves = _hasher.slices(hashes, starts, starts + half)
    counts = np.maximum(np.diff(words.first) - 2 * half + 1, 0)
    before = np.cumsum(counts) - counts
    full = np.repeat(words.first[:-1] - before, counts) + np.arange(counts.sum())
    chosen = np.lib.stride_tricks.sliding_window_view(halves, half + 1).argmin(axis=1) + np.arange(len(halves) - half)
    return halves, full, chosen[full]


def _half_windows(batches: Iterator[pa.RecordBatch], half: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in blocks(batch):
            words = split_words(data, offsets)
            halves, _, chosen = _choices(words, half)
            at = np.unique(chosen)
            document = np.searchsorted(words.first, at, side="right") - 1
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(halves[at].view(np.int64)),
                "doc_id": batch.column(0).slice(row, end - row).take(pa.array(document)),
                "at": pa.array((at - words.first[document]).astype(np.int32))})


def _full_windows(batches: Iterator[pa.RecordBatch], half: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marked = batch.column("marked")
        for row, end, data, offsets in blocks(batch):
            words = split_words(data, offsets)
            halves, full, chosen = _choices(words, half)
            part = marked.slice(row, end - row)
            asked = np.zeros(len(halves), bool)
            asked[part.flatten().to_numpy() + np.repeat(words.first[:-1], part.value_lengths().to_numpy())] = True
            at = full[asked[chosen]]
            document = np.searchsorted(words.first, at, side="right") - 1
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(mix(mix(halves[at]) + halves[at + half]).view(np.int64)),
                "doc_id": batch.column(0).slice(row, end - row).take(pa.array(document)),
                "at": pa.array((at - words.first[document]).astype(np.int32))})


def _in_several(windows: DataFrame) -> DataFrame:
    """Keys of windows found in more than one document, with the smallest ``doc_id``."""
    return (windows.groupBy("key").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
            .where("first_doc < last_doc").drop("last_doc"))


def repeated_windows(documents: DataFrame, length: int = 50) -> DataFrame:
    """First words of all windows that also start in a smaller document: ``doc_id``, ``marked`` (array)."""
    if length % 2:
        raise ValueError("the window length must be even")
    half = length // 2
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    windows = written(texts.mapInArrow(partial(_half_windows, half=half), "key long, doc_id long, at int"), "half-windows")
    candidates = written(windows.join(written(_in_several(windows), "repeated"), "key")
                         .groupBy("doc_id").agg(F.collect_set("at").alias("marked")), "candidates")
    windows = written(texts.join(broadcast_if_small(candidates), "doc_id")
                      .mapInArrow(partial(_full_windows, half=half), "key long, doc_id long, at int"), "windows")
    return written(windows.join(written(_in_several(windows), "repeated"), "key").where("doc_id > first_doc")
                   .groupBy("doc_id").agg(F.collect_set("at").alias("marked")), "repeats")


def _covered(words: Words, marked: pa.ListArray, length: int) -> np.ndarray:
    """For each word, whether a marked window covers it."""
    steps = np.zeros(len(words.starts) + 1, np.int64)
    at = marked.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], np.nan_to_num(marked.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
    at = at.astype(np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + length, -1)
    return np.cumsum(steps)[:-1] > 0


def _digests(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in blocks(batch):
            words = split_words(data, offsets)
            gone = _covered(words, batch.column("marked").slice(row, end - row), length)
            raw, bounds = data.tobytes(), list(zip(words.starts.tolist(), words.ends.tolist()))
            removed, digests = [], []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                kept = np.flatnonzero(~gone[a:b]) + a
                removed.append(b - a - len(kept))
                digests.append(hashlib.sha256(b" ".join([raw[slice(*bounds[i])] for i in kept.tolist()])).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(row, end - row), "n_words": pa.array(np.diff(words.first)),
                "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())})


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    at = None
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = []
        for row, end, data, offsets in blocks(batch):
            words = split_words(data, offsets)
            gone = _covered(words, batch.column("marked").slice(row, end - row), length)
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                lo, hi = offsets[i], offsets[i + 1]
                if not gone[a:b].any():
                    texts.append(batch.column(at)[row + i].as_py())
                    continue
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8))) + a
                kept, last = [], lo
                for start, stop in edges.reshape(-1, 2):
                    kept.append(data[last:words.starts[start]].tobytes())
                    last = words.starts[stop] if stop < b else hi
                texts.append(b"".join([*kept, data[last:hi].tobytes()]).decode().strip())
        kept = batch.set_column(at, "text", pa.array(texts, pa.string()))
        yield kept.drop_columns(["marked"])


def _with_repeats(documents: DataFrame, length: int) -> DataFrame:
    repeats = repeated_windows(documents, length)
    return documents.join(broadcast_if_small(repeats, 300_000), "doc_id", "left")


def removal_digests(documents: DataFrame, length: int = 50) -> DataFrame:
    """What removing repeated passages leaves of each document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept
    words joined by one space) for every row. A null text has no words. A null
    ``doc_id`` takes no part in the search and loses nothing; rows with one
    ``doc_id`` are one document and must hold one text. Other columns are ignored.
    """
    rows = _with_repeats(documents.select(F.col("doc_id").cast("long"), "text"), length)
    return rows.select("doc_id", "text", "marked").mapInArrow(
        partial(_digests, length=length), "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; all columns and rows stay.

    Text around a cut keeps its line breaks; untouched texts are unchanged.
    """
    rows = _with_repeats(documents, length)
    columns = documents.columns
    return rows.select(*columns, "marked").mapInArrow(partial(_cut, length=length), documents.schema)
