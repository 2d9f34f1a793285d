"""Passages of evaluation items found in documents, with word edits allowed.

Texts are compared by their words (runs of letters and digits in lower case).

1. An item that may have k edits is cut into k + 1 parts. An edit touches at most one
   part, so every allowed passage has one of them unchanged: nothing is lost.
2. Every place of a document where a part of any item stands is joined with the items that
   have this part. A fixed-size filter of all parts keeps other places out of the join; the
   fuller it is, the more places are joined, with the same result.
3. The edit distance of every pair is computed exactly around these places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmvlake.llm.hashing import RollingHash
from gmvlake.llm.tables import broadcast_if_small, written
from gmvlake.llm.texts import blocks, split_words

#: Items with fewer words are ignored: they occur in ordinary text.
LEAST_WORDS = 8
#: Bits of the filter of parts.
FILTER_BITS = 1 << 24

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_hasher = RollingHash()


def distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any part of ``text``, and that part's bounds."""
    def ends(a: np.ndarray, b: np.ndarray, free: bool) -> np.ndarray:
        index = np.arange(len(b) + 1)
        row = np.zeros(len(b) + 1, np.int64) if free else index
        for i, word in enumerate(a, 1):
            best = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (b != word)]))
            row = np.minimum.accumulate(best - index) + index
        return row
    row = ends(item, text, True)
    end = int(row.argmin())
    back = ends(item[::-1], text[:end][::-1], False)
    return int(row[end]), end - int(back.argmin()), end


def _parts(batches: Iterator[pa.RecordBatch], errors: float) -> Iterator[pa.RecordBatch]:
    """The parts of each item: hash, first word and number of words."""
    for batch in batches:
        for row, end, data, offsets in blocks(batch):
            words = split_words(data, offsets, _SEPARATORS)
            sizes = np.diff(words.first)
            parts = np.where(sizes >= LEAST_WORDS, (errors * sizes).astype(np.int64) + 1, 0)
            item = np.repeat(np.arange(len(sizes)), parts)
            part = np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts)
            starts, ends = part * sizes[item] // parts[item], (part + 1) * sizes[item] // parts[item]
            keys = _hasher.slices(words.hashes(), words.first[item] + starts, words.first[item] + ends)
            yield pa.RecordBatch.from_pydict({"item_id": batch.column(0).slice(row, end - row).take(pa.array(item)), "key": pa.array(keys.view(np.int64)),
                                              "start": pa.array(starts), "size": pa.array(ends - starts)})


def _places(batches: Iterator[pa.RecordBatch], known: bytes, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """Places of each document whose next words, as many as a part has, pass the filter."""
    found = np.frombuffer(known, np.uint8)
    for batch in batches:
        for row, end, data, offsets in blocks(batch):
            words = split_words(data, offsets, _SEPARATORS)
            hashes = words.hashes()
            document = np.repeat(np.arange(end - row), np.diff(words.first))
            for size in sizes:
                starts = np.arange(max(0, len(hashes) - size + 1))
                starts = starts[document[starts] == document[starts + size - 1]]
                keys = _hasher.slices(hashes, starts, starts + size)
                slots = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
                hit = (found[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
                starts, keys = starts[hit], keys[hit]
                yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64)), "doc_id": batch.column(0).slice(row, end - row).take(pa.array(document[starts])),
                                                  "at": pa.array(starts - words.first[document[starts]])})


def _ranges(places: list[int], before: int, after: int) -> list[list[int]]:
    """Bounds of the words around ``places``; those that overlap are joined."""
    ranges: list[list[int]] = []
    for at in sorted(places):
        if ranges and at - before <= ranges[-1][1]:
            ranges[-1][1] = at + after
        else:
            ranges.append([max(0, at - before), at + after])
    return ranges


def _verify(batches: Iterator[pa.RecordBatch], errors: float) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int64()), ("first_word", pa.int64()), ("end_word", pa.int64())])

    def hashes(text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode(), np.uint8)
        return split_words(raw, np.array([0, len(raw)]), _SEPARATORS).hashes()

    def pairs_of(words: np.ndarray) -> np.ndarray:
        return words[:-1] * np.uint64(3) + words[1:]

    for batch in batches:
        rows = []
        for doc_id, text, pairs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "pairs"))):
            words = hashes(text)
            for pair in pairs:
                item = hashes(pair["item"])
                allowed = int(errors * len(item))
                for low, high in _ranges(pair["places"], allowed, len(item) + allowed):
                    part = words[low:high]
                    # An edit breaks at most two word pairs of the item.
                    if np.isin(pairs_of(item), pairs_of(part)).sum() < len(item) - 1 - 2 * allowed:
                        continue
                    edits, first, end = distance(item, part)
                    if edits <= allowed:
                        rows.append((doc_id, pair["item_id"], edits, low + first, low + end))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def leaks(documents: DataFrame, items: DataFrame, errors: float = 0.2) -> DataFrame:
    """Documents that contain an item with at most ``errors`` word edits for each of its words.

    Returns ``doc_id``, ``item_id``, ``distance`` (edits), and ``first_word`` and ``end_word`` of the closest
    passage, once for each pair. Items with fewer than ``LEAST_WORDS`` words and null or
    empty texts match nothing; rows without an id are ignored. Other columns are ignored.
    """
    if not 0 <= errors < 1:
        raise ValueError("errors must be at least 0 and below 1")
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    parts = written(items.mapInArrow(partial(_parts, errors=errors), "item_id long, key long, start long, size long"), "item-parts")

    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    bits = bytearray(FILTER_BITS // 8)
    maps = (parts.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    for bucket, part in maps.collect():  # the filter's fixed size bounds these rows
        bits[(bucket - 1) * len(part):bucket * len(part)] = part
    sizes = [size for (size,) in parts.select("size").distinct().collect()]  # one row for each length of a part

    places = texts.mapInArrow(partial(_places, known=bytes(bits), sizes=sizes), "key long, doc_id long, at long")
    pairs = written(places.join(broadcast_if_small(parts), "key").groupBy("doc_id", "item_id")
                    .agg(F.collect_set(F.col("at") - F.col("start")).alias("places")), "leak-candidates")
    asked = written(pairs.join(items.withColumnRenamed("text", "item"), "item_id")
                    .groupBy("doc_id").agg(F.collect_list(F.struct("places", "item_id", "item")).alias("pairs")), "leak-pairs")
    found = texts.join(broadcast_if_small(asked, 50_000), "doc_id").mapInArrow(
        partial(_verify, errors=errors), "doc_id long, item_id long, distance long, first_word long, end_word long")
    return (found.groupBy("doc_id", "item_id").agg(F.min(F.struct("distance", "first_word", "end_word")).alias("best"))
            .select("doc_id", "item_id", "best.*"))
