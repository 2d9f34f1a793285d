"""Token ids of a corpus in entropy-coded block tables.

Ids are coded by a range asymmetric numeral system with static frequencies
that all blocks share, counted over the whole corpus before writing. A table is a
folder of two Parquet tables:

- ``frequencies``: ``token``, ``frequency``; frequencies add up to 2**PRECISION.
- ``blocks``: one row per block of whole documents in ascending ``doc_id`` order:
  ``shard`` and ``block`` (the order of blocks), ``doc_ids``, ``lengths``,
  ``lanes``, ``states``, ``points`` and ``words`` (the code) and ``crc32`` of the ids.

A block's ids are dealt over interleaved lanes, so each step decodes one id per
lane. Every ``CHECKPOINT`` steps the lanes' states and the place in the code are
stored; all stretches between checkpoints decode side by side. Blocks depend on
nothing but the frequencies, so any number of tasks can read them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gmvlake.llm.pieces import PIECE_BLOCK_BYTES, Remembered, begins_word, cut, gather
from gmvlake.llm.tables import written
from gmvlake.llm.texts import blocks
from gmvlake.llm.vocabulary import Vocabulary

PRECISION = 22
LANES = 1024
CHECKPOINT = 128
#: Ids after which a block ends with the current document.
BLOCK_IDS = 1 << 19

_BITS, _LOW = np.uint64(PRECISION), np.uint64(32)
_SLOTS = np.uint64(2**PRECISION - 1)
_LEAST = np.uint64(2**31)

_BLOCKS = ("shard int, block int, doc_ids array<long>, lengths array<long>, "
           "lanes int, states binary, points binary, words binary, crc32 long")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2**PRECISION; every id that occurs keeps at least 1."""
    total = 2**PRECISION
    scaled = np.where(counts > 0, np.maximum(counts * (total / max(counts.sum(), 1)), 1), 0).astype(np.int64)
    order = np.argsort(-scaled, kind="stable")
    excess = scaled.sum() - total
    while excess and scaled.any():
        part = order[scaled[order] > 1] if excess > 0 else order[:1]
        step = np.minimum(scaled[part] - 1, -(-excess // len(part))) if excess > 0 else np.array([excess])
        step = np.diff(np.minimum(np.cumsum(step), excess), prepend=0) if excess > 0 else step
        scaled[part] -= step
        excess = scaled.sum() - total
    return scaled


class Coder:
    """Codes blocks of ids with one frequency table."""

    def __init__(self, frequency: np.ndarray) -> None:
        self.frequency = frequency.astype(np.uint64)
        self.start = (np.cumsum(frequency) - frequency).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)
        self.common = int(frequency.argmax()) if len(frequency) else 0

    def encode(self, ids: np.ndarray) -> dict:
        """The code of one block: lanes, states and places at each checkpoint, and 32-bit words."""
        lanes = int(np.clip(len(ids) // CHECKPOINT, 1, LANES))
        steps = -(-len(ids) // lanes)
        padded = np.full(steps * lanes, self.common, np.uint32)
        padded[:len(ids)] = ids
        rows = padded.reshape(steps, lanes)
        state, out, states, left = np.full(lanes, _LEAST, np.uint64), [], [], []
        written = 0
        for t in range(steps - 1, -1, -1):
            f = self.frequency[rows[t]]
            full = state >= f << np.uint64(63 - PRECISION)
            words = state[full].astype(np.uint32)
            state[full] >>= _LOW
            q = state // f
            state = (q << _BITS) + (state - q * f) + self.start[rows[t]]
            out.append(words)
            written += len(words)
            if t % CHECKPOINT == 0:
                states.append(state.tobytes())
                left.append(written)
        code = np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)
        return {"lanes": lanes, "words": code.tobytes(), "states": b"".join(states[::-1]),
                "points": (written - np.array(left[::-1], np.int64)).tobytes()}

    def decode(self, n: int, lanes: int, states: bytes, points: bytes, words: bytes) -> np.ndarray:
        """The ``n`` ids of a block; all its stretches advance together."""
        steps = -(-n // lanes)
        code = np.frombuffer(words, np.uint32)
        state = np.frombuffer(states, np.uint64).reshape(-1, lanes).copy()
        place = np.frombuffer(points, np.int64).copy()
        out = np.zeros((len(state), CHECKPOINT, lanes), np.uint32)
        for t in range(min(CHECKPOINT, steps)):
            if (len(state) - 1) * CHECKPOINT + t >= steps:
                state, place = state[:-1], place[:-1]
                if not len(state):
                    break
            slot = state & _SLOTS
            ids = self.symbol[slot]
            out[:len(state), t] = ids
            state = self.frequency[ids] * (state >> _BITS) + slot - self.start[ids]
            low = state < _LEAST
            taken = np.cumsum(low, axis=1)
            at = (place[:, None] + taken - 1)[low]
            state[low] = state[low] << _LOW | code[at]
            place = place + taken[:, -1]
        return out.reshape(-1)[:n]


#: Pieces handed to the library as one text; it is slower with single pieces.
JOINED = 100


def _by_library(pieces: list[str], tokenizer, sizes: np.ndarray, special: np.ndarray) -> list[bytes]:
    """Ids of each piece. Pieces that begin with a space and a word stay apart when joined."""
    joins = [len(p) > 1 and p[0] == " " and begins_word(p[1], special) for p in pieces]
    order = sorted(range(len(pieces)), key=joins.__getitem__)
    alone = joins.count(False)
    texts = [pieces[i] for i in order[:alone]] + ["".join([pieces[i] for i in order[at:at + JOINED]]) for at in range(alone, len(order), JOINED)]
    ids = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    flat = np.concatenate([*ids, np.zeros(0, np.uint32)])
    ends = np.searchsorted(np.cumsum(sizes[flat]), np.cumsum([len(pieces[i].encode()) for i in order]), side="right")
    out, last = [b""] * len(pieces), 0
    for i, end in zip(order, ends.tolist()):
        out[i], last = flat[last:end].tobytes(), end
    return out


@cache
def _library(vocabulary: Vocabulary) -> Remembered:
    """The tokenizers library over distinct pieces, one for each worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sizes = np.array([len(b) for b in vocabulary.token_bytes])
    return Remembered(partial(_by_library, tokenizer=tokenizer, sizes=sizes, special=vocabulary.special_bytes))


def _tokenized(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token ids with the end id after each document, and where each document's ids begin."""
    remembered = _library(vocabulary)
    for batch in batches:
        for row, end, data, offsets in blocks(batch, size=PIECE_BLOCK_BYTES):
            pieces, first = cut(data, offsets, vocabulary.special_bytes)
            ids, bounds = gather(remembered(pieces.dictionary), np.uint32, pieces.indices.to_numpy(), first)
            yield batch.column(0).slice(row, end - row), np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _width(vocabulary: Vocabulary) -> type:
    """The smallest type that holds all ids."""
    return np.uint16 if len(vocabulary.token_bytes) <= 1 << 16 else np.uint32


def _ids(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int) -> Iterator[pa.RecordBatch]:
    width = _width(vocabulary)
    for rows, ids, bounds in _tokenized(batches, vocabulary, end_id):
        raw = [pa.py_buffer((bounds * width().itemsize).astype(np.int64)), pa.py_buffer(ids.astype(width))]
        yield pa.RecordBatch.from_arrays([rows, pa.Array.from_buffers(pa.large_binary(), len(rows), [None, *raw]).cast(pa.binary())], ["doc_id", "ids"])


def _count(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary.token_bytes), np.int64)
    for batch in batches:
        column = batch.column("ids").cast(pa.large_binary())
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        if len(column):
            ids = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].view(_width(vocabulary))
            counts += np.bincount(ids, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"token": pa.array(seen.astype(np.int32)), "n": pa.array(counts[seen])})


def _encode(batches: Iterator[pa.RecordBatch], width: type, frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    coder, shard, number = Coder(frequency), TaskContext.get().partitionId(), 0
    documents, lengths, held, size = [], [], [], 0
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("lanes", pa.int32()), ("states", pa.binary()), ("points", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])

    def block() -> pa.RecordBatch:
        ids = np.concatenate(held).astype(np.uint32)
        row = {"shard": shard, "block": number, "doc_ids": documents, "lengths": lengths, "crc32": zlib.crc32(ids.tobytes())}
        return pa.RecordBatch.from_pylist([row | coder.encode(ids)], schema)

    for batch in batches:
        for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
            ids = np.frombuffer(raw.as_buffer(), width)
            documents.append(doc_id)
            lengths.append(len(ids))
            held.append(ids)
            size += len(ids)
            if size >= BLOCK_IDS:
                yield block()
                documents, lengths, held, size, number = [], [], [], 0, number + 1
    if documents:
        yield block()


def write(documents: DataFrame, vocabulary: Vocabulary, path: str, end_id: int) -> None:
    """Write the ids of every text to a new table at ``path``, documents in ascending ``doc_id`` order.

    A null text is empty and leaves only the end id. A null ``doc_id`` comes first;
    rows with one ``doc_id`` are all written. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ids = written(rows.mapInArrow(partial(_ids, vocabulary=vocabulary, end_id=end_id), "doc_id long, ids binary"), "token-ids")
    (ids.select("ids").mapInArrow(partial(_count, vocabulary=vocabulary), "token int, n long")
     .groupBy("token").agg(F.sum("n").alias("n")).write.parquet(f"{path}/counts"))
    counts = np.zeros(len(vocabulary.token_bytes), np.int64)
    for token, n in spark.read.parquet(f"{path}/counts").collect():  # at most one row for each token of the vocabulary
        counts[token] = n
    frequency = frequencies(counts)
    spark.createDataFrame([(int(i), int(frequency[i])) for i in np.flatnonzero(frequency)], "token int, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(partial(_encode, width=_width(vocabulary), frequency=frequency), _BLOCKS)
     .write.parquet(f"{path}/blocks"))


def _decode(batches: Iterator[pa.RecordBatch], frequency: np.ndarray, digests: bool) -> Iterator[pa.RecordBatch]:
    coder = Coder(frequency)
    for batch in batches:
        for row in batch.to_pylist():
            bounds = np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int64)
            ids = coder.decode(int(bounds[-1]), row["lanes"], row["states"], row["points"], row["words"])
            if zlib.crc32(ids.tobytes()) != row["crc32"]:
                raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
            found = {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["before"] + bounds[:-1]), "n_tokens": pa.array(row["lengths"], pa.int64())}
            if digests:
                found["ids_crc32"] = pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())
            else:
                found["token_ids"] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(found)


def read(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """The documents of a table: ``doc_id``, ``start`` (ids of all before it), ``n_tokens`` and ``token_ids``.

    With ``digests``, the crc32 of the ids as little-endian 32-bit integers
    (``ids_crc32``) stands in place of the ids. Damaged blocks raise an error.
    """
    table = spark.read.parquet(f"{path}/frequencies").collect()
    frequency = np.zeros(max((t for t, _ in table), default=-1) + 1, np.int64)
    for token, f in table:
        frequency[token] = f
    blocks_ = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks_.select("shard", "block", F.expr("aggregate(lengths, 0L, (a, x) -> a + x)").alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_before"))
    inside = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    before = sizes.withColumn("inside", inside).join(shards, "shard").select("shard", "block", (F.col("inside") + F.col("shard_before")).alias("before"))
    kind = "ids_crc32 long" if digests else "token_ids array<int>"
    return blocks_.join(before, ["shard", "block"]).mapInArrow(partial(_decode, frequency=frequency, digests=digests), f"doc_id long, start long, n_tokens long, {kind}")
