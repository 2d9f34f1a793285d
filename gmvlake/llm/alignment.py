"""How the tokens of two tokenizers overlap: groups with common ends, links, and counts of linked ids.

A space goes before every text. One tokenizer is byte-level BPE (A), the other a
``sentencepiece`` model (B), which puts that space there itself. Where an A and a B token end at the
same byte, a group ends; an A and a B token that share bytes are linked.

Texts are cut before words, where neither tokenizer merges across, and each distinct piece is aligned
once, as Arrow tables: token lists are flattened, sizes are summed up to
the places where tokens end, and a full outer join of both sides on these places
gives all links in order. In how many documents each pair of ids is linked is counted by
``group_by`` within tasks and added up by Spark.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache, partial
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gmvlake.llm.hashing import distinct
from gmvlake.llm.pieces import Remembered, ragged
from gmvlake.llm.tables import written
from gmvlake.llm.texts import blocks
from gmvlake.llm.vocabulary import Vocabulary

#: Most frequent pairs whose counts every worker holds; rarer ones are joined.
HELD_PAIRS = 1 << 20
#: Distinct pairs that a task counts before it hands them on.
COUNTED_PAIRS = 1 << 20
#: Pieces handed to the tokenizers as one text; they are slower with single pieces.
JOINED = 100
#: Bytes after which a long text is cut at the next word.
PART_BYTES = 4 << 20

_SPACE = 0x20
#: Bytes that are, or may begin, a white-space character.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


@dataclass(frozen=True)
class Tokenizers:
    """Both vocabularies, as the content of their files."""

    a: Vocabulary
    b: bytes

    @cached_property
    def b_size(self) -> int:
        return self._b.get_piece_size()

    @cached_property
    def _b(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.b)

    @cached_property
    def _a(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.a.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _bytes(self) -> tuple[pa.Array, pa.Array]:
        """The bytes of every token of A and B."""
        pieces = [self._b.id_to_piece(i) for i in range(self.b_size)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("pieces that reach across words can't be aligned word by word")
        if len(self.a.token_bytes) * len(pieces) >= 1 << 31:
            raise ValueError("the vocabularies are too large for pairs of ids in 31 bits")
        plain = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
        return pa.array(self.a.token_bytes, pa.large_binary()), pa.array(map(plain, pieces), pa.large_binary())

    def __reduce__(self):
        return _tokenizers, (self.a, self.b)

    def _ids(self, texts: list[str]) -> tuple[list[pa.Array], np.ndarray]:
        """Token ids of A and B for texts that begin with a space, and which texts both spell in full."""
        lists = ([e.ids for e in self._a.encode_batch_fast(texts, add_special_tokens=False)],
                 self._b.encode([t[1:] for t in texts], num_threads=1))
        lists = [pa.array(ids, pa.large_list(pa.int32())) for ids in lists]
        full = pa.array([t.encode() for t in texts], pa.large_binary())
        tokens = [pa.LargeListArray.from_arrays(ids.offsets, spelling.take(ids.flatten())) for ids, spelling in zip(lists, self._bytes)]
        good = [pc.equal(pc.binary_join(t, pa.scalar(b"", pa.large_binary())), full).to_numpy(zero_copy_only=False) for t in tokens]
        return lists, good[0] & good[1]

    def align(self, pieces: list[str], shown: bool) -> list[tuple[bytes, bytes]]:
        """Numbers and groups of pieces that begin with a space.

        The numbers are the tokens of A and B, the groups and all links, a link being ``a * b_size + b``. Groups are
        written as text if ``shown``. Pieces that the tokens don't spell have no numbers.
        """
        order = sorted(range(len(pieces)), key=lambda i: pieces[i][-1].isspace())
        pieces = [pieces[i] for i in order]
        apart = sum(p[-1].isspace() for p in pieces)  # white space at the end would merge with the next piece
        last = len(pieces) - apart
        lists, good = self._ids(["".join(pieces[i:min(i + JOINED, last)]) for i in range(0, last, JOINED)] + pieces[last:])
        if not good.all():  # look for the odd pieces one by one
            lists, good = self._ids(pieces)
            length = np.where(good, [len(p.encode()) for p in pieces], 0)
            lists = [ids.filter(pa.array(good)) for ids in lists]
        else:
            length, good = np.array([len(p.encode()) for p in pieces], np.int64), np.ones(len(pieces), bool)
        until = np.cumsum(length)
        sides, ends = [], []
        for side, ids, spelling in zip("ab", lists, self._bytes):
            flat = ids.flatten()
            ends.append(np.cumsum(pc.binary_length(spelling).to_numpy()[flat.to_numpy()]))
            sides.append(pa.table({"end": ends[-1], side: flat}))
        both = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        in_a, in_b = (pc.is_valid(both[s]).to_numpy().astype(np.int64) for s in "ab")
        # Up to an end lies the A token with the next A end and the B token with the next B end.
        a, b = (side.column(1).to_numpy()[np.cumsum(here) - here] for side, here in zip(sides, (in_a, in_b)))
        links = a * np.int32(self.b_size) + b
        end, common = both["end"].to_numpy(), (in_a & in_b).astype(bool)
        cuts = [np.concatenate([[0], np.searchsorted(e, until, side="right")]) for e in (*ends, end[common], end)]
        counts = np.stack([np.diff(c) for c in cuts[:3]], axis=1).astype(np.int32)
        texts = self._shown(sides, in_a, in_b, common, cuts[2]) if shown else [b""] * len(pieces)
        raw, bounds = links.astype(np.int32).tobytes(), (4 * cuts[3]).tolist()
        out = [(b"", b"")] * len(pieces)
        for i, head, start, stop, ok, text in zip(order, counts, bounds, bounds[1:], good.tolist(), texts):
            if ok:
                out[i] = head.tobytes() + raw[start:stop], text
        return out

    @staticmethod
    def _shown(sides: list[pa.Table], in_a: np.ndarray, in_b: np.ndarray, common: np.ndarray, groups: np.ndarray) -> list[bytes]:
        """The groups of each piece as text."""
        text = lambda s: pa.scalar(s, pa.large_string())
        joined = []
        for side, here in zip(sides, (in_a, in_b)):
            last = np.cumsum(here)[common]  # tokens up to the end of each group
            ids = side.column(1).combine_chunks().cast(pa.large_string())
            joined.append(pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], last])), ids), text(",")))
        pairs = pc.binary_join_element_wise(*joined, text("|"))
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(groups), pairs), text(";")).cast(pa.large_binary()).to_pylist()


@cache
def _tokenizers(a: Vocabulary, b: bytes) -> Tokenizers:
    """The same object for every task of a worker."""
    return Tokenizers(a, b)


@lru_cache(maxsize=1)
def _remembered(tokenizers: Tokenizers, shown: bool) -> Remembered:
    """What a worker remembers; the texts of groups are left out where they aren't needed."""
    return Remembered(partial(tokenizers.align, shown=shown), lambda result: sum(map(getsizeof, result)))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Places of single spaces with a word after them and none before."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    return np.flatnonzero((data[1:-1] == _SPACE) & (data[:-2] != _SPACE) & ~_MAYBE_SPACE[data[2:]]) + 1


def _parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of a block's texts; a single long text comes in several parts."""
    start = 0
    while len(offsets) == 2 and len(data) - start > 2 * PART_BYTES:
        end, ahead = start + PART_BYTES, np.zeros(0, np.int64)
        while end < len(data) and not len(ahead):
            ahead = _word_starts(data[end:end + PART_BYTES + 2])
            end += int(ahead[0]) if len(ahead) else PART_BYTES
        end = min(end, len(data))
        yield data[start:end], np.array([0, end - start])
        start = end
    if start < len(data) or start == 0:
        yield data[start:], offsets if start == 0 else np.array([0, len(data) - start])


class _Block:
    """The distinct pieces of some texts, what is known of each, and which pieces each text has."""

    def __init__(self, known: list[tuple[bytes, bytes]], chosen: np.ndarray, first: np.ndarray) -> None:
        self.known, self.chosen, self.first = known, chosen, first
        parts = [numbers for numbers, _ in known]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(parts), np.int32)
        self.spelled = sizes > 0
        #: Tokens of A and B and groups of each distinct piece.
        self.counts = np.zeros((3, len(known)), np.int64)
        for i in range(3):
            self.counts[i, self.spelled] = flat[starts[self.spelled] + i]
        #: Links of each distinct piece: how many, where they begin, and all of them end to end.
        self.n_links = np.maximum(sizes - 3, 0)
        self.starts = np.cumsum(self.n_links) - self.n_links
        at, _ = ragged(starts + 3, self.n_links, np.arange(len(known)))
        self.links = flat[at]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The values of each text's pieces, added up."""
        return np.diff(np.concatenate([[0], np.cumsum(values[self.chosen])])[self.first])

    def within(self, values: np.ndarray) -> np.ndarray:
        """The values of each piece's links, added up."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[np.append(self.starts, len(self.links))])


def _aligned(batch: pa.RecordBatch, tokenizers: Tokenizers, shown: bool) -> Iterator[tuple[int, int, list[_Block]]]:
    """Rows of a batch in blocks: first row, end row, and the parts of their texts."""
    empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    text = pc.fill_null(batch.column("text").cast(pa.large_string()), empty)
    spaced = pc.if_else(pc.equal(text, empty), empty, pc.binary_join_element_wise(empty, text, space))
    laid = pa.RecordBatch.from_arrays([spaced], ["text"])
    for row, end, data, offsets in blocks(laid, size=PART_BYTES):
        parts = []
        for part, bounds in _parts(data, offsets):
            begins = np.union1d(_word_starts(part), bounds[:-1][np.diff(bounds) > 0])
            ends = np.append(begins, len(part)).astype(np.int32)
            pieces = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(part))]).dictionary_encode()
            parts.append(_Block(_remembered(tokenizers, shown)(pieces.dictionary), pieces.indices.to_numpy(), np.searchsorted(begins, bounds)))
        yield row, end, parts


def _spelled(parts: list[_Block]) -> np.ndarray:
    """Which texts both tokenizers spell in full."""
    return sum(p.sums(~p.spelled) for p in parts) == 0


def _counted(batches: Iterator[pa.RecordBatch], tokenizers: Tokenizers) -> Iterator[pa.RecordBatch]:
    """In how many texts each pair of ids is linked."""
    held: list[pa.Table] = []

    def merged() -> pa.Table:
        return pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])

    for batch in batches:
        for row, end, parts in _aligned(batch, tokenizers, shown=False):
            good, seen = _spelled(parts), []
            for part in parts:
                owner = np.repeat(np.arange(end - row), np.diff(part.first))
                each = distinct(owner[good[owner]] << 32 | part.chosen[good[owner]])
                at, bounds = ragged(part.starts, part.n_links, each & 0xFFFFFFFF)
                seen.append(pa.table({"text": np.repeat((each >> 32).astype(np.int32), np.diff(bounds)), "pair": part.links[at]}))
            linked = pa.concat_tables(seen).group_by(["text", "pair"], use_threads=False).aggregate([])
            held.append(linked.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]))
            if sum(map(len, held)) > 2 * COUNTED_PAIRS:
                held = [merged()]
                if len(held[0]) > COUNTED_PAIRS:
                    yield from held.pop().to_batches()
    if held:
        yield from merged().to_batches()


def pair_counts(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """In how many documents each pair of an A and a B id is linked: ``pair``, ``a``, ``b``, ``n``, ``best``.

    ``best`` marks the pairs with the highest count of their A id. Null and empty texts, and texts that one
    of the tokenizers doesn't spell in full, have no links.
    """
    counts = (documents.select("text").mapInArrow(partial(_counted, tokenizers=tokenizers), "pair int, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")))
    counts = counts.withColumns({"a": F.expr(f"pair div {tokenizers.b_size}").cast("int"), "b": (F.col("pair") % tokenizers.b_size).cast("int")})
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a"))).select("pair", "a", "b", "n", "best")


_ALIGNED = ("doc_id long, place long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
            "groups string, rest array<struct<pair: int, times: long>>")
_REST = pa.list_(pa.struct([("pair", pa.int32()), ("times", pa.int64())]))


def _described(batches: Iterator[pa.RecordBatch], tokenizers: Tokenizers, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray,
               digests: bool) -> Iterator[pa.RecordBatch]:
    place = TaskContext.get().partitionId() << 40
    for batch in batches:
        for row, end, parts in _aligned(batch, tokenizers, shown=True):
            good, sums, rest = _spelled(parts), np.zeros((6, end - row), np.int64), [[] for _ in range(end - row)]
            shown = [hashlib.sha256() if digests else [] for _ in range(end - row)]
            for number, part in enumerate(parts):
                at = np.minimum(np.searchsorted(pairs, part.links), max(len(pairs) - 1, 0))
                held = pairs[at] == part.links if len(pairs) else np.zeros(len(part.links), bool)
                looked_up = [part.within(np.where(held, values[at], 0) if len(pairs) else held) for values in (best, counts)]
                for i, values in enumerate([*part.counts, part.n_links, *looked_up]):
                    sums[i] += part.sums(values)
                missing = part.within(~held) > 0
                texts = [text for _, text in part.known]
                for i in np.flatnonzero(good & (np.diff(part.first) > 0)):
                    mine = part.chosen[part.first[i]:part.first[i + 1]]
                    text = b";".join(map(texts.__getitem__, mine.tolist()))
                    if digests:
                        shown[i].update(b";" + text if number else text)
                    else:
                        shown[i].append(text)
                    if missing[mine].any():
                        where, _ = ragged(part.starts, part.n_links, mine[missing[mine]])
                        rest[i].append(part.links[where[~held[where]]])
            sums[:, ~good] = 0
            empty = sums[0] == 0
            groups = ["" if e else s.hexdigest() if digests else b";".join(s).decode() for s, e in zip(shown, empty)]
            tallies = [np.unique(np.concatenate(r), return_counts=True) if r else ((), ()) for r in rest]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(row, end - row), pa.array(place + np.arange(end - row)), *map(pa.array, sums), pa.array(groups, pa.string()),
                pa.array([[{"pair": p, "times": n} for p, n in zip(*map(list, t))] for t in tallies], _REST)],
                ["doc_id", "place", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rest"])
            place += end - row


def aligned(documents: DataFrame, tokenizers: Tokenizers, digests: bool = False, held: int = HELD_PAIRS) -> DataFrame:
    """How the tokens of each text align, one row for each row of ``documents``.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to the B id that the
    A id is linked with in most documents, ties included), ``count_sum`` (the links' document counts added up) and
    ``groups`` (ids like ``a1,a2|b1;a3|b2,b3``; with ``digests`` the sha256 of this text). Texts that are null, empty
    or not spelled in full by both tokenizers have zeros and an empty string. Other columns are ignored.

    Workers hold the counts of the ``held`` most frequent pairs. Links of rarer pairs leave them as rows
    and are joined with their counts, so no key of that join is frequent.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    counts = written(pair_counts(rows, tokenizers), "pair-counts")
    more = counts.count() > held
    least = counts.orderBy(F.desc("n"), "pair").select("n", "pair").offset(held).limit(1).first() if more else None
    known = (F.col("n") > least.n) | ((F.col("n") == least.n) & (F.col("pair") < least.pair)) if more else F.lit(True)
    table = counts.where(known).select("pair", "n", "best").toArrow().sort_by("pair")  # at most ``held`` rows
    columns = [table[c].to_numpy() for c in ("pair", "n")] + [table["best"].to_numpy().astype(np.int64)]
    found = rows.mapInArrow(partial(_described, tokenizers=tokenizers, pairs=columns[0], counts=columns[1], best=columns[2], digests=digests), _ALIGNED)
    if more:
        found = written(found, "aligned")
        links = found.select("place", F.explode("rest").alias("link")).select("place", "link.*").join(counts.where(~known), "pair")
        added = links.groupBy("place").agg(F.sum(F.col("n") * F.col("times")).alias("more_count"),
                                           F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
        found = found.join(added, "place", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0))})
    return found.drop("place", "rest", "more_count", "more_best")
