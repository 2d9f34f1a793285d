"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its shingles (runs of ``width`` words, A-Z in lower
case; a shorter document is one shingle, an empty one has none). Documents are
linked when the shared part of their sets is at least ``percent`` percent of
the union.

How links are found:

1. Documents with equal sets are folded into the one with the smallest id.
2. Each set gets a signature of minwise values. A tree node picks one or two
   signature positions, 1 / similarity on average, and a document descends to
   the children named by its values there. Similar documents stay together in
   some node of a tree; independent trees repeat this up to the wanted recall.
3. In every node all documents are held against one of them: the one that meets
   the most others over all trees, which in a group of edited copies is the text they
   were made from. These links are linear in the node's size and settle large groups.
4. What is left are nodes with documents of several groups. Where few documents are outside
   the first one's group, mostly strangers that met by chance, each is held against
   all others by their sketches. In other small nodes this is done by the shingles in
   which both differ from the first one: similar documents must share many of these, so
   only pairs that share a rare one are looked at, and no link is lost. Large nodes
   branch again, and as fewer pairs stay together at a greater depth, their documents
   get more trees. Pairs already in one group are not looked at.
5. Every candidate pair is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gmvlake.llm.components import components
from gmvlake.llm.hashing import RollingHash, mix, random_words
from gmvlake.llm.tables import broadcast_if_small, written
from gmvlake.llm.texts import blocks, split_words

#: Minwise values of a set: they go into the sketch by four bits each, and name tree nodes.
POSITIONS = 256
#: Standard deviations of the sketch's error that a candidate pair may lie below the wanted similarity.
TOLERANCE = 4.5
#: Levels that a tree branches before its nodes are first looked at.
DEPTH = 3
#: Pairs up to which a node is small enough to be compared exhaustively.
SMALL_NODE = 4_000_000
#: Documents outside the leader's group up to which a node is compared by sketches: so many pairs for each of its documents.
FEW_OUTSIDERS = 64
#: Levels after which nodes that still did not fall apart are compared anyway: more trees would cost more.
LAST_DEPTH = 15
#: Differences from leaders after which a task hands on what it has.
DIFFERENCES_AT_ONCE = 1 << 18

_seeds = random_words(5, 2 * POSITIONS)
_XOR, _ODD = (_seeds[:POSITIONS] >> np.uint64(32)).astype(np.uint32), (_seeds[POSITIONS:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_hasher = RollingHash()

_SKETCH = [f"s{i}" for i in range(POSITIONS // 16)]
_SIGNATURE_COLUMNS = "doc_id long, n_shingles long, set_key binary, signature binary, " + ", ".join(f"{s} long" for s in _SKETCH)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text in ``data``, and where each text's begin."""
    words = split_words(data, offsets)
    counts = np.diff(words.first)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    starts = np.repeat(words.first[:-1] - first[:-1], shingles) + np.arange(first[-1])
    ends = np.minimum(starts + width, np.repeat(words.first[1:], shingles))
    return _hasher.slices(words.hashes(lower=True), starts, ends), first


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in blocks(batch):
            hashes, first = shingle_hashes(data, offsets, width)
            full = np.flatnonzero(np.diff(first))
            sets = {i: np.unique(hashes[first[i]:first[i + 1]]) for i in full}
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            least = np.zeros((end - row, POSITIONS), np.uint32)
            for j in range(POSITIONS if len(full) else 0):
                least[full, j] = np.minimum.reduceat((short ^ _XOR[j]) * _ODD[j], first[full])
            values = (mix(least.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
            nibbles = (values & 15).astype(np.uint64).reshape(-1, POSITIONS // 16, 16) << np.arange(0, 64, 4, dtype=np.uint64)
            sketch = np.bitwise_or.reduce(nibbles, axis=2).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(row, end - row),
                "n_shingles": pa.array([len(sets.get(i, ())) for i in range(end - row)], pa.int64()),
                "set_key": pa.array([hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest() if i in sets else None for i in range(end - row)], pa.binary()),
                "signature": pa.array([v.tobytes() for v in values], pa.binary()),
            } | {name: pa.array(sketch[:, i]) for i, name in enumerate(_SKETCH)})


def trees_for(recall: float, similarity: float, depth: int = DEPTH) -> int:
    """Trees after which a pair of this similarity shared a node of this depth with probability ``recall``.

    All trees use the same minwise values, so the mean is taken over how many of them a pair shares.
    """
    same, second = np.arange(POSITIONS + 1), 1 / similarity - 1
    ways = np.array([math.comb(POSITIONS, k) * similarity**k * (1 - similarity)**(POSITIONS - k) for k in same.tolist()])
    lost, share = np.zeros(POSITIONS + 1), same / POSITIONS
    for _ in range(depth):
        one = 1 - share + share * lost
        lost = (1 - second) * one + second * one * one
    trees = 1
    while (ways * lost**trees).sum() > 1 - recall:
        trees += 1
    return trees


def _branch(batches: Iterator[pa.RecordBatch], levels: int, second: float) -> Iterator[pa.RecordBatch]:
    """Each row's path continued by ``levels`` levels; children depend on the path and the values chosen."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, POSITIONS)
        path, row = batch.column("path").to_numpy().view(np.uint64), np.arange(len(batch))
        for _ in range(levels):
            choice = mix(path + np.uint64(1))
            again = np.flatnonzero((choice >> np.uint64(40)).astype(float) < second * 2**24)
            position = np.concatenate([choice % np.uint64(POSITIONS), (choice[again] >> np.uint64(8)) % np.uint64(POSITIONS)])
            path, row = np.concatenate([path, path[again]]), np.concatenate([row, row[again]])
            path = mix(path + (position << np.uint64(32)) + values[row, position.astype(int)] * np.uint64(0x9E3779B97F4A7C15))
        yield pa.RecordBatch.from_pydict({"path": pa.array(path.view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(row))})


def _similar(a: str, b: str, percent: int):
    """Whether the sizes and sketches of two rows allow the wanted similarity."""
    differing = []
    for s in _SKETCH:
        x = F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differing.append(F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111))))
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    share = (1 - percent / 100) * 15 / 16
    most = int(POSITIONS * share + TOLERANCE * math.sqrt(POSITIONS * share * (1 - share)))
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (sum(differing[1:], differing[0]) <= most)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in blocks(batch):
            hashes, first = shingle_hashes(data, offsets, width)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(row, end - row), "shingles": pa.array(sets, pa.binary())})


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            both = np.frombuffer(b"".join([a.as_buffer(), b.as_buffer()]), np.uint64).copy()
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            good.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def shingle_sets(ids: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """The full set of each document in ``ids``, as a stored table."""
    asked = written(ids.distinct(), "asked")
    sets = documents.join(broadcast_if_small(asked), "doc_id", "left_semi").mapInArrow(partial(_sets, width=width), "doc_id long, shingles binary")
    return written(sets.dropDuplicates(["doc_id"]), "shingle-sets")


def _differences(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """One row for each shingle that only one of a document and its leader has.

    ``weight`` is 100 for each shingle that the document lacks and ``percent`` for each that it adds;
    the two are linked if it is at most 100 - ``percent`` for each shingle of the leader. ``over`` is the excess.
    """
    for batch in batches:
        first, size, found, weights, overs = 0, 0, [], [], []
        for i in range(len(batch)):
            own, leading = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint64) for c in ("own", "leading"))
            differing = np.setxor1d(own, leading, assume_unique=True)
            added = (len(differing) + len(own) - len(leading)) // 2
            found.append(differing)
            size += len(differing)
            weights.append(100 * (len(differing) - added) + percent * added)
            overs.append(max(weights[-1] - (100 - percent) * len(leading), 0))
            if i + 1 < len(batch) and size < DIFFERENCES_AT_ONCE:
                continue
            row = np.repeat(np.arange(len(found)), [len(d) for d in found])
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c).take(pa.array(first + row)) for c in ("leader", "doc_id", "label", "outside")}
                | {"weight": pa.array(np.array(weights)[row]), "over": pa.array(np.array(overs)[row]),
                   "shingle": pa.array(np.concatenate(found).view(np.int64))})
            first, size, found, weights, overs = i + 1, 0, [], [], []


def _sharing_differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``members`` of one leader, in different groups, that may be linked; the first is ``outside`` the leader's.

    Two documents are linked exactly if they share (over + weight) / (100 + percent) of their differences from
    the leader. With each document's differences in order of rarity, a linked pair then meets at one
    that has at least that many left, itself included, on both sides.
    """
    both = (members.join(sets.withColumnRenamed("shingles", "own"), "doc_id")
            .join(sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("leading")), "leader"))
    found = written(both.select("leader", "doc_id", "label", "outside", "own", "leading").mapInArrow(
        partial(_differences, percent=percent), "leader long, doc_id long, label long, outside boolean, weight long, over long, shingle long"), "differences")
    common = found.groupBy("leader", "shingle").agg(F.count("*").alias("n"), F.max("outside").alias("wanted")).where("n > 1 and wanted")
    rarest_last = Window.partitionBy("leader", "doc_id").orderBy(F.desc("n"), F.desc("shingle"))
    room = (100 + percent) * F.row_number().over(rarest_last)
    placed = written(found.join(common, ["leader", "shingle"]).withColumn("room", room)
                     .where(F.col("room") >= F.when(F.col("outside"), F.col("over")).otherwise(F.col("weight")))
                     .drop("n", "wanted"), "shared-differences")
    a, b = placed.where("outside and room >= over").alias("a"), placed.where("room >= weight").alias("b")
    return (a.join(b, (F.col("a.leader") == F.col("b.leader")) & (F.col("a.shingle") == F.col("b.shingle")))
            .where(F.col("a.label") != F.col("b.label"))
            .where(F.least("a.room", "b.room") >= F.col("a.over") + F.col("b.weight")))


def _each_pair(found: DataFrame) -> DataFrame:
    """The documents of joined rows, the larger id first, once for each pair."""
    return found.select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b")).distinct()


def _both(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return both.select("a", "b", "set_a", "set_b").mapInArrow(partial(_confirm, percent=percent), "a long, b long")


def _labelled(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``rows`` with the group of each document and of its node's smallest document."""
    if groups is None:
        return rows.withColumn("label", F.col("doc_id")).withColumn("main", F.col("leader"))
    return (rows.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("label")), "doc_id", "left")
            .join(groups.select(F.col("node").alias("leader"), F.col("component").alias("main")), "leader", "left")
            .withColumns({"label": F.coalesce("label", "doc_id"), "main": F.coalesce("main", "leader")}))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, recall: float = 0.9999) -> DataFrame:
    """The group of near-duplicates of every document.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (whether that is the
    document itself), one row for each row of ``documents`` with a ``doc_id``.
    Null and blank texts have no shingles and stay alone. Other columns are
    ignored. Rows repeated with one ``doc_id`` and text are copies of each other.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    signatures = written(documents.mapInArrow(partial(_signatures, width=width), _SIGNATURE_COLUMNS), "signatures")
    same = written(signatures.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first")), "sets")
    folded = written(signatures.select("doc_id", "n_shingles", "set_key").join(same, "set_key", "left")
                     .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "folded")
    # One set for each id, chosen by keys alone: signatures are long, so they are shuffled once.
    chosen = same.groupBy(F.col("first").alias("doc_id")).agg(F.min("set_key").alias("set_key"))
    single = written(signatures.join(chosen, ["doc_id", "set_key"], "left_semi").dropDuplicates(["doc_id", "set_key"]), "distinct-sets")

    second = 100 / percent - 1
    grow = lambda rows, levels: rows.mapInArrow(partial(_branch, levels=levels, second=second), "path long, doc_id long")
    planted, missed = 0, (1 - recall) / 2

    def plant(rows: DataFrame, depth: int) -> DataFrame:
        """New trees of ``rows``: as many as the recall needs at this depth besides those there are."""
        nonlocal planted, missed
        first, planted = planted, max(planted, trees_for(1 - missed, percent / 100, depth))
        missed /= 2  # the losses of all depths together stay below 1 - recall
        roots = F.array(*(F.lit(int(x)) for x in random_words(7, planted).view(np.int64)[first:])).cast("array<long>")
        return grow(rows.withColumn("path", F.explode(roots)), depth)

    rows, depth = plant(single, DEPTH), DEPTH
    links, groups, tested = None, None, None
    while True:
        nodes = rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        shared = written(rows.join(nodes, "path"), "nodes")
        meets = written(shared.groupBy("doc_id").agg(F.sum("n").alias("meets")), "meets")
        leaders = shared.select("path", "doc_id").join(meets, "doc_id").groupBy("path").agg(F.max_by("doc_id", "meets").alias("leader"))
        active = written(shared.drop("n").join(leaders, "path").join(single.select("doc_id", "n_shingles", *_SKETCH), "doc_id"), "nodes")
        for stage in ("leaders", "others"):
            seen = _labelled(active, groups)
            if stage == "leaders":
                a, b = seen.where("label <> main"), active.where("doc_id = leader")
                pairs = _each_pair(a.alias("a").join(b.alias("b"), F.col("a.path") == F.col("b.path")).where(_similar("a", "b", percent)))
            else:
                seen = written(seen, "groups")
                mixed = written(seen.groupBy("path").agg(F.count_if(F.expr("label <> main")).alias("outsiders"), F.count("*").alias("n"))
                                .selectExpr("path", "outsiders", "outsiders * n AS comparisons").where("comparisons > 0"), "mixed")
                small = mixed if depth >= LAST_DEPTH else mixed.where(F.col("comparisons") <= SMALL_NODE)
                few = seen.join(small.where(F.col("outsiders") <= FEW_OUTSIDERS), "path", "left_semi")
                met = written(_each_pair(few.where("label <> main").alias("a").join(few.alias("b"), F.col("a.path") == F.col("b.path"))
                                         .where(F.col("a.label") != F.col("b.label")).where(_similar("a", "b", percent))), "met")
                members = written(seen.join(small.where(F.col("outsiders") > FEW_OUTSIDERS), "path", "left_semi")
                                  .select("leader", "doc_id", "label", F.expr("label <> main").alias("outside")).distinct(), "members")
                sets = shingle_sets(members.select("doc_id").unionByName(_both(met)), documents, width)
                pairs = met.unionByName(_each_pair(_sharing_differences(members, sets, percent))).distinct()
            pairs = written(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
            if groups is not None and pairs.isEmpty():
                continue
            tested = pairs if tested is None else tested.unionByName(pairs)
            if stage == "leaders":
                sets = shingle_sets(_both(pairs), documents, width)
            good = confirmed(pairs, sets, percent)
            links = written(good if links is None else links.unionByName(good), "links")
            groups = written(components(links, "a", "b"), "components")
        large = mixed.where(F.col("comparisons") > SMALL_NODE)
        if depth >= LAST_DEPTH or large.isEmpty():
            break
        left = written(seen.join(large, "path", "left_semi").select("path", "doc_id"), "large-nodes")
        depth += 2
        rows = grow(left.join(single, "doc_id"), 2).unionByName(plant(single.join(left, "doc_id", "left_semi"), depth))

    return (folded.join(groups.select(F.col("node").alias("first"), "component"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
