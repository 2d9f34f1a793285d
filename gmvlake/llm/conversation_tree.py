"""A prefix tree of conversations, with totals per node, for sharing computed prefixes.

A node is a distinct sequence of first turns; the smallest conversation that has it owns it, so each
conversation owns the lower end of its own path, and every node lies on one such end.

Paths are cut at half their depth, and the halves again, down to blocks of ``BLOCK`` turns. All
blocks are worked on at once. On the way down, each cut prefix gets its name from the name
above it and the turns of the upper half; turns with one name are one node. On the way up, the
totals of lower halves are grafted on to the upper ones. The number of steps
grows with the logarithm of the longest conversation, and no step has more than one block in a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gmvlake.llm.tables import broadcast_if_small, written

#: Turns of one path that are added up in one window.
BLOCK = 64
#: Children from which on a node's owner is broadcast to them; nodes with fewer are joined.
MANY_CHILDREN = 10_000
#: Characters of listed ids that are hashed or handed on at once.
LISTED = 1 << 20

_NAME = ["k1", "k2"]


def _beyond(blocks: DataFrame, columns: list[str], gather: Callable[[Column], Column], add: Callable[[Column, Column], Column], later: bool) -> DataFrame:
    """What the earlier (or ``later``) blocks of the same path add up to, for each block.

    Neighbouring blocks form the halves of a larger one. What lies beyond that one lies beyond both, and
    one of the halves lies beyond the other.
    """
    if not blocks.agg(F.max("block")).first()[0]:
        return blocks.select("conv_id", "block", *[F.lit(0).cast("long").alias(c) for c in columns])
    gives = F.col("block") % 2 == int(later)
    whole = written(blocks.groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
        *[gather(F.col(c)).alias(c) for c in columns],
        *[F.coalesce(gather(F.when(gives, F.col(c))), F.lit(0)).alias(f"half_{c}") for c in columns]), "halves")
    outer = _beyond(whole, columns, gather, add, later).join(whole.drop(*columns), ["conv_id", "block"]).withColumnRenamed("block", "whole")
    return written(blocks.select("conv_id", "block", F.shiftright("block", 1).alias("whole")).join(outer, ["conv_id", "whole"])
                   .select("conv_id", "block", *[F.when(gives, F.col(c)).otherwise(add(F.col(c), F.col(f"half_{c}"))).alias(c) for c in columns]), "beyond")


def _with_beyond(steps: DataFrame, sums: DataFrame, columns: list[str], gather: Callable, add: Callable, later: bool) -> DataFrame:
    """``steps``, whose columns are added up inside blocks, added up over whole paths. ``sums`` has each block's sum."""
    deep = sums.groupBy("conv_id").agg(F.max("block").alias("deepest")).where("deepest > 0")
    blocks = written(sums.join(deep, "conv_id", "left_semi"), "blocks")
    if blocks.isEmpty():
        return steps
    beyond = broadcast_if_small(_beyond(blocks, columns, gather, add, later)).withColumnsRenamed({c: f"more_{c}" for c in columns})
    return steps.join(beyond, ["conv_id", "block"], "left").withColumns(
        {c: add(F.col(c), F.coalesce(f"more_{c}", F.lit(0))) for c in columns}).drop(*[f"more_{c}" for c in columns])


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn as a step of its conversation's path: its place, the name of the prefix it ends, its length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("size"))
    path = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    rows = rows.select("conv_id", (F.row_number().over(path) - 1).alias("at"), F.lead("size").over(path).isNull().alias("ends"), "digest", "size")
    rows = rows.withColumns({"block": F.expr(f"cast(at div {BLOCK} as int)"), "t1": F.xxhash64("at", "digest"), "t2": F.xxhash64("digest", "at")})
    within = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    names = {k: F.bit_xor(t).over(within) for k, t in zip(_NAME, ("t1", "t2"))}
    steps = written(rows.withColumns(names).drop("digest"), "steps")
    blocks = steps.groupBy("conv_id", "block").agg(*[F.bit_xor(t).alias(k) for k, t in zip(_NAME, ("t1", "t2"))])
    return _with_beyond(steps, blocks, _NAME, F.bit_xor, lambda a, b: a.bitwiseXOR(b), later=False)


def _totals(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of every node's subtree, in parts: what each conversation's own nodes add to their path."""
    columns = ["leaves", "saved"]
    own = nodes.select("conv_id", "at", *columns).where("leaves + saved > 0")
    path = steps.join(own, ["conv_id", "at"], "left").fillna(0, columns)
    upward = Window.partitionBy("conv_id", "block").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    within = path.withColumns({c: F.sum(c).over(upward) for c in columns})
    blocks = own.groupBy("conv_id", F.expr(f"cast(at div {BLOCK} as int)").alias("block")).agg(*[F.sum(c).alias(c) for c in columns])
    # Upper blocks without own nodes get their part from the lower ones, so they are listed as well.
    blocks = steps.where(f"at % {BLOCK} = 0").select("conv_id", "block").join(blocks, ["conv_id", "block"], "left").fillna(0, columns)
    return _with_beyond(within, blocks, columns, F.sum, lambda a, b: a + b, later=True).where("leaves + saved > 0").select(*_NAME, *columns)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the ids listed under each name, from sorted rows.

    The first and last name of a task may go on in other tasks, and a long list is handed on in parts: they
    leave as ``text`` to be hashed in order.
    """
    out: dict[str, list] = {c: [] for c in ("k1", "k2", "first", "text", "digest")}
    name, ids, whole = None, [], False

    def leave(done: bool) -> None:
        text = ",".join(map(str, ids))
        for column, value in zip(out.values(), (*name, ids[0], None if done else text, hashlib.sha256(text.encode()).hexdigest() if done else None)):
            column.append(value)

    def rows() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([*(pa.array(out[c], pa.int64()) for c in ("k1", "k2", "first")), *(pa.array(out[c], pa.string()) for c in ("text", "digest"))], list(out))
        for column in out.values():
            column.clear()
        return batch

    for batch in batches:
        if not len(batch):
            continue
        k1, k2, conv = (batch.column(c).to_numpy() for c in ("k1", "k2", "conv_id"))
        begins = np.flatnonzero(np.concatenate([[True], (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])]))
        for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(batch)]):
            here = int(k1[a]), int(k2[a])
            if here != name:
                if ids:
                    leave(whole)
                name, ids, whole = here, [], name is not None
            ids += conv[a:b].tolist()
            if 8 * len(ids) > LISTED:
                leave(False)
                ids, whole = [], False
        yield rows()
    if ids:
        leave(False)
        yield rows()


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of texts that come in parts, in order."""
    name, digest, found = None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            if (row["k1"], row["k2"]) != name:
                found += [(*name, digest.hexdigest())] if name else []
                name, digest = (row["k1"], row["k2"]), hashlib.sha256(row["text"].encode())
            else:
                digest.update(b"," + row["text"].encode())
    found += [(*name, digest.hexdigest())] if name else []
    yield pa.RecordBatch.from_arrays([*(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)), pa.array([f[2] for f in found], pa.string())], ["k1", "k2", "digest"])


def _ends(members: DataFrame) -> DataFrame:
    """A sha256 of the sorted conversation ids that end at each node."""
    order = [*_NAME, "conv_id"]
    parts = written(members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_listed, "k1 long, k2 long, first long, text string, digest string"), "ends")
    more = parts.where("text is not null").select(*_NAME, "first", "text").repartition(*_NAME).sortWithinPartitions(*_NAME, "first")
    return parts.where("digest is not null").select(*_NAME, "digest").unionByName(more.mapInArrow(_joined, "k1 long, k2 long, digest string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by number, null first, then by role and a digest of the text; a null role or text is empty. Rows
    without a ``conv_id`` are left out and other columns ignored. ``conversations`` may list further ``conv_id`` values: those
    without turns belong to the root alone. Without any conversation there are no nodes.

    Returns for each node ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (characters of last turns that are computed once
    instead of once per member, in its subtree) and ``ends_sha256`` (of the ids that end here, ascending, joined by commas).
    """
    steps = _steps(turns)
    nodes = written(steps.groupBy(*_NAME).agg(
        F.min("conv_id").alias("conv_id"), F.min("at").alias("at"), F.count("*").alias("n_convs"), F.min("ends").cast("long").alias("leaves"),
        ((F.count("*") - 1) * F.min("size")).alias("saved"), *[F.min(t).alias(t) for t in ("t1", "t2")]), "nodes")
    above = [F.col(k).bitwiseXOR(F.col(t)) for k, t in zip(_NAME, ("t1", "t2"))]
    root = [F.lit(0).cast("long").alias(k) for k in _NAME]

    ids = turns.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    every = ids if conversations is None else ids.unionByName(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null")).distinct()
    members = steps.where("ends").select(*_NAME, "conv_id")
    if conversations is not None:
        members = members.unionByName(every.join(ids, "conv_id", "left_anti").select(*root, "conv_id"))

    # Everything known of a node meets in one aggregation.
    facts = nodes.select(*_NAME, "conv_id", (F.col("at") + 1).alias("depth"), "n_convs", above[0].alias("p1"), above[1].alias("p2"))
    for more in (every.select(*root, "conv_id", F.lit(0).alias("depth"), F.lit(1).cast("long").alias("n_convs")),
                 nodes.select(above[0].alias("k1"), above[1].alias("k2"), F.lit(1).cast("long").alias("n_children")),
                 nodes.select(*root, "leaves", "saved"),
                 _totals(steps, nodes),
                 _ends(members)):
        facts = facts.unionByName(more, allowMissingColumns=True)
    tree = written(facts.groupBy(*_NAME).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.coalesce(F.sum("n_children"), F.lit(0)).alias("n_children"),
        F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"),
        F.coalesce(F.max("digest"), F.sha2(F.lit(""), 256)).alias("ends_sha256"), F.max("p1").alias("p1"), F.max("p2").alias("p2")), "tree")

    parents = tree.where("n_children > 0").select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.broadcast(parents.where(F.col("n_children") >= MANY_CHILDREN).drop("n_children"))  # at most one in MANY_CHILDREN nodes
    near = tree.join(large, ["p1", "p2"], "left")
    rest = near.where("parent_conv_id is null").drop("parent_conv_id").join(parents.where(F.col("n_children") < MANY_CHILDREN).drop("n_children"), ["p1", "p2"], "left")
    return near.where("parent_conv_id is not null").unionByName(rest).select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

