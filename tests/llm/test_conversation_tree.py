"""The prefix tree against a plain dictionary of prefixes. All turns are made up for the test."""

import hashlib
import random

import pytest

from gmvlake.llm import conversation_tree as module
from gmvlake.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, k1 string"


def plainly(paths):
    members = {}
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[:len(n)] == n] for n in members}
    out = set()
    for node, convs in members.items():
        under = [m for m in members if m[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]), sum(not children[m] for m in under),
                 sum((len(members[m]) - 1) * len(m[-1][1]) for m in under if m), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block, listed", [(64, 1 << 20), (2, 16)])
def test_tree_matches_plain_prefixes(spark, monkeypatch, block, listed):
    monkeypatch.setattr(module, "BLOCK", block)  # a small block cuts these short paths several times
    monkeypatch.setattr(module, "MANY_CHILDREN", 5)
    pick, paths = random.Random(3), {}
    for conv in range(120):
        start = paths[pick.randrange(conv)] if conv and conv % 3 else []
        paths[conv] = start[:pick.randrange(12)] + [(pick.choice("ua"), "é" * pick.randrange(4)) for _ in range(pick.randrange(9))]
    paths |= {200 + i: paths[1] for i in range(30)}
    rows = [(c, None if t == 0 else 3 * t, r or None, x or None, "extra") for c, path in paths.items() for t, (r, x) in enumerate(path)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no conversation", None)], SCHEMA).repartition(5)
    every = spark.createDataFrame([(c,) for c in paths], "conv_id int")
    assert {tuple(r) for r in conversation_tree(turns, every).collect()} == plainly(paths)


def test_no_conversations_or_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_tree(nothing).count() == 0
    found = conversation_tree(nothing, spark.createDataFrame([(4,), (2,), (4,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]


def test_turns_with_one_number_have_a_fixed_order(spark):
    rows = [(c, 1, role, text, None) for c in (1, 2) for role, text in [("a", "x"), ("b", "y"), ("a", "z")][::(-1) ** c]]
    assert {(r.depth, r.n_convs) for r in conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()} == {(d, 2) for d in range(4)}
