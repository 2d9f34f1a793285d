"""Toxic passages against brute force and held-out labels. All texts and insults are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from gmvlake.llm import toxicity
from gmvlake.llm.toxicity import Model, fit, scored, segments


def best_cover(at, scores, gap, n):
    """Maximal segments by definition: the best one, then the same on what is left and right of it."""
    value = np.full(n, -gap)
    value[at] = scores

    def inside(low, high):
        best = max(((round(value[a:b].sum(), 9), a - b, -a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return inside(low, a) + [(a, b)] + inside(b, high)
    return inside(0, n)


def test_segments_match_their_definition():
    for seed in range(60):
        pick = random.Random(seed)
        n = pick.randrange(1, 26)
        at = np.array(sorted(pick.sample(range(n), pick.randrange(1, n + 1))))
        scores = np.array([pick.randrange(1, 40) / 7 for _ in at])
        gap = pick.choice([0.3, 1.1, 2.3])
        assert [(a, b) for a, b, _ in segments(at, scores, gap)] == best_cover(at, scores, gap, n)
    assert segments(np.zeros(0, int), np.zeros(0), 1.0) == []


def corpus(n, seed=1):
    pick = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = [f"w{''.join(pick.choices('abcdefg', k=3))}" for _ in range(pick.randrange(5, 300))]
        labels.append(int(i % 4 == 0))
        for _ in range(3 * labels[-1]):
            words.insert(pick.randrange(min(len(words), 20)), pick.choice(["Fnord,", "blarg", "GRUMP"]))
        texts.append(" ".join(words))
    return texts, labels


def test_held_out_documents_are_told_apart(spark, documents):
    texts, marks = corpus(600)
    labels = spark.createDataFrame([*enumerate(marks), (None, 1), (3, None)], "doc_id long, toxic int")
    rows = documents([*texts, None, "", "fnord " * 40])
    found = {r.doc_id: r for r in scored(rows, fit(rows, labels)).collect()}
    wrong = [i for i, mark in enumerate(marks) if (found[i].toxicity >= 0.5) != bool(mark)]
    assert len(wrong) < 6 and len(found) == 603
    assert found[600].toxicity == found[601].toxicity < 0.5 < found[602].toxicity
    assert found[600].passages == [] and found[602].passages[0][:2] == (0, 40)


def test_long_texts_full_of_toxic_words_are_ranked(spark, documents):
    texts, marks = corpus(600)
    texts = [f"{text} {'fnord blarg grump ' * 2000}" if mark and i % 8 == 0 else text for i, (text, mark) in enumerate(zip(texts, marks))]
    found = scored(documents(texts), fit(documents(texts), spark.createDataFrame([*enumerate(marks)], "doc_id long, toxic int"))).collect()
    assert all(0 <= r.toxicity <= 1 for r in found)
    toxic, other = ([r.toxicity for r in found if marks[r.doc_id] == mark] for mark in (1, 0))
    assert np.mean(np.array(toxic)[:, None] > np.array(other)) > 0.95


def test_without_labels_of_both_kinds_nothing_is_toxic(spark, documents):
    rows = documents(["fnord", "a b c", None])
    for labels in ([], [(0, 1), (1, 1)]):
        found = scored(rows, fit(rows, spark.createDataFrame(labels, "doc_id long, toxic int"))).collect()
        assert len(found) == 3 and all(r.toxicity < 0.5 for r in found)
    assert scored(rows.limit(0), Model(np.zeros(0, int), np.zeros(0))).count() == 0


def test_a_long_text_is_measured_in_parts(monkeypatch):
    texts = ["so very blarg and then " * 50 + "x" * 90 + " blarg", "short blarg"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    words, _ = toxicity.buckets(np.frombuffer(b"blarg", np.uint8), np.array([0, 5]))
    model = Model(words, np.array([3.0]), gap=0.1)
    whole = [b.to_pydict() for b in toxicity._measured([batch], model, True)]
    stretches = toxicity.stretches
    monkeypatch.setattr(toxicity, "blocks", lambda b: __import__("gmvlake.llm.texts", fromlist=["blocks"]).blocks(b, size=64))
    monkeypatch.setattr(toxicity, "stretches", lambda *a: stretches(*a, size=64))
    parts = [b.to_pydict() for b in toxicity._measured([batch], model, True)]
    assert {k: sum((p[k] for p in parts), []) for k in whole[0]} == whole[0]
