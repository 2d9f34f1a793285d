"""Toxic passages by maximum-scoring segments.

Every word carries its log-odds between toxic and other texts, smoothed by a
Dirichlet prior on how common it is overall; only words that are surely more common in toxic
texts score above zero. One linear scan finds all disjoint passages whose
score can't be raised by making them longer or shorter.

Long texts reach high scores by chance. The best score of ``n`` words of ordinary text
follows an extreme-value distribution, so a passage of score ``s`` is expected
``K * n * exp(-L * s)`` times by chance. ``L`` follows from the word scores, ``K`` from ordinary
texts. A text's probability combines its best passage and the sum of all, both seen this way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmvlake.llm.hashing import distinct
from gmvlake.llm.quality import held_out
from gmvlake.llm.texts import blocks, split_words, stretches

#: Words are told apart by this many bits of their hashes, which bounds the model.
WORD_BITS = 20
#: Labelled documents that a model is trained on at most: one in four of them sets the calibration.
TRAINING_DOCUMENTS = 200_000
#: Weight of the prior, as a share of all counted words.
PRIOR = 0.1
#: Standard deviations by which a word's log-odds are lowered, and what must be left of them.
CAUTION, LEAST_ODDS = 1.6, 0.7
#: Passages expected less often than this by chance are reported.
MOST_EXPECTED = 0.05

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

_MEASURES = "n_words long, n_passages long, best double, total double"
_PASSAGES = "array<struct<first_word: long, end_word: long, expected: double>>"


@dataclass
class Model:
    """Scores of the words that speak for toxicity; every other word costs ``gap``."""

    words: np.ndarray
    scores: np.ndarray
    gap: float = 0.01
    decay: float = 1.0  # L
    log_rate: float = 0.0  # of K
    weights: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0, -3.0]))

    def log_expected(self, score, n_words):
        """Logarithm of how many passages of this score ordinary text of this length has by chance.

        The number itself is too small for a double where a long text is full of toxic words.
        """
        return self.log_rate + np.log(np.maximum(n_words, 1)) - self.decay * np.asarray(score)

    def probability(self, n_words: np.ndarray, n_passages: np.ndarray, best: np.ndarray, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(n_words, n_passages, best, total) @ self.weights, -50, 50)))

    def features(self, n_words, n_passages, best, total) -> np.ndarray:
        surprise = lambda score: np.where(n_passages > 0, -self.log_expected(score, n_words), 0)
        return np.column_stack([surprise(best), surprise(total), n_passages > 0, np.ones(len(best))])


def buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word, A-Z in lower case, and where each text's words begin."""
    words = split_words(data, offsets, _SEPARATORS)
    return (words.hashes(lower=True) >> np.uint64(64 - WORD_BITS)).astype(np.int64), words.first


def segments(at: np.ndarray, scores: np.ndarray, gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments: first and end word, and score.

    ``at`` and ``scores`` are the places and values of the words above zero, in order; each word
    between them costs ``gap``. Segments found so far are kept with the sums before their first
    and after their last word; a new word either stands alone or joins all back to the nearest
    segment that begins lower and ends lower.
    """
    after = np.cumsum(scores) - gap * (at - np.arange(len(at)))
    found: list[tuple[int, int, float, float, int]] = []
    for place, low, high in zip(at.tolist(), (after - scores).tolist(), after.tolist()):
        first, before = place, len(found) - 1
        while True:
            while before >= 0 and found[before][2] >= low:
                before = found[before][4]
            if before < 0 or found[before][3] >= high:
                break
            first, _, low, _, lower = found[before]
            del found[before:]
            before = lower
        found.append((first, place + 1, low, high, before))
    return [(first, end, high - low) for first, end, low, high, _ in found]


def _measured(batches: Iterator[pa.RecordBatch], model: Model, passages: bool) -> Iterator[pa.RecordBatch]:
    known = np.zeros(1 << WORD_BITS, np.float32)
    known[model.words] = model.scores
    for batch in batches:
        for row, end, data, offsets in blocks(batch):
            n_words, places, scores = np.zeros(end - row, np.int64), [[] for _ in range(end - row)], [[] for _ in range(end - row)]
            for text, part, bounds in stretches(data, offsets, _SEPARATORS):
                words, first = buckets(part, bounds)
                hit = np.flatnonzero(known[words])
                owner = np.searchsorted(first, hit, side="right") - 1
                for i in np.unique(owner):
                    mine = hit[owner == i]
                    places[text + i].append(mine - first[i] + n_words[text + i])
                    scores[text + i].append(known[words[mine]].astype(float))
                n_words[text:text + len(bounds) - 1] += np.diff(first)
            found = [segments(np.concatenate(p), np.concatenate(s), model.gap) if p else [] for p, s in zip(places, scores)]
            best = np.array([max((s for *_, s in f), default=0.0) for f in found], float)
            total = np.array([sum(s for *_, s in f) for f in found], float)
            counts = np.array([len(f) for f in found], np.int64)
            out = [*batch.slice(row, end - row).columns, *map(pa.array, (n_words, counts, best, total))]
            names = [*batch.schema.names, "n_words", "n_passages", "best", "total"]
            if passages:
                rare = [[{"first_word": a, "end_word": b, "expected": e} for a, b, s in f if (e := float(np.exp(model.log_expected(s, n)))) < MOST_EXPECTED]
                        for f, n in zip(found, n_words.tolist())]
                out += [pa.array(model.probability(n_words, counts, best, total)),
                        pa.array(rare, pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("expected", pa.float64())])))]
                names += ["toxicity", "passages"]
            yield pa.RecordBatch.from_arrays(out, names)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many other and toxic texts each word occurs."""
    counts = np.zeros((2, 1 << WORD_BITS), np.int64)
    for batch in batches:
        for row, end, data, offsets in blocks(batch):
            labels = batch.column("toxic").to_numpy()[row:end]
            seen = [np.zeros(0, np.int64)]
            for text, part, bounds in stretches(data, offsets, _SEPARATORS):
                words, first = buckets(part, bounds)
                seen.append(distinct(np.repeat(text + np.arange(len(bounds) - 1), np.diff(first)) << WORD_BITS | words))
            seen = distinct(np.concatenate(seen))
            for label in (0, 1):
                counts[label] += np.bincount(seen[labels[seen >> WORD_BITS] == label] & ((1 << WORD_BITS) - 1), minlength=counts.shape[1])
    word = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_pydict({"word": pa.array(word), "other": pa.array(counts[0][word]), "toxic": pa.array(counts[1][word])})


def _word_scores(counts: DataFrame) -> Model:
    """Log-odds of each word with a Dirichlet prior in proportion to its overall count, lowered by their error."""
    sums = counts.agg(F.sum("other"), F.sum("toxic")).first()
    if not sums[0] or not sums[1]:
        return Model(np.zeros(0, np.int64), np.zeros(0))
    prior = F.lit(PRIOR) * (F.col("other") + F.col("toxic"))
    size = PRIOR * (sums[0] + sums[1])
    odds = lambda count, total: F.log((F.col(count) + prior) / (F.lit(float(total) + size) - F.col(count) - prior))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))
    score = odds("toxic", sums[1]) - odds("other", sums[0]) - CAUTION * error
    rows = counts.withColumn("score", score).where(F.col("score") > LEAST_ODDS).orderBy("word").collect()  # at most 2**WORD_BITS
    share = [sum(r[name] for r in rows) / total for name, total in (("other", sums[0]), ("toxic", sums[1]))]
    model = Model(np.array([r.word for r in rows], np.int64), np.array([r.score for r in rows], float))
    if not rows:
        return model
    model.gap = max(float(np.log1p(-min(share[0], 0.5)) - np.log1p(-min(share[1], 0.5))), 1e-3)
    chance = np.array([r.other + PRIOR for r in rows]) / sums[0]
    excess = lambda decay: chance @ np.exp(decay * model.scores) + (1 - chance.sum()) * np.exp(-decay * model.gap) - 1
    low, high = 0.0, 1.0
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(50):  # the root above zero of a convex function
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    model.decay = max(high, 0.1)
    return model


def _calibrated(model: Model, rows: list) -> Model:
    """``model`` with the rate of chance passages and the weights of a logistic regression on measured texts."""
    columns = np.array([(r.n_words, r.n_passages, r.best, r.total, r.toxic) for r in rows], float).reshape(-1, 5)
    labels, measures = columns[:, 4], columns[:, :4].T
    if not 0 < labels.sum() < len(labels):
        return model
    other = columns[labels == 0]
    model.log_rate = float(np.log(len(other)) - np.logaddexp.reduce(np.log(np.maximum(other[:, 0], 1)) - model.decay * other[:, 2]))
    x = model.features(*measures)
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (labels - p) - 0.1 * w), -5, 5)
    model.weights = w
    return model


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """A model of ``labels.toxic``, from at most ``most`` labelled documents outside the held-out fifth.

    Those with the smallest hashes of their ids are taken. Null labels and ids are left out; without
    labels of both kinds every text gets the same low score.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").where(~held_out())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``most`` ids and labels
    calibrates = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    counts = (rows.where(~calibrates).select("text", "toxic").mapInArrow(_counted, "word long, other long, toxic long")
              .groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).persist())
    try:
        model = _word_scores(counts)
    finally:
        counts.unpersist()
    measured = rows.where(calibrates).select("text", "toxic").mapInArrow(partial(_measured, model=model, passages=False), f"text string, toxic int, {_MEASURES}")
    return _calibrated(model, measured.drop("text").collect())  # a few numbers for each of at most ``most`` documents


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``toxicity`` (a probability) and the toxic ``passages`` of every row.

    Passages are in order, as places in the text's words (runs of letters), with the number of
    such passages expected by chance. A null text counts as empty; other columns are ignored.
    """
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(partial(_measured, model=model, passages=True), f"doc_id {kind}, text string, {_MEASURES}, toxicity double, passages {_PASSAGES}")
    return found.select("doc_id", "toxicity", "passages")
