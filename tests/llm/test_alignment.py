"""Token alignment against a direct computation on whole texts. All texts are made up."""

import os
import random
from collections import Counter, defaultdict

import pytest

from gmvlake.llm import alignment
from gmvlake.llm.alignment import Tokenizers, aligned, pair_counts


@pytest.fixture(scope="module")
def tokenizers(vocabulary):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Tokenizers(vocabulary, file.read())


def directly(texts, tokenizers):
    """Per text: tokens of A and B, groups as text, and links, all pairs of tokens compared."""
    a_bytes, b_bytes = (side.to_pylist() for side in tokenizers._bytes)
    out = []
    for text in texts:
        full = " " + (text or "")
        a, b = tokenizers._a.encode(full, add_special_tokens=False).ids, tokenizers._b.encode(text or "")
        if not text or not b"".join(a_bytes[i] for i in a) == full.encode() == b"".join(b_bytes[i] for i in b):
            out.append((0, 0, "", []))
            continue
        spans = []
        for ids, sizes in ((a, a_bytes), (b, b_bytes)):
            end, side = 0, []
            for i in ids:
                side.append((i, end, end := end + len(sizes[i])))
            spans.append(side)
        links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
        groups, last = [], 0
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if last < e <= end) for side in spans))
            last = end
        out.append((len(a), len(b), ";".join(groups), links))
    return out


def texts():
    pick = random.Random(4)
    signs = ["the", "Straße", "naïve", " ", "  ", "\n", "\t", ",", "don't", "1234", "日本語", "🙂", "<|endoftext|>", "</s>", " ", "\x00", "x" * 30, "ﬁ", "a", "b"]
    return [None, "", " ", "a", "▁ marked", "  two  spaces "] + ["".join(pick.choices([*signs, " ", " "], k=pick.randrange(1, 40))) for _ in range(150)] + ["the same text twice"] * 2


@pytest.mark.parametrize("held", [10**6, 40, 0])
def test_alignment_matches_whole_texts(spark, documents, tokenizers, held):
    rows, expected = texts(), directly(texts(), tokenizers)
    counts = Counter(pair for *_, links in expected for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    found = {r.doc_id: r for r in aligned(documents(rows), tokenizers, held=held).collect()}
    assert len(found) == len(rows)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        assert (found[i].n_a, found[i].n_b, found[i].groups, found[i].n_links) == (n_a, n_b, groups, len(links)), rows[i]
        assert found[i].n_groups == (groups.count(";") + 1 if groups else 0)
        assert (found[i].n_best, found[i].count_sum) == (sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
    if held == 0:
        assert {(r.a, r.b): r.n for r in pair_counts(documents(rows), tokenizers).collect()} == counts


def test_long_texts_are_cut_before_words(tokenizers, monkeypatch):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": ["some words and-signs  here " * 40]})
    def sums():
        return [sum(p.sums(p.counts[i]) for p in parts).tolist() for _, _, parts in alignment._aligned(batch, tokenizers, False) for i in range(3)]
    whole = sums()
    monkeypatch.setattr(alignment, "PART_BYTES", 50)
    assert sums() == whole
    assert len(next(alignment._aligned(batch, tokenizers, False))[2]) > 5


def test_an_empty_table_has_no_alignment(documents, tokenizers):
    assert aligned(documents(["a"]).limit(0), tokenizers).count() == 0
