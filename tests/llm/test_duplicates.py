"""Near-duplicate groups, repeated passages and benchmark leaks against brute force. All texts are made up."""

import hashlib
import random
import re

import numpy as np

from gmvlake.llm import near_duplicates as near
from gmvlake.llm.components import components
from gmvlake.llm.decontaminate import distance, leaks
from gmvlake.llm.near_duplicates import near_duplicates, trees_for
from gmvlake.llm.substrings import removal_digests, without_repeats

WORD = r"[^\x20\x09-\x0D]+"


def prose(seed, n, vocabulary=300):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (3, 2)], "a long, b long")
    found = {r.node: r.component for r in components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(9)}
    assert components(links.limit(0), "a", "b").count() == 0


def test_near_duplicates_match_brute_force(spark, documents):
    base, texts = prose(1, 120), [None, "", "  \n", "One", "one", "a b"]
    for seed in range(60):  # copies with a few words changed, some on either side of the limit
        words, pick = base.copy(), random.Random(seed)
        for _ in range(pick.randrange(14)):
            words[pick.randrange(120)] = f"x{pick.random()}"
        texts.append(" ".join(words))
    texts += [texts[10], texts[10].upper()] + [" ".join(prose(100 + i, 80)) for i in range(20)]
    sets = []
    for text in texts:
        words = re.findall(WORD, (text or "").lower())
        sets.append(set(zip(words, words[1:])) or {tuple(words)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(documents(texts), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_pairs_sharing_differences_from_a_leader_are_all_links_and_few_others(spark):
    pick, leader = random.Random(5), set(range(200))
    sets = {0: leader}
    for i in range(1, 150):  # some share a second set of changes, so that they are linked without the leader
        changed = set(random.Random(i % 5).sample(range(200), pick.randrange(45))) | set(pick.sample(range(200), pick.randrange(12)))
        sets[i] = leader - changed | {1000 * (i % 5 + 1) + c if pick.random() < 0.9 else 10**6 * i + c for c in changed}
    similar = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    outside = {i for i in sets if not similar(i, 0)}
    members = spark.createDataFrame([(0, i, i if i in outside else 0, i in outside) for i in sets], "leader long, doc_id long, label long, outside boolean")
    stored = spark.createDataFrame([(i, np.array(sorted(s), np.uint64).tobytes()) for i, s in sets.items()], "doc_id long, shingles binary")
    found = {(r[0], r[1]) for r in near._sharing_differences(members, stored, 80).select("a.doc_id", "b.doc_id").collect()}
    links = {(a, b) for a in outside for b in sets if a != b and b and similar(a, b)}
    assert len(links) > 100 and links <= found
    assert len(found) < len(outside) * len(sets) / 2


def test_strangers_that_meet_by_chance_are_told_apart_by_sketches(spark, documents, monkeypatch):
    texts, asked, read = [], [], near.shingle_sets
    for i in range(300):  # three texts with one beginning share half of their words: they meet in nodes, but are no copies
        texts.append(" ".join([f"t{i // 3}x{k}" for k in range(130)] + [f"o{i}x{k}" for k in range(65)]))
    texts += [texts[0] + " more", texts[1] + " more"]
    monkeypatch.setattr(near, "shingle_sets", lambda ids, *rest: asked.append(ids.distinct().count()) or read(ids, *rest))
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(texts), width=1).collect()}
    assert found == {i: i for i in range(300)} | {300: 0, 301: 1}
    assert sum(asked) < 20  # whole sets are read for the copies alone


def test_an_id_with_two_texts_stands_for_one_set(spark):
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l"), (4, "m n")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_more_trees_for_more_recall():
    assert trees_for(0.5, 0.8) < trees_for(0.99, 0.8) < trees_for(0.9999, 0.8)
    assert trees_for(0.9999, 0.8, 15) >= 47  # 29 would do if trees did not share minwise values


def test_similar_pairs_are_found_when_nodes_branch_further(spark, documents, monkeypatch):
    monkeypatch.setattr(near, "SMALL_NODE", 0)  # as if every node were large, down to the last depth
    monkeypatch.setattr(near, "LAST_DEPTH", 9)
    texts = []
    for i in range(300):  # all share a template; each text and the next one are just over the limit
        words = [f"t{k}" for k in range(150)] + [f"o{i}x{k}" for k in range(50)]
        changed = set(random.Random(i).sample(range(200), 22))
        texts += [" ".join(words), " ".join(f"c{i}x{k}" if k in changed else w for k, w in enumerate(words))]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(texts), width=1).collect()}
    assert found == {i: i - i % 2 for i in range(600)}


def test_repeated_passages_match_brute_force(spark, documents):
    shared, texts = prose(3, 70), [None, "", "a b"]
    for seed in range(12):
        pick = random.Random(seed)
        start = pick.randrange(25)
        texts.append("\n".join([" ".join(prose(seed + 50, 30)), " ".join(shared[start:start + pick.choice([45, 49, 50, 60])]), "end"]))
    texts += [texts[5], " ".join(["same"] * 130), " ".join(["same"] * 60)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        kept = [w for k, w in enumerate(words) if k not in gone]
        expected[i] = len(words), len(gone), kept
    rows = documents(texts)
    found = {r.doc_id: r for r in removal_digests(rows).collect()}
    for i, (n, removed, kept) in expected.items():
        assert (found[i].n_words, found[i].n_removed) == (n, removed)
        assert found[i].kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    cut = {r.doc_id: r.text for r in without_repeats(rows).collect()}
    assert without_repeats(rows).columns == rows.columns
    assert {i: re.findall(WORD, t or "") for i, t in cut.items()} == {i: kept for i, (_, _, kept) in expected.items()}
    assert all(cut[i] == texts[i] for i, (_, removed, _) in expected.items() if not removed)


def test_leaks_with_edits_are_found_and_clean_texts_are_not(spark, documents):
    items = [prose(200 + i, 20 + i) for i in range(12)]
    texts, planted = [None, "", "short"], {}
    for i, item in enumerate(items):
        words, pick = item.copy(), random.Random(i)
        for _ in range(i % 4):  # up to three changed words
            words[pick.randrange(3, len(words))] = "changed"
        planted[len(texts)] = i
        texts.append(" ".join(prose(300 + i, 40) + [w.title() + "," for w in words] + prose(400 + i, 40)))
    texts += [" ".join(prose(500 + i, 300)) for i in range(20)]
    benchmark = spark.createDataFrame([(i, " ".join(w), 0) for i, w in enumerate(items)] + [(90, None, 0), (91, "too short", 0), (None, "x", 0)], "item_id long, text string, doc_id int")
    found = {r.doc_id: (r.item_id, r.first_word) for r in leaks(documents(texts), benchmark).collect()}
    assert found == {doc: (item, 40) for doc, item in planted.items()}
    assert leaks(documents(texts), benchmark.limit(0)).count() == 0


def test_an_item_after_many_known_words_is_found(spark, documents):
    item, before = prose(600, 30, 10**6), prose(601, 20, 10**6)
    benchmark = spark.createDataFrame([(1, " ".join(before + item[:10])), (2, " ".join(item))], "item_id long, text string")
    texts = [" ".join(before + item)]  # every word pair before the item occurs in the other one
    assert {(r.item_id, r.first_word) for r in leaks(documents(texts), benchmark).collect()} == {(1, 0), (2, 20)}


def test_leaks_with_edits_anywhere_match_brute_force(spark, documents):
    items, texts = [prose(700 + i, n, 10**6) for i, n in enumerate([8, 10, 15, 30, 50, 120, 200])], []
    for i, item in enumerate(items):
        for seed in range(12):  # around the allowed number of edits
            words, pick = item.copy(), random.Random(100 * i + seed)
            for _ in range(len(item) // 5 + seed % 3):
                at = pick.randrange(len(words))
                words[at:at + pick.randrange(2)] = [f"x{pick.random()}"[:9].replace(".", "")] * pick.randrange(2)
            texts.append(" ".join(prose(seed, 25) + words + prose(seed + 50, 25)))
    codes = {}
    code = lambda text: np.array([codes.setdefault(w, len(codes)) for w in text.split()])
    expected = {}
    for doc, text in enumerate(texts):
        for i, item in enumerate(items):
            edits, first, end = distance(code(" ".join(item)), code(text))
            if edits <= len(item) // 5:
                expected[doc, i] = edits, first, end
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert len(expected) > 50
    assert {(r.doc_id, r.item_id): (r.distance, r.first_word, r.end_word) for r in leaks(documents(texts), benchmark).collect()} == expected


def test_a_shortened_item_at_the_end_of_the_last_text_is_found(spark, documents):
    item = prose(800, 50, 10**6)
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = leaks(documents([" ".join(item[:20] + item[21:])], 1), benchmark).collect()
    assert [(r.doc_id, r.distance, r.first_word, r.end_word) for r in found] == [(0, 1, 0, 49)]
