"""Archives, URL lists, text rules and the quality classifier on small made-up input."""

import datetime as dt
import hashlib
import re
from collections import Counter

import numpy as np

from gmvlake.llm import line_frequency, quality, url_lists, warc


def test_archive_round_trip_in_chunks(spark, tmp_path):
    html = [None, "", "x" * 99, "x" * 99, "é" * 5000, "y" * 100, "é" * 5000, "y" * 100, "y" * 100, "\r\n\r\n" * 40]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, digest int")
    warc.write(pages.repartition(3), str(tmp_path / "a"), chunk_bytes=64)
    first = {}
    for r in sorted(warc.read(spark, str(tmp_path / "a")).collect()):
        payload = (html[r.page_id] or "").encode()
        original = first.setdefault(payload, r.page_id) if len(payload) >= 100 else r.page_id
        other = original if original != r.page_id else None
        assert tuple(r) == (r.page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if other is not None else "response", other)
    assert spark.read.parquet(str(tmp_path / "a")).where("length(data) > 700").count() == 0
    warc.write(pages.limit(0), str(tmp_path / "b"))
    assert warc.read(spark, str(tmp_path / "b")).count() == 0


def test_pages_with_one_id_or_none_are_records_of_their_own(spark, tmp_path):
    rows = [(None, "a" * 500), (None, "b" * 700), (3, "c" * 500), (3, "c" * 500), (3, "d" * 900), (1, "d" * 900), (4, "c" * 500)]
    pages = spark.createDataFrame([(i, "http://a.example", h) for i, h in rows], "page_id long, url string, html string")
    warc.write(pages.coalesce(1), str(tmp_path / "a"), chunk_bytes=64)
    found = Counter((r.page_id, r.payload_digest, r.refers_to) for r in warc.read(spark, str(tmp_path / "a")).collect())
    other = {(3, "d"): 1, (4, "c"): 3}
    assert found == Counter((i, hashlib.sha256(h.encode()).hexdigest(), other.get((i, h[0]))) for i, h in rows)


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame([("Bad.example", "spam", day(5), True), ("bad.example", "spam", day(10), False), ("bad.example", "ads", day(7), True),
                                     ("bad.example", "ads", day(7), True), (None, "spam", day(1), True), ("tie.example", "spam", day(3), True), ("tie.example", "spam", day(3), False)],
                                    "host string, category string, listed_at timestamp, listed boolean")
    urls = [("http://www.bad.example/x", 4), ("https://u:p@BAD.example:80", 5), ("http://a.b.bad.example?q", 8), ("http://bad.example/", 10), ("http://notbad.example/", 8), (None, 8), ("http://tie.example", 4), ("http://bad.example", None)]
    captures = spark.createDataFrame([(i, u, day(d) if d else None, "x") for i, (u, d) in enumerate(urls)], "page_id long, url string, fetched_at timestamp, domain string")
    found = {r.page_id: r.categories for r in url_lists.judge_captures(captures, entries).collect()}
    assert found == {0: [], 1: ["spam"], 2: ["ads", "spam"], 3: ["ads"], 4: [], 5: [], 6: [], 7: []}


def test_text_counters_match_brute_force(documents):
    line = "a b c d e f g h i j"
    texts = [None, "", " \n\t\n", "one # | two\none # | two\n\n", f"{line}\nx {line} y\n{line}", "z " * 40, "é" * 30, " ".join(map(str, range(50)))]
    for r in line_frequency.text_counters(documents(texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert tuple(r)[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_boilerplate_lines_reject_depleted_documents(spark):
    menu = " ".join(f"menu{i}" for i in range(40))
    letters = lambda n: "".join(chr(97 + int(c)) for c in str(n))  # digits count as alike in lines
    own = lambda i: " ".join(f"{letters(i)}x{letters(k)}" for k in range(60))
    rows = [(i, f"{menu}\n{own(i)}", "a") for i in range(30)] + [(50, f"  {menu.upper()}\nonly this", "a"), (51, menu, "b"), (52, None, None)]
    rows += [(100 + i, own(999), "a") for i in range(30)]  # copies of one clean text
    found = {r.doc_id: (r.n_line_words, r.kept) for r in line_frequency.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: (40, True) for i in range(30)} | {50: (40, False), 51: (0, True), 52: (0, False)} | {100 + i: (0, True) for i in range(30)}


def test_shared_lines_are_cut_from_texts_of_a_large_host(spark):
    letters = lambda n: "".join(chr(97 + int(c)) for c in str(n))
    own = lambda i: f"first {letters(i)}\n\n"
    rows = [(i, own(i) + ("All rights reserved 2024\n" if i < 12 else "") + f"last {letters(i)}", "a") for i in range(300)] + [(900, None, "a")]
    found = {r.doc_id: (r.n_line_words, r.text_left) for r in line_frequency.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: (4 if i < 12 else 0, own(i) + f"last {letters(i)}") for i in range(300)} | {900: (0, None)}


def test_classifier_separates_held_out_documents(spark):
    random = np.random.default_rng(1)
    words = ["the", "of", "and", "river", "stone", "walked", "under", "light"]
    good = lambda: " ".join(random.choice(words, 80)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in random.choice(words, 80))
    rows = [(i, bad() if i % 3 == 0 else good(), int(i % 3 != 0)) for i in range(300)] + [(1000, None, 1), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(table.drop("quality"), table.drop("text"))
    found = quality.scored(table, model).withColumn("test", quality.held_out()).where("test and doc_id < 1000").collect()
    assert len(found) > 30 and np.mean([(r.quality_score > 0.5) == r.quality for r in found]) > 0.95
    odd = quality.scored(table, model).where("doc_id >= 1000").collect()
    assert odd[0].quality_score == odd[1].quality_score and 0 <= odd[0].quality_score <= 1


def test_scores_do_not_depend_on_neighbouring_texts():
    model = quality.train(["a" * 300, "B!" * 200], np.array([1.0, 0.0]), steps=3)
    texts = [b"", b"x", b"hello there " * 50, b"", b"B!" * 333]
    offsets = np.cumsum([0, *map(len, texts)])
    together = model.scores(np.frombuffer(b"".join(texts), np.uint8), offsets)
    apart = [model.scores(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
    assert np.allclose(together, apart, atol=1e-5)
