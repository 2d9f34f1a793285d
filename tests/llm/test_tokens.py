"""Encoding, counting and token tables against the tokenizers library. Texts are random and made up."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gmvlake.llm import bpe_stream, token_counts, token_files

SIGNS = ["a", "b", "the", " the", " ", " ", "\n", "\r\n", "\t", "'s", "'ll", "é", "漢", " ", " ", "\x1c", "<|endoftext|>", "<", "|", "1", "²", "!", "...", "🙂", "«"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    long = ["a" * 3000, "!" * 2500 + "?", " " * 1500 + "x", "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(4000))]
    return [None, "", "   ", *long] + ["".join(pick.choices(SIGNS, k=pick.randrange(40))) for _ in range(600)]


@pytest.fixture(scope="module")
def expected(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_streaming_encoder_and_decoder(documents, texts, expected, vocabulary):
    rows = documents(texts)
    assert {r.doc_id: r.token_ids for r in bpe_stream.encode(rows, vocabulary).collect()} == dict(enumerate(expected))
    for r in bpe_stream.round_trip_digests(rows, vocabulary).collect():
        assert r.n_tokens == len(expected[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, expected[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_encoder_keeps_a_bounded_window(vocabulary):
    encoder = bpe_stream.Encoder(vocabulary)
    run = ("ab" * 5000).encode()
    assert list(encoder.encode([run[i:i + 7] for i in range(0, len(run), 7)])) == list(encoder.encode([run]))
    assert encoder.window < 2000


def test_decoder_waits_for_whole_characters(vocabulary):
    ids = [vocabulary.byte_ids[b] for b in "é🙂".encode()]
    decoder = bpe_stream.TextDecoder(vocabulary)
    parts = [decoder.decode(np.array([i])) for i in ids]
    assert parts == ["", "é", "", "", "", "🙂"]
    assert decoder.decode(np.array(ids[:1]), final=True) == "�"


def test_token_counts(documents, texts, expected, vocabulary):
    found = token_counts.token_counts(documents(texts), vocabulary, limit=20).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found} == {
        i: (len((t or "").encode()), len(e), len(e) > 20) for i, (t, e) in enumerate(zip(texts, expected))}


def test_token_table_round_trip(spark, documents, texts, expected, vocabulary, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write(documents(texts), vocabulary, path, end_id=2)
    found, start = {r.doc_id: r for r in token_files.read(spark, path).collect()}, 0
    checks = {r.doc_id: r.ids_crc32 for r in token_files.read(spark, path, digests=True).collect()}
    for i, ids in enumerate(expected):
        assert (found[i].start, found[i].token_ids) == (start, [*ids, 2])
        assert checks[i] == zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        start += len(ids) + 1


def test_empty_token_table(spark, documents, vocabulary, tmp_path):
    token_files.write(documents([None]).where("doc_id > 5"), vocabulary, str(tmp_path / "empty"), end_id=2)
    assert token_files.read(spark, str(tmp_path / "empty")).count() == 0


@pytest.mark.parametrize("n", [1, 127, 128, 1000, 131_073, 400_000])
def test_coder_is_lossless_and_near_the_entropy(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    counts = np.bincount(ids)
    coder = token_files.Coder(token_files.frequencies(counts))
    block = coder.encode(ids)
    assert (coder.decode(n, **block) == ids).all()
    share = counts[counts > 0] / n
    assert len(block["words"]) * 8 <= 1.01 * n * -(share * np.log2(share)).sum() + 64 * block["lanes"]
