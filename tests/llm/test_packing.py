"""Word-wise encoding and packing, against the tokenizer itself and against exact round trips.

All texts are made up here.
"""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartcast.llm import packing
from cartcast.llm.common import tokenizer_file
from cartcast.llm.word_encoder import Encoder

ODD_TEXTS = [None, "", " ", "  a b", "a  b", "don't  DON'T", "x" * 5000, "a\n b", "a\n\nb\n", "Straße ΑΣ Σ", "中文 text", "<|endoftext|> hi", "é é", "İstanbul", "1234 12.5%", "'s 's a 's b'll", "\x00a", "\x01a b", "a\xa0b", "long " * 30_000]


@lru_cache
def tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def words(path: str, text: str | None) -> bytes:
    return np.array(tokenizer(path).encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_tokenizers_ids(name, monkeypatch):
    monkeypatch.setattr("cartcast.llm.word_encoder.KNOWN_WORDS", 50)  # so that tables fill and are replaced
    encoder, rng = Encoder(tokenizer_file(name)), random.Random(5)
    assert encoder.by_word
    signs = ["a", "Bc", "é", "ß", "'s", "'", "7", "42", ".", ",", "-", " ", " ", " ", "  ", "\n", "\t", "\r\n", "“", "€", "²", "ſ", "́"]
    texts = [*ODD_TEXTS, *("".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(3000))]
    expected = encoder._whole([t or "" for t in texts])
    assert encoder.encode(pa.array(texts)) == expected
    assert expected[6] == words(tokenizer_file(name), texts[6])


def laid_out(plan: packing.Plan, counts: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
    """Per window the (offset, size) of its parts, after checking that parts cover each piece."""
    found: dict[int, list[tuple[int, int]]] = {}
    for length, count in counts.items():
        for rank in range(count):
            cut = 0
            while cut < length:
                size, window, offset = (int(x[0]) for x in plan.find(np.array([length]), np.array([cut]), np.array([rank])))
                assert 0 < size <= length - cut
                found.setdefault(window, []).append((offset, size))
                cut += size
    return found


@pytest.mark.parametrize("kind", ["mixed", "one length", "awkward", "short"])
def test_windows_are_gapless_and_few(kind):
    rng = random.Random(9)
    for capacity in (1, 7, 64):
        lengths = {"mixed": range(1, capacity + 1), "one length": [capacity // 2 + 1], "awkward": [capacity * 2 // 3 + 1, capacity], "short": [1, 2]}[kind]
        counts = {n: rng.randint(1, 90) for n in lengths if n <= capacity}
        plan, n_windows = packing.plan_windows(np.array(list(counts)), np.array(list(counts.values())), capacity)
        found = laid_out(plan, counts)
        assert sorted(found) == list(range(n_windows))
        for parts in found.values():
            at = 0
            for offset, size in sorted(parts):
                assert offset == at
                at += size
            assert at <= capacity
        assert n_windows == -(-sum(n * c for n, c in counts.items()) // capacity)


def test_best_fit_decreasing_places_whole_pieces_where_it_can():
    plan, n_windows = packing.plan_windows(np.array([6, 5, 4, 3]), np.array([1, 1, 1, 1]), 10)
    assert n_windows == 2
    where = {n: tuple(int(x[0]) for x in plan.find(np.array([n]), np.array([0]), np.array([0]))) for n in (6, 5, 4, 3)}
    assert where == {6: (6, 0, 0), 5: (5, 1, 0), 4: (4, 0, 6), 3: (3, 1, 5)}


def test_packed_documents_give_back_every_id(spark):
    path, rng = tokenizer_file("word_bpe_49k.json"), random.Random(2)
    texts = [*ODD_TEXTS, *("word " * rng.randint(1, 90) for _ in range(300)), *["the same text " * 12] * 150]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    packed = packing.pack_documents(docs, path, 2, capacity=64)
    rows = packed.collect()
    found: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(found.get(r.doc_id, b"")) and r.length * 4 == len(r.ids)
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    end = (2).to_bytes(4, "little")
    assert found == {i: words(path, t) + end for i, t in enumerate(texts)}
    assert all(r.doc_tokens * 4 == len(found[r.doc_id]) for r in rows)

    windows = {r.sequence_id: r for r in packing.joined_windows(packed, pad_id=9, capacity=64).collect()}
    assert len(windows) == -(-sum(r.length for r in rows) // 64)
    for r in rows:
        assert bytes(windows[r.sequence_id].ids)[4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)
    assert all(len(w.ids) == 4 * 64 or (w.n_tokens & (w.n_tokens - 1) == 0 and len(w.ids) == 4 * w.n_tokens) for w in windows.values())


def test_packing_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2).count() == 0


def test_rows_that_repeat_an_id_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2).select("doc_id", "length", F.col("offset") + F.col("length")).collect()
    assert sorted((r[0] or 0, r[1]) for r in rows) == [(0, 1), (1, 3), (1, 3)] and max(r[2] for r in rows) == 7
