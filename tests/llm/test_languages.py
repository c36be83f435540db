"""Language identification where there is nothing to learn from, on made-up texts."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm import language_id
from cartcast.llm.common import tokenizer_file


def test_without_labels_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en"), (3, "12", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs, F.lit(True), tokenizer_file("piece_bpe_32k.model"))
    assert sorted(map(tuple, language_id.identify(docs, model).collect())) == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]


def test_words_of_any_length_sum_over_all_segmentations():
    pieces = ["▁", "a", "b", "▁a", "ab", "bab"]
    hashes = [h[0, 0] for p in pieces for n, h in language_id._windows(language_id._codes([p]), len(p)) if n == len(p)]
    prob = np.array([[0.2, 0.1], [0.3, 0.2], [0.1, 0.3], [0.2, 0.1], [0.15, 0.2], [0.05, 0.1]])
    unknown = np.array([1e-6, 1e-5])
    model = language_id.PieceModel(["x", "y"], np.zeros(2), np.array(hashes, dtype=np.uint64), prob.copy(), unknown, 3)
    rng = random.Random(4)
    words = ["".join(rng.choices("abz", (5, 5, 1), k=k)) for k in (1, 7, 47, 48, 49, 50, 200)]
    for word, found in zip(words, model.word_scores(words)):
        text, sums = "▁" + word, [[Fraction(1)] * 2]
        for end in range(1, len(text) + 1):
            ways = [(sums[end - len(p)], q) for p, q in zip(pieces, prob) if text[:end].endswith(p)]
            if text[end - 1] not in pieces:
                ways.append((sums[end - 1], unknown))
            sums.append([sum(before[k] * Fraction(float(q[k])) for before, q in ways) for k in range(2)])
        assert found == pytest.approx([math.log(s.numerator) - math.log(s.denominator) for s in sums[-1]])
