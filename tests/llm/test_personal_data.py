"""The tagger of personal data on long words and long runs of words, all made up here."""

from __future__ import annotations

import random

import numpy as np

from cartcast.llm import personal_data


def test_runs_are_tagged_whole():
    rng = random.Random(6)
    k = len(personal_data.TAGS)
    noise = np.random.default_rng(1)
    tagger = personal_data.Tagger(noise.normal(size=(personal_data.FEATURES, k)), noise.normal(size=(k, k)) * 3)
    words = ["call", "5550142", "x@y", "(327)", "a1", "9" * 300]
    runs = [[rng.choice(words) for _ in range(n)] for n in (1, 5, 5, 100, 700)]
    for run, tags in zip(runs, tagger.tag(runs)):
        own = tagger.weights[personal_data.feature_rows([run])[0]].sum(axis=1)
        best, back = own[0], []
        for scores in own[1:]:
            total = best[:, None] + tagger.moves
            back.append(total.argmax(axis=0))
            best = total.max(axis=0) + scores
        expected = [int(best.argmax())]
        for step in reversed(back):
            expected.append(int(step[expected[-1]]))
        assert list(tags) == expected[::-1]


def test_a_long_line_of_numbers_is_one_run():
    text = " ".join(str(i) for i in range(1000, 1300))
    assert [len(run) for run in personal_data.word_runs(text)] == [300]
    assert personal_data.word_features("a" * 60 + "1") != personal_data.word_features("a" * 60)
