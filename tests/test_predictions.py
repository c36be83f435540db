"""Rules that predictions by class, cascades and global orders must obey."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartcast.operators import evaluate, models
from cartcast.plans import features
from cartcast.plans import models as jobs

PAIR = ["user_id", "item_id"]


@pytest.mark.parametrize("k", [0, 1, 700, 1999, 5000])
def test_first_rows_of_a_global_order(spark, k):
    rng = random.Random(1)
    rows = [(i, rng.choice([0.5, 0.5, 0.5, rng.random()])) for i in range(2000)]
    scored = spark.createDataFrame(rows, "user_id long, score double").repartition(5)
    found = evaluate.GlobalOrder.of(scored, [F.desc("score"), F.asc("user_id")]).first(k)
    assert sorted(r.user_id for r in found.collect()) == sorted(i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:k])


def test_cascade_keeps_the_buying_class_of_each_shortlist(spark, sf001, tmp_path):
    rows = jobs.model_cascade(spark, sf001, penalties=(2.0, 0.5), shortlist=500, trees=5, out_dir=str(tmp_path)).collect()
    assert rows and {r.c for r in rows} <= {2.0, 0.5} and all(r.score > 0.5 for r in rows)
    metrics = {r.c: r.predicted for r in spark.read.parquet(str(tmp_path / "metrics")).collect()}
    assert metrics == {c: sum(r.c == c for r in rows) for c in (2.0, 0.5)}
    recent = features.recent_click_candidates(spark, sf001)
    assert rows and len({(r.c, r.user_id, r.item_id) for r in rows}) == len(rows) and recent.count() > 0


def test_class_predictions_follow_their_scores(spark, sf001, tmp_path):
    fits = {"logistic_score": jobs.CLASSIFIERS["logistic_score"], "forest_classify": lambda t: models.forest_classifier_scorer(t, trees=5, depth=4)}
    found = jobs.class_predictions(spark, sf001, fits, str(tmp_path))
    rows = found.collect()
    candidates = {(r.user_id, r.item_id) for r in features.recent_click_candidates(spark, sf001).collect()}
    for name in fits:
        assert {(r.user_id, r.item_id) for r in rows if r.model == name} == candidates
    assert all(r.predicted_class == (r.score > 0.5) and r.kept == (r.predicted_class == 1 and not r.repurchase) for r in rows)
    fixed = {(r.user_id, r.item_id) for r in features.minimum_slice_predictions(spark, sf001, k=50_000).collect()}
    assert {(r.user_id, r.item_id) for r in rows if not r.repurchase} == fixed
    assert {r.model for r in spark.read.parquet(str(tmp_path / "metrics")).collect()} == set(fits)


def test_repeated_predictions_do_not_read_the_log_again(spark, sf0001):
    inputs = jobs.ModelInputs(spark, sf0001)
    scored = inputs.score_counts.select(*PAIR, F.lit(0.5).alias("score"))
    expected = {tuple(r) for r in jobs.predict_top_k(inputs, scored, 20).collect()}
    inputs.store_scoring()
    scored = inputs.score_counts.select(*PAIR, F.lit(0.5).alias("score"))
    again = jobs.predict_top_k(inputs, scored, 20)
    assert not again.inputFiles()
    assert {tuple(r) for r in again.collect()} == expected
