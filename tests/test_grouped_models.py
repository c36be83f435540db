"""Models fitted side by side for regions and days, and the daily features they train on."""

from __future__ import annotations

import random

import pytest

from cartcast.operators import daily, evaluate, grouped_models, models, snapshot
from cartcast.plans import datasets, features, geo
from cartcast.plans import models as jobs
from cartcast.session import checkpoint_dir
from cartcast.sources import read_catalog, read_log

PAIR = ["user_id", "item_id"]


def test_each_group_gets_the_weights_of_its_own_regression(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        g, a, b = "xyz"[i % 3], rng.gauss(0, 1), rng.uniform(0, 200)
        chance = {"x": 0.9 if a > 0 else 0.2, "y": 0.9 if b < 60 else 0.1, "z": 0.0}[g]
        rows.append((g, i, i, a, b, 4.0, int(rng.random() < chance)))
    table = spark.createDataFrame(rows, "g string, user_id long, item_id long, a double, b double, flat double, label int")
    ranges = grouped_models.feature_ranges(table, "g", ["a", "b", "flat"])
    weights = grouped_models.fit_logistic_by_group(table, ranges, "g", ["a", "b", "flat"], c=0.7)
    scored = {r.user_id: r.score for r in grouped_models.score_by_group(table, weights, "g", ["a", "b", "flat"]).collect()}
    assert all(scored[i] is None for i in range(2, 900, 3))  # z has no positive row
    for g in "xy":
        span = {r.g: r.ranges for r in ranges.collect()}[g]
        one = models.with_features(table.filter(f"g = '{g}'").selectExpr("user_id", "label", f"a / {span[0]} a", f"b / {span[1]} b"), ["a", "b"])
        for r in models.logistic_scorer(one, 0.7)(one).collect():
            assert scored[r.user_id] == pytest.approx(r.score, abs=1e-3)


def test_separable_and_rare_labels_converge(spark):
    rows = [("a", i, float(i >= 50) * 1000, int(i >= 50)) for i in range(100)] + [("b", i, float(i), int(i == 0)) for i in range(5000)]
    table = spark.createDataFrame(rows, "g string, i int, v double, label int")
    weights = grouped_models.fit_logistic_by_group(table, grouped_models.feature_ranges(table, "g", ["v"]), "g", ["v"])
    found = grouped_models.score_by_group(table, weights, "g", ["v"]).collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in found if r.g == "a")
    # With a free intercept, the mean score equals the share of positives.
    assert sum(r.score for r in found if r.g == "b") == pytest.approx(1, abs=1e-3)


def test_top_k_by_group_equals_a_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2]), i, i % 7, rng.choice([0.1, 0.5, rng.random()])) for i in range(3000)]
    found = evaluate.top_k_by_group(spark.createDataFrame(rows, "day int, user_id long, item_id long, score double"), "day", 40).collect()
    for day in (1, 2):
        best = sorted((r for r in rows if r[0] == day), key=lambda r: (-r[3], r[1], r[2]))[:40]
        assert sorted(tuple(r) for r in found if r.day == day) == sorted(best)


def test_daily_features_equal_those_of_one_cutoff(spark, sf001):
    events = snapshot.on_catalog(read_log(spark, sf001), read_catalog(spark, sf001))
    checkpoint_dir(spark)
    days = daily.daily_pair_features(events, "2014-11-20 00", "2014-12-18 00").checkpoint()
    for cutoff in ("2014-11-20 00", "2014-12-17 00"):
        snap = datasets.Snapshot(spark, sf001, cutoff)
        expected = snap.pair_counts().join(snap.labelled(), PAIR)
        found = days.filter(days["day"] == daily.day_number(cutoff)).select(*expected.columns)
        assert found.exceptAll(expected).count() == 0 == expected.exceptAll(found).count()


def test_backtest_counts(spark, sf001):
    rows = jobs.daily_backtest_run(spark, sf001, first="2014-12-16 00", k=300).orderBy("cutoff").collect()
    assert [r.cutoff.day for r in rows] == [16, 17, 18]
    last = rows[-1]
    candidates, truth = features.recent_click_candidates(spark, sf001), features.truth_set(spark, sf001)
    assert (last.candidates, last.truth) == (candidates.count(), truth.count())
    assert last.bought_candidates == candidates.join(truth, PAIR, "left_semi").count()
    assert all(0 <= r.hits <= r.bought_candidates and 0 < r.predicted <= 300 for r in rows)


def test_region_models_score_the_pairs_of_their_region(spark, sf001):
    rows = jobs.region_model_run(spark, sf001).collect()
    regions = {r.user_id: r.region for r in geo.user_region_groups(spark, sf001).collect()}
    pairs = {(r.user_id, r.item_id) for r in features.pair_counts_recency(spark, sf001).select(*PAIR).collect()}
    assert {(r.user_id, r.item_id) for r in rows} == pairs and len(rows) == len(pairs)
    assert all(regions[r.user_id] == r.region for r in rows)
    modelled = {r.region for r in datasets.region_training_sets(spark, sf001).collect() if r.positives and r.negatives}
    assert all((r.score is not None) == (r.region in modelled) for r in rows)
