"""The model sweep, the AdaBoost median and the written training sets on small data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartcast.operators import models
from cartcast.plans import datasets
from cartcast.plans import models as jobs


def test_sweep_measures_every_setting_and_ratio(spark, sf0001):
    grid = [
        ("logistic", "C=1", lambda t: models.logistic_scorer(t, 1.0)),
        ("adaboost_regress", "rounds=3", lambda t: models.adaboost_regressor_scorer(t, rounds=3)),
    ]
    few = lambda train: jobs.fit_together(train, trees=4, rounds=3)
    rows = jobs.model_sweep(spark, sf0001, ratios=(2, 4), grid=grid, k=50, together=few).collect()
    together = {("gbt_classify", "trees=4"), ("adaboost_regress", "rate=0.05"), ("adaboost_regress", "rate=0.01")}
    together |= {(kind, f"alpha={a}") for kind in ("ridge", "lasso") for a in jobs.PENALTIES}
    assert sorted((r.model, r.setting, r.ratio) for r in rows) == sorted((*s, n) for s in [*together, *(g[:2] for g in grid)] for n in (2, 4))
    for r in rows:
        assert 0 <= r.hits <= r.predicted <= 50
        assert r.precision == pytest.approx(r.hits / (r.predicted + 0.00001))


def test_training_sets_are_nested_and_keep_their_feature_tables(spark, sf0001, tmp_path):
    sizes = {r.ratio: r for r in datasets.ratio_training_sets(spark, sf0001, ratios=(2, 4), out_dir=str(tmp_path)).collect()}
    sets = spark.read.parquet(str(tmp_path / "sets"))
    small, large = (sets.filter(F.col("ratio") == r).select("user_id", "item_id") for r in (2, 4))
    assert small.count() == sizes[2].positives + sizes[2].negatives
    assert small.exceptAll(large).count() == 0
    names = {name for name, _, _ in datasets.MATRIX_TABLES}
    folders = os.listdir(tmp_path / "features")
    assert len(folders) == 2 and all(set(os.listdir(tmp_path / "features" / f)) == names for f in folders)


@pytest.mark.parametrize("weights, expected", [([1.0, 1.0, 1.0], 2.0), ([5.0, 1.0, 1.0], 3.0), ([1.0, 1.0, 2.0], 1.0)])
def test_weighted_median(spark, weights, expected):
    preds = [F.lit(3.0), F.lit(2.0), F.lit(1.0)]
    assert spark.range(1).select(models._weighted_median(preds, weights)).first()[0] == expected
