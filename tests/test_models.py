"""Model checks: compiled trees equal MLlib's predictions, boosting fits planted rules,
and scorers rank the next day's purchases better than chance on the stored tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from cartcast.operators import models
from cartcast.plans import models as M

PAIR = ["user_id", "item_id"]


def _planted(spark, n: int = 400, seed: int = 3):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, (n, 3))
    y = ((x[:, 0] > 0.6) | (x[:, 1] < 0.2)).astype(float)
    rows = [(i, 1, float(a), float(b), float(c), float(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "user_id long, item_id long, a double, b double, c double, label double")
    return models.with_features(df, ["a", "b", "c"])


def test_compiled_trees_equal_mllib_predictions(spark):
    data = _planted(spark)
    for est in (DecisionTreeClassifier(maxDepth=3), DecisionTreeRegressor(maxDepth=4)):
        model = est.fit(data)
        got = model.transform(data).select("user_id", "prediction", models.tree_column(model).alias("compiled"))
        assert got.filter(F.col("prediction") != F.col("compiled")).count() == 0


def test_adaboost_learns_a_planted_rule(spark):
    data = _planted(spark)
    scored = models.adaboost_classifier_scorer(data.select("features", "label"), rounds=20)(data)
    acc = scored.select(((F.col("score") > 0.5).cast("double") == F.col("label")).cast("double").alias("ok")).agg(F.avg("ok")).first()[0]
    assert acc > 0.97
    reg = models.adaboost_regressor_scorer(data.select("features", "label"), rounds=10, depth=3, rate=0.5)(data)
    assert _auc(reg.select("label", "score").toPandas()) > 0.95


def _auc(frame: pd.DataFrame) -> float:
    ranks = frame["score"].rank(method="average")
    pos = frame["label"] == 1
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    return float((ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))


@pytest.mark.parametrize("name", ["logistic_score", "ridge_score", "lasso_score", "gbt_regress", "forest_classify", "forest_regress", "gbt_classify"])
def test_scores_rank_next_day_buys(spark, sf001, name):
    scored = getattr(M, name)(spark, sf001)
    truth = M.Snapshot(spark, sf001, M.DEFAULT_CUTOFF).truth().withColumn("label", F.lit(1))
    frame = scored.join(truth, PAIR, "left").select("score", F.coalesce("label", F.lit(0)).alias("label")).toPandas()
    pairs = M.Snapshot(spark, sf001, M.DEFAULT_CUTOFF).pair_counts().count()
    assert len(frame) == pairs and np.isfinite(frame["score"]).all()
    assert scored.select(*PAIR).distinct().count() == pairs
    assert _auc(frame) >= 0.6
