"""Purchase models on Spark MLlib: linear, forest, boosted and AdaBoost scorers.

Every scorer fits on a labelled training DataFrame with a ``features`` vector column
and returns a function that adds a ``score`` column to any DataFrame with the same
vector column, so training and scoring never leave Spark. MLlib supplies logistic,
linear (ridge, lasso), random-forest and gradient-boosted trees. AdaBoost is not in
MLlib; it is built from weighted ``DecisionTree*`` fits, one distributed fit per
round. Each fitted tree is compiled into a nested ``when`` column expression, so the
per-round reweighting and the final vote are ordinary column arithmetic inside
whole-stage code generation, and only the model (never a row) reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.session import checkpoint_dir

Scorer = Callable[[DataFrame], DataFrame]

# Rounds between lineage cuts in the boosting loops.
CUT_EVERY = 10


def with_features(table: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add the feature vector assembled from ``cols``."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(table)


def _label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("label").cast("double"))


def _prob1(df: DataFrame) -> DataFrame:
    return df.withColumn("score", vector_to_array("probability")[1]).drop("probability", "rawPrediction", "prediction")


def _pred(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("prediction", "score")


def in_few_parts(train: DataFrame, rows_per_part: int = 50_000) -> DataFrame:
    """``train`` in as many partitions as its rows need, stored.

    Boosting runs thousands of short jobs over its rows, each with a task per partition.
    """
    checkpoint_dir(train.sparkSession)
    return train.coalesce(-(-train.count() // rows_per_part) or 1).checkpoint()


def _row_count(train: DataFrame) -> int:
    return int(train.count())


# Linear models ---------------------------------------------------------------------


def logistic_scorer(train: DataFrame, c: float = 1.0, max_iter: int = 1000) -> Scorer:
    """L2 logistic regression minimising ``1/2 |w|^2 + C * sum(log-loss)``; score = P(label 1)."""
    n = _row_count(train)
    model = LogisticRegression(
        regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False, maxIter=max_iter
    ).fit(_label(train))
    return lambda df: _prob1(model.transform(df))


def ridge_scorer(train: DataFrame, alpha: float = 1.0) -> Scorer:
    """Least squares on the 0/1 label with ``alpha * |w|^2``, intercept unpenalised.

    MLlib scales the objective by the row count and the label's standard deviation,
    so ``regParam = alpha * std(y) / n`` states the same problem.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(F.col("label").cast("double")).alias("s")).first()
    reg = alpha * (stats["s"] or 1.0) / max(int(stats["n"]), 1)
    model = LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=False, solver="normal").fit(_label(train))
    return lambda df: _pred(model.transform(df))


def lasso_model(train: DataFrame, alpha: float = 0.1):
    """Least squares on the label with penalty ``alpha * |w|_1``, intercept unpenalised.

    The objective is the plain sum of squared errors plus ``alpha * |w|_1`` (the same
    convention as :func:`ridge_scorer`). MLlib minimises the mean squared error over
    two plus ``regParam * |w|_1``, so ``regParam = alpha / (2 * n)`` states the same problem.
    """
    reg = alpha / (2.0 * max(_row_count(train), 1))
    return LinearRegression(regParam=reg, elasticNetParam=1.0, standardization=False, maxIter=1000).fit(_label(train))


def lasso_scorer(train: DataFrame, alpha: float = 0.1) -> Scorer:
    model = lasso_model(train, alpha)
    return lambda df: _pred(model.transform(df))


def stability_selection(
    train: DataFrame, names: Sequence[str], repeats: int = 100, alpha: float = 0.1, seed: int = 11
) -> DataFrame:
    """Randomised lasso: share of repeats in which each feature gets a non-zero weight.

    Each repeat fits an L1 regression on half the rows with every feature rescaled by
    a random weight in [0.5, 1]. The rows stay in Spark; only coefficients return.
    """
    base = _label(train).select("features", "label")
    checkpoint_dir(train.sparkSession)
    base = base.checkpoint()
    rng = np.random.default_rng(seed)
    hits = np.zeros(len(names))
    for r in range(repeats):
        weights = Vectors.dense(rng.uniform(0.5, 1.0, len(names)))
        half = base.sample(False, 0.5, seed=seed * 1000 + r)
        scaled = ElementwiseProduct(scalingVec=weights, inputCol="features", outputCol="scaled").transform(half)
        model = lasso_model(scaled.select(F.col("scaled").alias("features"), "label"), alpha)
        hits += np.abs(model.coefficients.toArray()) > 0
    spark = train.sparkSession
    return spark.createDataFrame(
        [(n, float(h) / repeats) for n, h in zip(names, hits)], "feature string, frequency double"
    )


# Trees and ensembles ---------------------------------------------------------------


def forest_classifier_scorer(train: DataFrame, trees: int = 20, depth: int = 10, seed: int = 5) -> Scorer:
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed).fit(_label(train))
    return lambda df: _prob1(model.transform(df))


def forest_regressor_scorer(train: DataFrame, trees: int = 100, depth: int = 2, seed: int = 5) -> Scorer:
    model = RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=seed).fit(_label(train))
    return lambda df: _pred(model.transform(df))


def gbt_classifier_scorer(train: DataFrame, rounds: int = 100, depth: int = 3, step: float = 0.1, seed: int = 5) -> Scorer:
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=step, lossType="logistic", seed=seed).fit(_label(train))
    return lambda df: _prob1(model.transform(df))


def gbt_regressor_scorer(train: DataFrame, rounds: int = 50, depth: int = 2, step: float = 0.05, seed: int = 5) -> Scorer:
    model = GBTRegressor(maxIter=rounds, maxDepth=depth, stepSize=step, lossType="squared", seed=seed).fit(_label(train))
    return lambda df: _pred(model.transform(df))


def tree_column(model, features: str = "features") -> Column:
    """A fitted decision tree as a column expression over the feature vector.

    Walks the tree's nodes (continuous splits: go left when the feature is at most the
    threshold) and nests one ``when`` per split; leaves give the tree's prediction.
    """
    x = vector_to_array(features)

    def build(node) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        left, right = build(node.leftChild()), build(node.rightChild())
        return F.when(x[int(split.featureIndex())] <= F.lit(float(split.threshold())), left).otherwise(right)

    return build(model._java_obj.rootNode())


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    return df.checkpoint() if round_no % CUT_EVERY == 0 else df


def adaboost_classifier_scorer(train: DataFrame, rounds: int = 100, rate: float = 1.0, depth: int = 1) -> Scorer:
    """Discrete AdaBoost (SAMME, two classes) with weighted depth-``depth`` trees.

    Each round fits a tree on the current row weights, computes its weighted error in
    one aggregate, then reweights misclassified rows by ``exp(alpha)``. Stops early when
    a tree is perfect or no better than chance. Score = vote share for label 1.
    """
    checkpoint_dir(train.sparkSession)
    rows = _label(train).select("features", "label").withColumn("w", F.lit(1.0)).checkpoint()
    votes: list[tuple[float, Column]] = []
    for r in range(1, rounds + 1):
        model = DecisionTreeClassifier(maxDepth=depth, weightCol="w").fit(rows)
        pred = tree_column(model)
        stats = rows.agg(
            F.sum(F.when(pred != F.col("label"), F.col("w")).otherwise(F.lit(0.0))).alias("bad"), F.sum("w").alias("all")
        ).first()
        err = (stats["bad"] or 0.0) / stats["all"]
        if err >= 0.5:
            break
        alpha = rate * math.log((1.0 - err) / max(err, 1e-10))
        votes.append((alpha, pred))
        if err <= 0.0:
            break
        rows = _cut(
            rows.withColumn("w", F.when(pred != F.col("label"), F.col("w") * F.lit(math.exp(alpha))).otherwise(F.col("w"))),
            r,
        )
    if not votes:
        return lambda df: df.withColumn("score", F.lit(0.5))
    total = sum(a for a, _ in votes)
    share = sum((F.lit(a) * p for a, p in votes), F.lit(0.0)) / F.lit(total)
    return lambda df: df.withColumn("score", share)


def _weighted_median(preds: list[Column], weights: list[float]) -> Column:
    """The smallest prediction whose cumulative estimator weight reaches half the total."""
    pairs = F.array_sort(F.array(*[F.struct(p.alias("p"), F.lit(w).alias("w")) for p, w in zip(preds, weights)]))
    half = sum(weights) / 2.0
    none = F.struct(F.lit(0.0).alias("c"), F.lit(None).cast("double").alias("p"))

    def add(acc: Column, e: Column) -> Column:
        return F.when(acc["c"] < half, F.struct((acc["c"] + e["w"]).alias("c"), e["p"].alias("p"))).otherwise(acc)

    return F.aggregate(pairs, none, add)["p"]


def adaboost_regressor_scorer(train: DataFrame, rounds: int = 50, depth: int = 3, rate: float = 0.05) -> Scorer:
    """AdaBoost.R2 with linear loss: weighted regression trees, score = weighted median.

    Per round: fit on the row weights, loss ``|y - f(x)| / max|y - f(x)|``, average loss
    L, ``beta = L / (1 - L)``, weights multiplied by ``beta ** ((1 - loss) * rate)`` and
    the tree weighted ``rate * ln(1 / beta)``. Stops when L reaches 0.5 or 0.
    """
    checkpoint_dir(train.sparkSession)
    rows = _label(train).select("features", "label").withColumn("w", F.lit(1.0)).checkpoint()
    trees: list[Column] = []
    weights: list[float] = []
    for r in range(1, rounds + 1):
        model = DecisionTreeRegressor(maxDepth=depth, weightCol="w").fit(rows)
        pred = tree_column(model)
        err = F.abs(F.col("label") - pred)
        stats = rows.agg(F.max(err).alias("peak"), F.sum(F.col("w") * err).alias("bad"), F.sum("w").alias("all")).first()
        if not stats["peak"]:
            trees.append(pred)
            weights.append(1.0)
            break
        loss = err / F.lit(stats["peak"])
        avg = stats["bad"] / stats["peak"] / stats["all"]
        if avg >= 0.5:
            if not trees:
                trees.append(pred)
                weights.append(1.0)
            break
        beta = avg / (1.0 - avg)
        trees.append(pred)
        weights.append(rate * math.log(1.0 / max(beta, 1e-10)))
        rows = _cut(rows.withColumn("w", F.col("w") * F.pow(F.lit(beta), (F.lit(1.0) - loss) * F.lit(rate))), r)
    median = _weighted_median(trees, weights)
    return lambda df: df.withColumn("score", median)
