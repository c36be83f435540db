"""One logistic regression per group, all fitted together.

The groups are few (regions, days), their rows are many. Each step of Newton's method takes
one aggregate over the rows of all groups; a group's sums and weights are all that reaches
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions import count_when
from cartcast.session import checkpoint_dir


@dataclass
class Fit:
    """A group's search for its weights; the intercept comes first and has no penalty."""

    weights: np.ndarray
    tried: np.ndarray
    loss: float = np.inf
    halvings: int = 0
    done: bool = field(default=False)

    def step(self, loss: float, gradient: np.ndarray, curvature: np.ndarray, c: float) -> None:
        """Take in the sums at ``tried``: move on from there, or try half the way."""
        penalty = np.ones(len(self.tried))
        penalty[0] = 0
        loss = c * loss + (penalty * self.tried**2).sum() / 2
        if loss > self.loss + 1e-9 * (1 + abs(self.loss)) and self.halvings < 30:
            self.tried, self.halvings = (self.weights + self.tried) / 2, self.halvings + 1
            return
        self.done = abs(self.loss - loss) <= 1e-10 * (1 + abs(loss))
        self.weights, self.loss, self.halvings = self.tried, loss, 0
        slope = c * gradient + penalty * self.tried
        # A feature without any spread in the sample has no curvature but its penalty.
        self.tried = self.tried - np.linalg.lstsq(c * curvature + np.diag(penalty), slope, rcond=None)[0]


def feature_ranges(rows: DataFrame, group: str, features: list[str]) -> DataFrame:
    """Per group the range ``max - min`` of each feature, as an array in their order."""
    spans = [(F.max(c) - F.min(c)).cast("double") for c in features]
    return rows.groupBy(group).agg(F.array(*spans).alias("ranges"))


def fit_logistic_by_group(sample: DataFrame, ranges: DataFrame, group: str, features: list[str], c: float = 1.0, max_steps: int = 100) -> DataFrame:
    """Per group the weights of ``1/2 |w|^2 + C * sum(log-loss)``, the intercept first.

    Features are divided by the group's ``ranges`` for the fit and constant ones left out
    (weight 0); the weights returned apply to the features as they are. Groups whose
    ``sample`` lacks a label have no row.
    """
    spark = sample.sparkSession
    checkpoint_dir(spark)
    scaled = [F.when(F.col("ranges")[i] > 0, F.col(name) / F.col("ranges")[i]).otherwise(0.0) for i, name in enumerate(features)]
    rows = sample.join(ranges, group).select(group, F.col("label").cast("double").alias("y"), F.array(F.lit(1.0), *scaled).alias("x")).checkpoint()
    labels = rows.groupBy(group).agg(count_when(F.col("y") == 1).alias("p"), count_when(F.col("y") == 0).alias("n"))
    both = [r[group] for r in labels.filter("p > 0 and n > 0").select(group).collect()]  # one row per group
    size = len(features) + 1
    fits = {g: Fit(np.zeros(size), np.zeros(size)) for g in both}
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    kind = sample.schema[group].dataType.simpleString()
    for _ in range(max_steps):
        open_fits = [(g, f.tried.tolist()) for g, f in fits.items() if not f.done]
        if not open_fits:
            break
        tried = spark.createDataFrame(open_fits, f"`{group}` {kind}, w array<double>")
        at = rows.join(F.broadcast(tried), group).withColumn("m", _margin([F.col("x")[i] for i in range(size)]))
        at = at.withColumn("p", _sigmoid(F.col("m"))).withColumn("v", F.col("p") * (1 - F.col("p")))
        sums = at.groupBy(group).agg(
            F.sum(F.greatest("m", F.lit(0.0)) - F.col("y") * F.col("m") + F.log1p(F.exp(-F.abs("m")))).alias("loss"),
            F.array(*[F.sum((F.col("p") - F.col("y")) * F.col("x")[i]) for i in range(size)]).alias("gradient"),
            F.array(*[F.sum(F.col("v") * F.col("x")[i] * F.col("x")[j]) for i, j in cells]).alias("curvature"),
        )
        for r in sums.collect():
            curvature = np.zeros((size, size))
            for (i, j), value in zip(cells, r["curvature"]):
                curvature[i, j] = curvature[j, i] = value
            fits[r[group]].step(r["loss"], np.array(r["gradient"]), curvature, c)
    found = spark.createDataFrame([(g, f.weights.tolist()) for g, f in fits.items()], f"`{group}` {kind}, w array<double>")
    unscaled = [F.when(F.col("ranges")[i] > 0, F.col("w")[i + 1] / F.col("ranges")[i]).otherwise(0.0) for i in range(len(features))]
    return found.join(ranges, group).select(group, F.array(F.col("w")[0], *unscaled).alias("w")).checkpoint()


def score_by_group(rows: DataFrame, weights: DataFrame, group: str, features: list[str]) -> DataFrame:
    """``rows`` with ``score``, the probability of label 1 by their group's weights (null without)."""
    x = [F.lit(1.0), *[F.col(c).cast("double") for c in features]]
    return rows.join(F.broadcast(weights), group, "left").withColumn("score", _sigmoid(_margin(x))).drop("w")


def _margin(x: list[Column]) -> Column:
    total = F.col("w")[0] * x[0]
    for i in range(1, len(x)):
        total = total + F.col("w")[i] * x[i]
    return total


def _sigmoid(m: Column) -> Column:
    return 1 / (1 + F.exp(-m))
