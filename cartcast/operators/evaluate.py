"""Candidates, truth, top-k predictions and their evaluation.

The prediction task: given history before a cutoff, which (user, item) pairs on
catalog items are bought in the next 24 hours. Candidates are pairs clicked recently;
the truth is the distinct bought pairs of the label day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import BUY, count_when
from cartcast.operators.snapshot import label_rows, on_catalog
from cartcast.session import checkpoint_dir

PAIR = ["user_id", "item_id"]


def recent_click_candidates(pair_counts: DataFrame, hours: int = 72) -> DataFrame:
    """Pairs whose latest click is less than ``hours`` before the cutoff."""
    return pair_counts.filter(F.col("last_click") < hours).select(*PAIR, "last_click")


def truth_set(log: DataFrame, catalog: DataFrame, cutoff: str, horizon_h: int = 24) -> DataFrame:
    """Distinct pairs bought on catalog items in the ``horizon_h`` hours from the cutoff."""
    buys = label_rows(log, cutoff, horizon_h).filter(F.col("behavior_type") == BUY).select(*PAIR)
    return on_catalog(buys, catalog).select(*PAIR).distinct()


def placeholder_score(pair_counts: DataFrame) -> F.Column:
    """A fixed integer score: clicks plus ten times collects and carts."""
    return (F.col("n_click") + F.lit(10) * F.col("n_collect") + F.lit(10) * F.col("n_cart")).cast("long")


def _ranking(score_col: str) -> list[F.Column]:
    return [F.col(score_col).desc(), F.col("user_id").asc(), F.col("item_id").asc()]


def best_rows(scored: DataFrame, k: int, score_col: str = "score") -> DataFrame:
    """The rows of :func:`top_k` without their rank."""
    return scored.orderBy(*_ranking(score_col)).limit(k)


def top_k(scored: DataFrame, k: int, score_col: str = "score") -> DataFrame:
    """The global top k by score, ties to the smaller user_id then item_id, with rank 1..k.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each partition keeps its own
    top k, so only k rows per partition reach the final merge. Ranking the k survivors
    in one window is bounded by k.
    """
    order = _ranking(score_col)
    return best_rows(scored, k, score_col).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_by_group(scored: DataFrame, group: str, k: int, shares: int = 64) -> DataFrame:
    """The rows of :func:`best_rows` for each value of ``group``.

    A group is first cut to the top k of each of its ``shares`` by hash, so no task ranks a
    whole group.
    """
    order = _ranking("score")
    share = scored.withColumn("_share", F.pmod(F.xxhash64(*PAIR), F.lit(shares)))
    first = share.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_share").orderBy(*order))).filter(F.col("_r") <= k)
    return first.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(F.col("_r") <= k).drop("_r", "_share")


@dataclass
class GlobalOrder:
    """Rows in a global order: a stored table with their ``place``, and how many rows each
    range of the order holds. Places grow with the order and start anew in each range."""

    rows: DataFrame
    sizes: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, order: list[F.Column]) -> GlobalOrder:
        """Ranges are sorted side by side, so no task sees more rows than its range has."""
        spark = rows.sparkSession
        checkpoint_dir(spark)
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
        placed = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
        return cls(placed, {r["range"]: r["count"] for r in placed.groupBy(cls.range_of().alias("range")).count().collect()})

    @staticmethod
    def range_of() -> F.Column:
        return F.shiftright("place", 33)

    def first(self, k: int) -> DataFrame:
        """The first ``k`` rows."""
        for number, size in sorted(self.sizes.items()):
            if k <= size:
                return self.rows.filter(F.col("place") < F.lit((number << 33) + k)).drop("place")
            k -= size
        return self.rows.drop("place")


def threshold_curve(scored: DataFrame, truth: DataFrame) -> DataFrame:
    """Precision, recall and F-measure at every distinct score, as the least score kept.

    ``scored`` has one row per pair. Pairs are counted per score first; running totals then
    add up within ranges of scores, onto the totals of the ranges before.
    """
    spark = scored.sparkSession
    bought = truth.select(*PAIR).distinct().withColumn("bought", F.lit(True))
    counts = scored.join(bought, PAIR, "left").groupBy(F.col("score").alias("threshold")).agg(F.count(F.lit(1)).alias("n"), count_when(F.col("bought")).alias("good"))
    ordered = GlobalOrder.of(counts, [F.col("threshold").desc()]).rows.withColumn("range", GlobalOrder.range_of())
    totals = ordered.groupBy("range").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).orderBy("range").collect()  # one row per range
    before = [(r["range"], sum(t["n"] for t in totals[:i]), sum(t["good"] for t in totals[:i])) for i, r in enumerate(totals)]
    offsets = spark.createDataFrame(before, "range long, n_before long, good_before long")
    so_far = Window.partitionBy("range").orderBy("place")
    running = ordered.join(F.broadcast(offsets), "range").select(
        "threshold",
        (F.col("n_before") + F.sum("n").over(so_far)).alias("predicted"),
        (F.col("good_before") + F.sum("good").over(so_far)).alias("hits"),
        F.lit(bought.count()).cast("long").alias("truth"),
    )
    return with_rates(running)


def is_repurchase(pairs: DataFrame, pair_counts: DataFrame, user_recency: DataFrame, recent_buy_h: int = 10) -> DataFrame:
    """``pairs`` with ``repurchase``: whether :func:`repurchase_filter` would drop the pair."""
    keep = repurchase_filter(pairs.select(*PAIR), pair_counts, user_recency, recent_buy_h).withColumn("_keep", F.lit(True))
    return pairs.join(keep, PAIR, "left").withColumn("repurchase", F.col("_keep").isNull()).drop("_keep")


def repurchase_filter(predictions: DataFrame, pair_counts: DataFrame, user_recency: DataFrame, recent_buy_h: int = 10) -> DataFrame:
    """Drop pairs already bought and users with a buy less than ``recent_buy_h`` hours ago.

    Applied after the top-k cut and without refilling, as in the prediction recipe.
    """
    bought = pair_counts.filter(F.col("n_buy") > 0).select(*PAIR)
    recent_buyers = user_recency.filter(F.col("last_buy") < recent_buy_h).select("user_id")
    return predictions.join(bought, PAIR, "left_anti").join(recent_buyers, "user_id", "left_anti")


def precision_recall_f1(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: predicted, truth, hits, precision, recall and F-measure over distinct pairs."""
    p = predictions.select(*PAIR).distinct().withColumn("_p", F.lit(True))
    t = truth.select(*PAIR).distinct().withColumn("_t", F.lit(True))
    both = p.join(t, PAIR, "full_outer")
    counts = both.agg(
        count_when(F.col("_p")).alias("predicted"),
        count_when(F.col("_t")).alias("truth"),
        count_when(F.col("_p") & F.col("_t")).alias("hits"),
    )
    return with_rates(counts)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F-measure to rows of predicted, truth and hits."""
    precision = F.col("hits") / (F.col("predicted") + F.lit(0.00001))
    recall = F.when(F.col("truth") == 0, F.lit(0.0)).otherwise(F.col("hits") / F.col("truth"))
    return counts.select("*", precision.alias("precision"), recall.cast("double").alias("recall")).withColumn("f1", F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(0.00001)))


def score_summary(scored: DataFrame, truth: DataFrame, score_col: str = "score") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of scores: all and truly bought.

    Quartiles are exact (linear interpolation between order statistics); Spark's exact
    percentile keeps one counter per distinct score value, not per row.
    """
    s = F.col(score_col).cast("double")

    def stats(df: DataFrame, group: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("long").alias("count"),
            F.avg(s).alias("mean"),
            F.stddev_samp(s).alias("std"),
            F.min(s).alias("min"),
            F.percentile(s, F.lit(0.25)).alias("q1"),
            F.percentile(s, F.lit(0.5)).alias("median"),
            F.percentile(s, F.lit(0.75)).alias("q3"),
            F.max(s).alias("max"),
        ).select(F.lit(group).alias("group"), "*")

    bought = scored.join(truth.select(*PAIR), PAIR, "left_semi")
    return stats(scored, "all").unionByName(stats(bought, "bought"))


def minimum_slice_predictions(pair_counts: DataFrame, user_recency: DataFrame, k: int = 1400, candidate_hours: int = 72) -> DataFrame:
    """Recently clicked pairs ranked by the placeholder score, top k, minus repurchases."""
    candidates = pair_counts.filter(F.col("last_click") < candidate_hours).select(
        *PAIR, placeholder_score(pair_counts).alias("score")
    )
    best = top_k(candidates, k)
    return repurchase_filter(best, pair_counts, user_recency).select(*PAIR, "score", "rank")

