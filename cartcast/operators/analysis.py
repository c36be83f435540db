"""Behaviour analyses: buyer lookback, long tails, purchase lag curves and their decay law.

All analyses aggregate in Spark; the only values brought to the driver are the
per-round sums of the decay fit (a fixed number of doubles per round).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import BEHAVIORS, BUY, CART, count_when
from cartcast.operators.evaluate import truth_set
from cartcast.operators.snapshot import history, on_catalog
from cartcast.session import checkpoint_dir

PAIR = ["user_id", "item_id"]


def buyer_lookback(log: DataFrame, catalog: DataFrame, last_day: str = "2014-12-18", lags: int = 30) -> DataFrame:
    """For the buyers of ``last_day``: activity on each of the ``lags`` earlier days.

    ``active_users`` counts distinct users active that day, ``active_buyers`` the cohort
    members among them, and ``seen_buyers`` the cohort members active on any day up to
    that lag. Each member contributes once, at its smallest lag, and a running sum over
    the fixed-length lag spine gives the cumulative count.
    """
    spark = log.sparkSession
    day = F.to_date(F.substring("time", 1, 10))
    events = on_catalog(log, catalog).select("user_id", "behavior_type", day.alias("day"))
    daily = events.select("user_id", "day").distinct()
    cohort = (
        events.filter((F.col("day") == F.to_date(F.lit(last_day))) & (F.col("behavior_type") == BUY))
        .select("user_id")
        .distinct()
        .withColumn("_c", F.lit(True))
    )
    lagged = daily.withColumn("lag", F.datediff(F.to_date(F.lit(last_day)), F.col("day"))).filter(
        F.col("lag").between(1, lags)
    )
    marked = lagged.join(cohort, "user_id", "left")
    per_lag = marked.groupBy("lag").agg(
        F.count(F.lit(1)).alias("active_users"), count_when(F.col("_c").isNotNull()).alias("active_buyers")
    )
    first_seen = (
        marked.filter(F.col("_c").isNotNull())
        .groupBy("user_id")
        .agg(F.min("lag").alias("lag"))
        .groupBy("lag")
        .agg(F.count(F.lit(1)).alias("new_buyers"))
    )
    spine = spark.range(1, lags + 1).select(F.col("id").cast("int").alias("lag"))
    running = Window.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spine.join(F.broadcast(per_lag), "lag", "left")
        .join(F.broadcast(first_seen), "lag", "left")
        .select(
            F.col("lag").cast("int").alias("lag"),
            F.date_sub(F.to_date(F.lit(last_day)), F.col("lag")).alias("day"),
            F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
            F.coalesce("active_buyers", F.lit(0)).cast("long").alias("active_buyers"),
            F.sum(F.coalesce("new_buyers", F.lit(0))).over(running).cast("long").alias("seen_buyers"),
        )
    )


def user_long_tail(aged: DataFrame) -> DataFrame:
    """Number of users per total of cart and buy events (0 included)."""
    per_user = aged.groupBy("user_id").agg(count_when(F.col("behavior_type").isin(CART, BUY)).alias("cart_buy_events"))
    return per_user.groupBy("cart_buy_events").agg(F.count(F.lit(1)).cast("long").alias("n_users"))


def item_long_tail(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Number of catalog items per count of cart and buy events; items with none are absent."""
    events = on_catalog(log.filter(F.col("behavior_type").isin(CART, BUY)).select("item_id"), catalog)
    per_item = events.groupBy("item_id").agg(F.count(F.lit(1)).cast("long").alias("cart_buy_events"))
    return per_item.groupBy("cart_buy_events").agg(F.count(F.lit(1)).cast("long").alias("n_items"))


LAG_CURVE_CUTOFFS = ("2014-12-17 00", "2014-12-18 00")
_ROW_COLUMNS = ["user_id", "item_id", "behavior_type", "user_geohash", "item_category", "time"]


def purchase_lag_curve(log: DataFrame, catalog: DataFrame, cutoffs: tuple[str, ...] = LAG_CURVE_CUTOFFS) -> DataFrame:
    """Per cutoff, behaviour and age: share of next-day catalog purchases seen at that age.

    The numerator counts distinct history rows (all columns but ``seq`` and
    ``loaded_at``) whose pair is bought in the label day. Only rows of bought pairs
    are deduplicated: the history is first semi-joined to the (small) bought set, and
    the (behaviour, age) grid of the history is a separate, tiny aggregate. The size
    of the bought set is a scalar brought to the driver; a cutoff without purchases
    gives no rows.
    """
    curves = []
    for cutoff in cutoffs:
        bought = truth_set(log, catalog, cutoff)
        n_bought = bought.count()
        if n_bought == 0:
            continue
        aged = history(log, cutoff)
        present = aged.select("behavior_type", "age_h").distinct()
        matched = (
            aged.join(bought, PAIR, "left_semi")
            .select(*_ROW_COLUMNS, "age_h")
            .distinct()
            .groupBy("behavior_type", "age_h")
            .agg(F.count(F.lit(1)).alias("hits"))
        )
        curve = present.join(matched, ["behavior_type", "age_h"], "left").select(
            F.to_timestamp(F.lit(cutoff), "yyyy-MM-dd HH").alias("cutoff"),
            F.col("behavior_type").cast("int").alias("behavior_type"),
            F.col("age_h").cast("long").alias("age_h"),
            (F.coalesce(F.col("hits"), F.lit(0)) / F.lit(float(n_bought))).cast("double").alias("probability"),
        )
        curves.append(curve)
    if not curves:
        spark = log.sparkSession
        return spark.createDataFrame([], "cutoff timestamp, behavior_type int, age_h long, probability double")
    out = curves[0]
    for c in curves[1:]:
        out = out.unionByName(c)
    return out


def lag_curve_mean(curve: DataFrame) -> DataFrame:
    """The lag curve averaged over cutoffs at each behaviour and age."""
    return curve.groupBy("behavior_type", "age_h").agg(F.avg("probability").alias("mean_probability"))


def decay_fit(points: DataFrame, x_col: str = "x", y_col: str = "y", grid: int = 41, rounds: int = 9, span: float = 8.0) -> DataFrame:
    """Least-squares fit of ``y = beta * alpha ** (ln x + 1)`` over all points.

    With ``c = ln alpha`` the law is ``y = B * x ** c`` where ``B = beta * alpha``; for a
    fixed c the best B is ``sum(y x^c) / sum(x^2c)`` and the error is
    ``sum(y^2) - sum(y x^c)^2 / sum(x^2c)``. The search over c evaluates a grid of c
    values per round as one aggregate (two sums per grid value). It starts with c from
    -span to span, widens the grid while the best value lies at its edge, then narrows
    it; only those sums reach the driver. If the error keeps falling towards infinite c,
    the widest grid that still lowers it decides. The points are checkpointed once so
    that every round reads them instead of their lineage.
    """
    checkpoint_dir(points.sparkSession)
    pts = (
        points.select(F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y"))
        .filter(F.col("x") > 0)
        .checkpoint()
    )
    lnx = F.log(F.col("x"))
    y = F.col("y")
    ends = pts.agg(F.min(lnx).alias("low"), F.max(lnx).alias("high")).first()

    def reference(c: float) -> float:
        """The ln x at which x^c is largest; powers are taken relative to it."""
        return (ends["high"] if c > 0 else ends["low"]) or 0.0

    def power(c: float) -> F.Column:
        return F.exp((lnx - F.lit(reference(c))) * F.lit(c))

    lo, hi = -span, span
    best_c, best_err, narrowed = 0.0, math.inf, 0
    while narrowed < rounds:
        step = (hi - lo) / (grid - 1)
        cs = [lo + i * step for i in range(grid)]
        aggs = [F.sum(y * y).alias("syy")]
        for i, c in enumerate(cs):
            aggs.append(F.sum(y * power(c)).alias(f"sxy{i}"))
            aggs.append(F.sum(power(c) * power(c)).alias(f"sxx{i}"))
        row = pts.agg(*aggs).first()
        if row is None or row["syy"] is None:
            break
        errors = [row["syy"] - row[f"sxy{i}"] ** 2 / row[f"sxx{i}"] for i in range(grid)]
        best = min(range(grid), key=errors.__getitem__)
        improved, best_err, best_c = errors[best] < best_err, errors[best], cs[best]
        if best in (0, grid - 1) and not narrowed and improved:
            lo, hi = 2 * lo, 2 * hi
            continue
        lo, hi = best_c - step, best_c + step
        narrowed += 1
    c = F.lit(best_c)
    sums = pts.agg(
        F.sum(y * power(best_c)).alias("sxy"),
        F.sum(power(best_c) * power(best_c)).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.count(F.lit(1)).alias("n_points"),
    )
    b = F.col("sxy") / F.col("sxx")
    scale = F.exp(-c * F.lit(reference(best_c)))
    return sums.select(
        F.exp(c).alias("alpha"),
        (b * scale / F.exp(c)).alias("beta"),
        F.greatest(F.col("syy") - F.col("sxy") * b, F.lit(0.0)).alias("sse"),
        F.col("n_points").cast("long").alias("n_points"),
    )


def user_daily_activity(aged: DataFrame, buckets: int = 30) -> DataFrame:
    """Dense user x day-bucket grid (``age_h div 24`` in 0..buckets-1) of events per behaviour."""
    bucket = F.expr("age_h div 24").cast("int")
    counts = (
        aged.filter(F.col("age_h") < 24 * buckets)
        .groupBy("user_id", bucket.alias("day_bucket"))
        .agg(*[count_when(F.col("behavior_type") == code).alias(f"n_{name}") for code, name in BEHAVIORS.items()])
    )
    grid_rows = aged.select("user_id").distinct().select(
        "user_id", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("day_bucket")
    )
    return grid_rows.join(counts, ["user_id", "day_bucket"], "left").select(
        "user_id",
        F.col("day_bucket").cast("int").alias("day_bucket"),
        *[F.coalesce(F.col(f"n_{name}"), F.lit(0)).cast("long").alias(f"n_{name}") for name in BEHAVIORS.values()],
    )
