"""User-item pair features over a catalog-filtered aged history.

Every function takes the aged history (``age_h`` >= 1) already restricted to catalog
items and returns one row per (user_id, item_id) it contains. Window edges differ from
feature to feature on purpose (``<``, ``<=`` or open slices); each is written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import BEHAVIORS, BUY, CLICK, NEVER_AGE, count_when, safe_div

PAIR = ("user_id", "item_id")


def pair_counts_recency(aged: DataFrame, never: int = NEVER_AGE) -> DataFrame:
    """Events per behaviour and least age per behaviour (``never`` if none)."""
    return aged.groupBy(*PAIR).agg(
        *[count_when(F.col("behavior_type") == code).alias(f"n_{name}") for code, name in BEHAVIORS.items()],
        *[
            F.coalesce(F.min(F.when(F.col("behavior_type") == code, F.col("age_h"))), F.lit(never)).cast("long").alias(f"last_{name}")
            for code, name in BEHAVIORS.items()
        ],
    )


def pair_active_days(aged: DataFrame) -> DataFrame:
    """Distinct day buckets (``age_h div 24``) with an event."""
    return aged.groupBy(*PAIR).agg(F.count_distinct(F.expr("age_h div 24")).cast("long").alias("active_days"))


def pair_affinity(aged: DataFrame) -> DataFrame:
    """How the pair's clicks and buys compare with its user's and item's totals.

    User and item totals are aggregates joined back on their key rather than windows,
    so a very active user or a hot item is combined map-side instead of landing whole
    in one task; adaptive execution splits skewed join partitions.
    """
    pairs = aged.groupBy(*PAIR).agg(
        count_when(F.col("behavior_type") == CLICK).alias("n1"),
        count_when(F.col("behavior_type") == BUY).alias("n4"),
    )
    users = pairs.groupBy("user_id").agg(
        F.sum("n1").alias("u_n1"),
        F.sum("n4").alias("u_n4"),
        count_when(F.col("n1") > 0).alias("u_i1"),
        count_when(F.col("n4") > 0).alias("u_i4"),
    )
    items = pairs.groupBy("item_id").agg(F.sum("n1").alias("i_n1"), F.sum("n4").alias("i_n4"))
    joined = pairs.join(users, "user_id").join(items, "item_id")
    cols = [F.col("user_id"), F.col("item_id"), (F.col("n4") / (F.col("n1") + 1)).alias("buy_per_click")]
    for code, name in ((CLICK, "click"), (BUY, "buy")):
        n, un, ui, itn = (F.col(f"{p}{code}") for p in ("n", "u_n", "u_i", "i_n"))
        mean_per_item = un / (ui + 1)
        cols += [
            (n / (un + 1)).alias(f"{name}_user_share"),
            (n / (itn + 1)).alias(f"{name}_item_share"),
            F.sqrt(n.cast("double")).alias(f"{name}_sqrt"),
            (F.abs(n - mean_per_item) / ((un + 1) / (ui + 1))).alias(f"{name}_user_dev"),
        ]
    return joined.select(*cols)


def pair_day_slices(aged: DataFrame) -> DataFrame:
    """Events per behaviour in day slices ``24(N-1) < a < 24N`` (N = 1..3), ``a < 72``, ``a < 168``."""
    aggs = []
    for code, name in BEHAVIORS.items():
        b = F.col("behavior_type") == code
        for n in (1, 2, 3):
            aggs.append(count_when(b & (F.col("age_h") > 24 * (n - 1)) & (F.col("age_h") < 24 * n)).alias(f"n_{name}_day{n}"))
        aggs.append(count_when(b & (F.col("age_h") < 72)).alias(f"n_{name}_lt72h"))
        aggs.append(count_when(b & (F.col("age_h") < 168)).alias(f"n_{name}_lt168h"))
    return aged.groupBy(*PAIR).agg(*aggs)


def pair_span(aged: DataFrame) -> DataFrame:
    """Day and age of the latest event and the hours between first and latest."""
    return aged.groupBy(*PAIR).agg(F.min(F.col("age_h")).alias("_mn"), F.max(F.col("age_h")).alias("_mx")).select(
        *PAIR,
        F.expr("_mn div 24").cast("long").alias("last_day"),
        F.col("_mn").cast("long").alias("last_age"),
        (F.col("_mx") - F.col("_mn")).cast("long").alias("span_h"),
    )


PAIR_WINDOW_DAYS = (10, 5, 3, 2)


def pair_window_activity(aged: DataFrame, days: tuple[int, ...] = PAIR_WINDOW_DAYS) -> DataFrame:
    """Events, active days and buying days over windows ``age_h <= 24*N``."""
    day_aggs = [F.min(F.col("age_h")).alias("min_a"), F.min(F.when(F.col("behavior_type") == BUY, F.col("age_h"))).alias("min_a4")]
    for d in days:
        for code in BEHAVIORS:
            day_aggs.append(count_when((F.col("behavior_type") == code) & (F.col("age_h") <= 24 * d)).alias(f"n{code}_{d}"))
    per_day = aged.groupBy(*PAIR, F.expr("age_h div 24").alias("day_bucket")).agg(*day_aggs)
    aggs = []
    for d in days:
        for code in BEHAVIORS:
            aggs.append(F.sum(f"n{code}_{d}").cast("long").alias(f"n_{BEHAVIORS[code]}_{d}d"))
        aggs.append(count_when(F.col("min_a") <= 24 * d).alias(f"days_{d}d"))
        aggs.append(count_when(F.col("min_a4") <= 24 * d).alias(f"buy_days_{d}d"))
    per_pair = per_day.groupBy(*PAIR).agg(*aggs)
    cols = [F.col(c) for c in PAIR]
    for d in days:
        cols += [F.col(f"n_{name}_{d}d") for name in BEHAVIORS.values()]
        cols += [F.col(f"days_{d}d"), F.col(f"buy_days_{d}d")]
        cols.append(safe_div(F.col(f"buy_days_{d}d"), F.col(f"days_{d}d")).alias(f"buy_day_share_{d}d"))
    return per_pair.select(*cols)


def pair_last_day_profile(aged: DataFrame, window_h: int = 24) -> DataFrame:
    """Shape of the last ``window_h`` hours per pair.

    ``peak_hour_b`` is ``window_h`` minus the most frequent age of behaviour b (ties to
    the smallest age), start and end hours come from the oldest and newest event in the
    window, and click intensity is clicks over ``max(span, 1)``. Pairs without an event
    in the window get 0 everywhere. Rows outside the window collapse into one group per
    (pair, behaviour) in the first rollup, so its size is bounded by the window.
    """
    in_window = F.col("age_h") <= window_h
    rolled = aged.groupBy(*PAIR, "behavior_type", F.when(in_window, F.col("age_h")).alias("wa")).agg(
        F.count(F.lit(1)).alias("n")
    )
    wa = F.col("wa")
    aggs = []
    for code, name in BEHAVIORS.items():
        top = F.max(F.when((F.col("behavior_type") == code) & wa.isNotNull(), F.struct(F.col("n"), (-wa).alias("neg_a"))))
        aggs.append(top.alias(f"_top{code}"))
    aggs += [
        F.max(wa).alias("_mx"),
        F.min(wa).alias("_mn"),
        F.sum(F.when((F.col("behavior_type") == CLICK) & wa.isNotNull(), F.col("n"))).alias("_clicks"),
    ]
    per_pair = rolled.groupBy(*PAIR).agg(*aggs)
    start = F.coalesce(F.lit(window_h) - F.col("_mx"), F.lit(0))
    end = F.coalesce(F.lit(window_h) - F.col("_mn"), F.lit(0))
    cols = [F.col(c) for c in PAIR]
    for code, name in BEHAVIORS.items():
        peak = F.lit(window_h) + F.col(f"_top{code}.neg_a")
        cols.append(F.coalesce(peak, F.lit(0)).cast("long").alias(f"peak_hour_{name}"))
    cols += [
        start.cast("long").alias("start_hour"),
        end.cast("long").alias("end_hour"),
        (end - start).cast("long").alias("span_hours"),
        (F.coalesce(F.col("_clicks"), F.lit(0)) / F.greatest(end - start, F.lit(1))).cast("double").alias("click_intensity"),
    ]
    return per_pair.select(*cols)


def pair_feature_merge(counts: DataFrame, slices: DataFrame, span: DataFrame, window: DataFrame) -> DataFrame:
    """Inner join of four pair tables, keeping a fixed selection of their columns."""
    return (
        counts.select(*PAIR, "n_click", "n_buy", "last_click", "last_buy")
        .join(slices.select(*PAIR, "n_click_day1"), list(PAIR))
        .join(span.select(*PAIR, "last_age"), list(PAIR))
        .join(window.select(*PAIR, "n_click_10d", "buy_day_share_10d"), list(PAIR))
    )


def pair_hourly_cumulative(aged: DataFrame, hours: int = 24) -> DataFrame:
    """Events per behaviour within the last h hours (``a < h``) for h = 1..``hours``.

    Ages start at 1, so the h = 1 columns are always 0; they are kept so every hour of
    the day has its column. Only the pairs' recent events go through the 4 x ``hours``
    conditional counts; a pair without any has 0 everywhere.
    """
    aggs = [
        count_when((F.col("behavior_type") == code) & (F.col("age_h") < h)).alias(f"n_{name}_lt{h}h")
        for code, name in BEHAVIORS.items()
        for h in range(1, hours + 1)
    ]
    recent = aged.filter(F.col("age_h") < hours).groupBy(*PAIR).agg(*aggs)
    names = [c for c in recent.columns if c not in PAIR]
    recent = recent.select(*[F.col(c).alias(f"recent_{c}") for c in PAIR], F.array(*names).alias("n"))
    same = [F.col(c).eqNullSafe(F.col(f"recent_{c}")) for c in PAIR]
    return aged.select(*PAIR).distinct().join(recent, same, "left").select(
        *PAIR, *[F.coalesce(F.col("n")[i], F.lit(0)).cast("long").alias(c) for i, c in enumerate(names)]
    )
