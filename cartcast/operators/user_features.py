"""User-grain features over an aged history (``age_h`` >= 1, smaller is more recent).

Distinct counts over windows anchored at the cutoff are computed from a rollup to
(user, item) that keeps the least age per behaviour: an item has a behaviour-b event
inside ``age_h < h`` exactly when its least behaviour-b age is below h. This replaces
several conditional COUNT(DISTINCT) (which would plan an Expand over the raw events)
with two plain aggregations, each with a map-side partial aggregate, so a hot user's
rows are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import BEHAVIORS, BUY, CART, CLICK, COLLECT, NEVER_AGE, count_when, safe_div



def _min_age_of(code: int) -> F.Column:
    return F.min(F.when(F.col("behavior_type") == code, F.col("age_h")))


def user_conversion(aged: DataFrame, days: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Event counts per behaviour and buy-to-behaviour ratios, overall and per window."""
    aggs = [count_when(F.col("behavior_type") == code).alias(f"n_{name}") for code, name in BEHAVIORS.items()]
    for d in days:
        for code in BEHAVIORS:
            aggs.append(count_when((F.col("behavior_type") == code) & (F.col("age_h") < 24 * d)).alias(f"_n{code}_{d}"))
    base = aged.groupBy("user_id").agg(*aggs)
    cols = [F.col("user_id")] + [F.col(f"n_{name}") for name in BEHAVIORS.values()]
    for code in (CLICK, COLLECT, CART):
        cols.append(safe_div(F.col("n_buy"), F.col(f"n_{BEHAVIORS[code]}")).alias(f"buy_per_{BEHAVIORS[code]}"))
    for d in days:
        for code in (CLICK, COLLECT, CART):
            cols.append(
                safe_div(F.col(f"_n{BUY}_{d}"), F.col(f"_n{code}_{d}")).alias(f"buy_per_{BEHAVIORS[code]}_{d}d")
            )
    return base.select(*cols)


def user_recency(aged: DataFrame, never: int = NEVER_AGE) -> DataFrame:
    """Least age of each behaviour per user, ``never`` when the user never did it."""
    return aged.groupBy("user_id").agg(
        *[F.coalesce(_min_age_of(code), F.lit(never)).cast("long").alias(f"last_{name}") for code, name in BEHAVIORS.items()]
    )


def _user_item_rollup(aged: DataFrame, count_days: tuple[int, ...] = ()) -> DataFrame:
    aggs = [_min_age_of(code).alias(f"min_a{code}") for code in BEHAVIORS]
    for d in count_days:
        for code in BEHAVIORS:
            aggs.append(count_when((F.col("behavior_type") == code) & (F.col("age_h") < 24 * d)).alias(f"n{code}_{d}"))
    return aged.groupBy("user_id", "item_id").agg(*aggs)


def user_recent_counts(aged: DataFrame, days: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """Events per behaviour over the last 1, 3, 5 days and distinct items over the last day."""
    rolled = _user_item_rollup(aged, days)
    aggs = []
    for d in days:
        for code, name in BEHAVIORS.items():
            aggs.append(F.sum(f"n{code}_{d}").cast("long").alias(f"n_{name}_{d}d"))
    for code, name in BEHAVIORS.items():
        aggs.append(count_when(F.col(f"min_a{code}") < 24).alias(f"items_{name}_1d"))
    return rolled.groupBy("user_id").agg(*aggs)


def user_item_conversion(aged: DataFrame, days: tuple[int, ...] = (28, 1, 3, 7)) -> DataFrame:
    """Share of touched items that were bought, per behaviour and window.

    The click rate is 0 without bought items, 1 without clicked items, else
    bought / clicked items. Collect and cart rates divide bought items by items that
    have both that behaviour and a buy, so they are 0 or at least 1.
    """
    rolled = _user_item_rollup(aged)
    aggs = []
    for d in days:
        h = 24 * d
        bought = F.col(f"min_a{BUY}") < h
        aggs.append(count_when(bought).alias(f"_i4_{d}"))
        aggs.append(count_when(F.col(f"min_a{CLICK}") < h).alias(f"_i1_{d}"))
        for code in (COLLECT, CART):
            aggs.append(count_when((F.col(f"min_a{code}") < h) & bought).alias(f"_j{code}_{d}"))
    per_user = rolled.groupBy("user_id").agg(*aggs)
    cols = [F.col("user_id")]
    for d in days:
        i4, i1 = F.col(f"_i4_{d}"), F.col(f"_i1_{d}")
        click_rate = F.when(i4 == 0, F.lit(0.0)).when(i1 == 0, F.lit(1.0)).otherwise(i4 / i1)
        cols.append(click_rate.cast("double").alias(f"item_buy_rate_click_{d}d"))
        for code in (COLLECT, CART):
            cols.append(safe_div(i4, F.col(f"_j{code}_{d}")).alias(f"item_buy_rate_{BEHAVIORS[code]}_{d}d"))
    return per_user.select(*cols)


ACTIVE_DAY_WINDOWS = (31, 10, 7, 3, 2, 1)


def active_day_columns(days: tuple[int, ...] = ACTIVE_DAY_WINDOWS) -> list[str]:
    names = []
    for d in days:
        names += [f"active_days_{d}d", f"buy_days_{d}d", f"buy_day_share_{d}d"]
    return names


def user_active_days(aged: DataFrame, keys: tuple[str, ...] = ("user_id",), days: tuple[int, ...] = ACTIVE_DAY_WINDOWS) -> DataFrame:
    """Active and buying day buckets (``age_h div 24``) per window ``age_h <= 24*N``.

    ``active_days`` and ``buy_days`` are divided by N (so they can exceed 1 because a
    window of N days touches N + 1 buckets); ``buy_day_share`` is buy over active days.
    ``keys`` lets the same features be computed per (region, user).
    """
    per_day = aged.groupBy(*keys, F.expr("age_h div 24").alias("day_bucket")).agg(
        F.min(F.col("age_h")).alias("min_a"), _min_age_of(BUY).alias("min_a4")
    )
    aggs = []
    for d in days:
        aggs.append(count_when(F.col("min_a") <= 24 * d).alias(f"_d_{d}"))
        aggs.append(count_when(F.col("min_a4") <= 24 * d).alias(f"_d4_{d}"))
    per_key = per_day.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for d in days:
        dd, d4 = F.col(f"_d_{d}"), F.col(f"_d4_{d}")
        cols += [
            (dd / F.lit(float(d))).alias(f"active_days_{d}d"),
            (d4 / F.lit(float(d))).alias(f"buy_days_{d}d"),
            safe_div(d4, dd).alias(f"buy_day_share_{d}d"),
        ]
    return per_key.select(*cols)


def user_category_activity(aged: DataFrame, days: tuple[int, ...] = (1, 3)) -> DataFrame:
    """Per (user, category): events and distinct items per behaviour over the last days."""
    aggs = [_min_age_of(code).alias(f"min_a{code}") for code in BEHAVIORS]
    for d in days:
        for code in BEHAVIORS:
            aggs.append(count_when((F.col("behavior_type") == code) & (F.col("age_h") < 24 * d)).alias(f"n{code}_{d}"))
    rolled = aged.groupBy("user_id", "item_category", "item_id").agg(*aggs)
    out = []
    for d in days:
        for code, name in BEHAVIORS.items():
            out.append(F.sum(f"n{code}_{d}").cast("long").alias(f"n_{name}_{d}d"))
        for code, name in BEHAVIORS.items():
            out.append(count_when(F.col(f"min_a{code}") < 24 * d).alias(f"items_{name}_{d}d"))
    return rolled.groupBy("user_id", "item_category").agg(*out)


BREADTH_DAYS = (10, 7, 5, 3, 2, 1)


def user_breadth(aged: DataFrame, days: tuple[int, ...] = BREADTH_DAYS) -> DataFrame:
    """Distinct items and categories per behaviour over ``a <= 24d``, and their buy rates.

    Per window: items and categories with each behaviour, the share of clicked
    categories that were bought (categories bought / categories clicked) and likewise
    for items; 0 when nothing was clicked. Both grains come from least-age rollups, so
    no distinct count runs over raw events.
    """
    items = _user_item_rollup(aged)
    cats = aged.groupBy("user_id", "item_category").agg(*[_min_age_of(code).alias(f"min_a{code}") for code in BEHAVIORS])

    def windowed(rolled: DataFrame, grain: str) -> DataFrame:
        return rolled.groupBy("user_id").agg(
            *[
                count_when(F.col(f"min_a{code}") <= 24 * d).alias(f"{grain}_{name}_le{d}d")
                for d in days
                for code, name in BEHAVIORS.items()
            ]
        )

    joined = windowed(items, "items").join(windowed(cats, "categories"), "user_id")
    cols = [F.col("user_id")]
    for d in days:
        cols += [F.col(f"items_{name}_le{d}d") for name in BEHAVIORS.values()]
        cols += [F.col(f"categories_{name}_le{d}d") for name in BEHAVIORS.values()]
        cols.append(safe_div(F.col(f"categories_buy_le{d}d"), F.col(f"categories_click_le{d}d")).alias(f"category_buy_rate_le{d}d"))
        cols.append(safe_div(F.col(f"items_buy_le{d}d"), F.col(f"items_click_le{d}d")).alias(f"item_buy_rate_le{d}d"))
    return joined.select(*cols)
