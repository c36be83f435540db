"""What led to each purchase: the shopper's way from first interest to the buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import BEHAVIORS, BUY, count_when, hour_index

PAIR = ["user_id", "item_id"]


def purchase_journeys(log: DataFrame) -> DataFrame:
    """One row per purchase (user, item and hour with a buy) with the journey before it.

    A journey takes the pair's events after the hour of its previous purchase, up to and
    with the purchase hour. ``rivals`` counts the other items of the category that the user
    touched from the journey's first hour to its last.
    """
    hours = log.groupBy(*PAIR, hour_index("time").alias("hour")).agg(
        F.min("item_category").alias("item_category"),
        *[count_when(F.col("behavior_type") == code).alias(f"n_{name}") for code, name in BEHAVIORS.items()],
    )
    by_hour = Window.partitionBy(*PAIR).orderBy("hour")
    onwards = by_hour.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    hours = hours.withColumn("bought", F.min(F.when(F.col(f"n_{BEHAVIORS[BUY]}") > 0, F.col("hour"))).over(onwards))
    hours = hours.withColumn("again", F.lead("hour").over(by_hour))
    journeys = (
        hours.filter(F.col("bought").isNotNull())
        .groupBy(*PAIR, "item_category", "bought")
        .agg(
            F.min("hour").alias("started"),
            F.sum("n_buy").alias("units"),
            *[F.sum(c).alias(c) for c in ("n_click", "n_collect", "n_cart")],
        )
    )
    spans = _touched_items(hours, journeys.select("user_id", "item_category", "started", "bought").distinct())
    return journeys.join(spans, ["user_id", "item_category", "started", "bought"]).select(
        *PAIR,
        F.timestamp_seconds(F.col("bought") * 3600).alias("bought_at"),
        F.timestamp_seconds(F.col("started") * 3600).alias("started_at"),
        "units",
        "n_click",
        "n_collect",
        "n_cart",
        (F.col("touched") - 1).alias("rivals"),
    )


def _touched_items(hours: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct items that the user touched in the category during each span of hours.

    An item counts at its last hour within the span, that is, where its next hour lies
    behind the span's end. So items are first counted by (hour, next hour), and what meets
    in the join is bounded by the log's hours, however many items a user touches.
    """
    visits = hours.groupBy("user_id", "item_category", "hour", "again").agg(F.count(F.lit(1)).alias("items"))
    last_inside = F.col("hour").between(F.col("started"), F.col("bought")) & (F.col("again").isNull() | (F.col("again") > F.col("bought")))
    return (
        spans.join(visits, ["user_id", "item_category"])
        .filter(last_inside)
        .groupBy("user_id", "item_category", "started", "bought")
        .agg(F.sum("items").alias("touched"))
    )
