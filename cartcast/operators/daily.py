"""Pair features at every midnight, from one pass over the log.

Events are first summed by pair and by the midnight from which they count. The features
at a midnight are running totals of these sums, so no cutoff scans the log again. Days are
numbers of days since 1970-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import BEHAVIORS, BUY, NEVER_AGE, count_when, cutoff_hour, hour_index, hour_of

PAIR = ["user_id", "item_id"]


def day_number(cutoff: str) -> int:
    return cutoff_hour(cutoff) // 24


def event_day() -> Column:
    return F.unix_date(F.to_date(F.substring("time", 1, 10)))


def midnight_of(day: str | Column) -> Column:
    """The timestamp at which a numbered day begins."""
    return F.timestamp_seconds((F.col(day) if isinstance(day, str) else day).cast("long") * 86400)


def known_when_landed() -> Column:
    """The first midnight after both the event's hour and its landing."""
    return F.greatest(event_day(), F.unix_date(F.to_date("loaded_at"))) + 1


def daily_pair_features(events: DataFrame, first: str, last: str, known: Column | None = None) -> DataFrame:
    """Labelled pair counts and recencies at each midnight from ``first`` to ``last``.

    One row per ``day`` and pair with an event known by then. ``known`` is the day from
    which an event counts, by default the one after its hour. ``label`` tells whether the
    pair is bought within that day, whenever the buy becomes known.
    """
    sums = events.groupBy(*PAIR, (event_day() + 1 if known is None else known).alias("since")).agg(
        *[count_when(F.col("behavior_type") == code).alias(f"n_{name}") for code, name in BEHAVIORS.items()],
        *[F.max(F.when(F.col("behavior_type") == code, hour_index("time"))).alias(f"last_{name}") for code, name in BEHAVIORS.items()],
        F.collect_set(F.when(F.col("behavior_type") == BUY, event_day())).alias("bought"),
    )
    pair = Window.partitionBy(*PAIR)
    so_far = pair.orderBy("since")
    running = sums.select(
        *PAIR,
        F.greatest("since", F.lit(day_number(first))).alias("start"),
        F.least(F.lead("since").over(so_far) - 1, F.lit(day_number(last))).alias("end"),
        *[F.sum(f"n_{name}").over(so_far).alias(f"n_{name}") for name in BEHAVIORS.values()],
        *[F.max(f"last_{name}").over(so_far).alias(f"last_{name}") for name in BEHAVIORS.values()],
        F.flatten(F.collect_list("bought").over(pair)).alias("bought"),
    )
    days = running.filter("start <= end").withColumn("day", F.explode(F.sequence("start", "end")))
    return days.select(
        "day",
        *PAIR,
        *[f"n_{name}" for name in BEHAVIORS.values()],
        *[F.coalesce(F.col("day").cast("long") * 24 - F.col(f"last_{name}"), F.lit(NEVER_AGE)).cast("long").alias(f"last_{name}") for name in BEHAVIORS.values()],
        F.array_contains("bought", F.col("day")).cast("int").alias("label"),
    )


def buyers_before_midnight(log: DataFrame, hours: int) -> DataFrame:
    """Per day the users whose latest buy is less than ``hours`` (at most 24) before it began."""
    late = (F.col("behavior_type") == BUY) & (hour_of("time") > 24 - hours)
    return log.filter(late).select((event_day() + 1).alias("day"), "user_id").distinct()
