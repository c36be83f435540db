"""Point-in-time views of the log: aged history, label rows and calendar fields.

History at cutoff T is every log row with an hour before T; its age ``age_h`` is the
number of whole hours from the row's hour to T, so the most recent hour has age 1.
The cutoff test is written on the raw ``time`` string (fixed-width, so string order is
time order), which lets Spark push it into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import (
    BUY,
    DEFAULT_CUTOFF,
    age_from,
    calendar_week_day,
    cutoff_hour,
    hour_index,
    hour_of,
    prefix,
    ts_from,
)
from cartcast.sources.tables import EVENT_COLUMNS

__all__ = ["EVENT_COLUMNS"]


def shift_hours(cutoff: str, hours: int) -> str:
    """The ``yyyy-MM-dd HH`` string ``hours`` after ``cutoff``."""
    moment = _dt.datetime.strptime(cutoff, "%Y-%m-%d %H") + _dt.timedelta(hours=hours)
    return moment.strftime("%Y-%m-%d %H")


def history(log: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Log rows before ``cutoff`` with their age in hours (``age_h`` >= 1)."""
    return log.filter(F.col("time") < F.lit(cutoff)).withColumn("age_h", age_from(cutoff))


def label_rows(log: DataFrame, cutoff: str = DEFAULT_CUTOFF, horizon_h: int = 24) -> DataFrame:
    """Log rows in the ``horizon_h`` hours from ``cutoff`` on."""
    end = shift_hours(cutoff, horizon_h)
    return log.filter((F.col("time") >= F.lit(cutoff)) & (F.col("time") < F.lit(end)))


def on_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events on items listed in the catalog; a repeated catalog item never multiplies rows."""
    return events.join(catalog.select("item_id"), "item_id", "left_semi").select(*events.columns)


def history_snapshot(log: DataFrame, cutoff: str = DEFAULT_CUTOFF, horizon_h: int = 24) -> DataFrame:
    """Split the log at ``cutoff`` into aged history and the label rows of the next hours."""
    end = shift_hours(cutoff, horizon_h)
    is_history = F.col("time") < F.lit(cutoff)
    return log.filter(F.col("time") < F.lit(end)).select(
        *EVENT_COLUMNS,
        ts_from("time").alias("ts"),
        F.when(is_history, F.lit("history")).otherwise(F.lit("label")).alias("split"),
        F.when(is_history, age_from(cutoff)).alias("age_h"),
    )


def shift_cutoff(aged: DataFrame, hours: int) -> DataFrame:
    """Move the cutoff of an aged history ``hours`` earlier: keep ``age_h > hours``, rebase."""
    return aged.filter(F.col("age_h") > F.lit(hours)).withColumn(
        "age_h", (F.col("age_h") - F.lit(hours)).cast("long")
    )


def train_item_universe(log: DataFrame, catalog: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """History on catalog items or on items bought in the label day.

    Admitting items because they are bought after the cutoff leaks the label; this is
    kept as a comparison variant, the pipelines use the catalog filter alone.
    """
    bought = label_rows(log, cutoff).filter(F.col("behavior_type") == BUY).select("item_id")
    items = catalog.select("item_id").unionByName(bought)
    return history(log, cutoff).join(items, "item_id", "left_semi").select(*EVENT_COLUMNS, "age_h")


def calendar_parts(log: DataFrame) -> DataFrame:
    """Every log row with year, month, day, hour and weekday (Sunday = 0)."""
    day = F.to_date(F.substring("time", 1, 10))
    return log.select(
        *EVENT_COLUMNS,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        hour_of("time").alias("hour"),
        calendar_week_day("time").alias("week_day"),
    )


def age_summary(aged: DataFrame, cap: int = 10000) -> DataFrame:
    """Per (user, item): mean age and least age (capped) of history events."""
    return aged.groupBy("user_id", "item_id").agg(
        F.avg("age_h").cast("double").alias("mean_age"),
        F.least(F.min("age_h"), F.lit(cap)).cast("long").alias("min_age"),
    )


def geo_time_expand(log: DataFrame, reference: str = DEFAULT_CUTOFF) -> DataFrame:
    """Located events with prefixes geo_1..geo_7, hours to ``reference``, hour and weekday.

    No cutoff filter is applied, so ``time_diff`` is 0 or negative for rows at or
    after the reference hour.
    """
    return log.filter(F.col("user_geohash").isNotNull()).select(
        *EVENT_COLUMNS,
        *[prefix("user_geohash", k).alias(f"geo_{k}") for k in range(1, 8)],
        (F.lit(cutoff_hour(reference)).cast("long") - hour_index("time")).alias("time_diff"),
        hour_of("time").alias("hour"),
        calendar_week_day("time").alias("week_day"),
    )
