"""Behaviour-analysis jobs over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import BUY, DEFAULT_CUTOFF
from cartcast.operators import analysis, journeys, snapshot
from cartcast.session import new_output_dir, prepare
from cartcast.sources import read_catalog, read_log


def buyer_lookback(spark: SparkSession, folder: str, last_day: str = "2014-12-18", lags: int = 30) -> DataFrame:
    return analysis.buyer_lookback(read_log(prepare(spark), folder), read_catalog(spark, folder), last_day, lags)


def user_long_tail(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return analysis.user_long_tail(snapshot.history(read_log(prepare(spark), folder), cutoff))


def item_long_tail(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.item_long_tail(read_log(prepare(spark), folder), read_catalog(spark, folder))


def purchase_lag_curve(spark: SparkSession, folder: str, cutoffs: tuple[str, ...] = analysis.LAG_CURVE_CUTOFFS) -> DataFrame:
    return analysis.purchase_lag_curve(read_log(prepare(spark), folder), read_catalog(spark, folder), cutoffs)


def lag_curve_mean(spark: SparkSession, folder: str, cutoffs: tuple[str, ...] = analysis.LAG_CURVE_CUTOFFS) -> DataFrame:
    return analysis.lag_curve_mean(purchase_lag_curve(spark, folder, cutoffs))


def decay_fit(spark: SparkSession, folder: str, cutoffs: tuple[str, ...] = analysis.LAG_CURVE_CUTOFFS) -> DataFrame:
    curve = purchase_lag_curve(spark, folder, cutoffs).filter(F.col("behavior_type") == BUY)
    points = curve.select(F.col("age_h").alias("x"), F.col("probability").alias("y"))
    return analysis.decay_fit(points)


def user_daily_activity(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return analysis.user_daily_activity(snapshot.history(read_log(prepare(spark), folder), cutoff))


def purchase_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.purchase_journeys(read_log(prepare(spark), folder))


def purchase_decay_curve_run(
    spark: SparkSession, folder: str, cutoffs: tuple[str, ...] = analysis.LAG_CURVE_CUTOFFS, out_dir: str | None = None
) -> DataFrame:
    """End to end: daily catalog partitions, the lag curve table, and the decay law of buys.

    The catalog events are written one folder per day; the lag curve for all four
    behaviours (whose age grid spans the whole log's history) is written; the buy rows
    of the stored curve are fitted. Returns the one-row fit.
    """
    from cartcast.plans import io

    out = out_dir or new_output_dir(spark, "purchase_decay_curve_run")
    io.daily_partition_write(spark, folder, os.path.join(out, "daily"))
    curve = analysis.purchase_lag_curve(read_log(prepare(spark), folder), read_catalog(spark, folder), cutoffs)
    curve.write.mode("overwrite").parquet(os.path.join(out, "lag_curve"))
    stored = spark.read.parquet(os.path.join(out, "lag_curve")).filter(F.col("behavior_type") == BUY)
    return analysis.decay_fit(stored.select(F.col("age_h").alias("x"), F.col("probability").alias("y")))
