"""Feature and snapshot jobs over the tables stored in one folder.

Each job takes a session and the folder holding ``shop_actions.parquet`` and
``catalog_rows.parquet`` and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import DEFAULT_CUTOFF
from cartcast.operators import daily, evaluate, item_features, locations, pair_features, snapshot, user_features
from cartcast.session import new_output_dir, prepare
from cartcast.sources import read_catalog, read_log
from cartcast.sources.ingest import write_daily_partitions


def _aged(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return snapshot.history(read_log(prepare(spark), folder), cutoff)


def _catalog_aged(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return snapshot.on_catalog(_aged(spark, folder, cutoff), read_catalog(spark, folder))


# Snapshots -------------------------------------------------------------------------


def history_snapshot(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, horizon_h: int = 24) -> DataFrame:
    return snapshot.history_snapshot(read_log(prepare(spark), folder), cutoff, horizon_h)


def shift_cutoff(spark: SparkSession, folder: str, hours: int = 24, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    aged = _aged(spark, folder, cutoff).select(*snapshot.EVENT_COLUMNS, "age_h")
    return snapshot.shift_cutoff(aged, hours)


def train_item_universe(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return snapshot.train_item_universe(read_log(prepare(spark), folder), read_catalog(spark, folder), cutoff)


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.calendar_parts(read_log(prepare(spark), folder))


def age_summary(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return snapshot.age_summary(_aged(spark, folder, cutoff))


def geo_time_expand(spark: SparkSession, folder: str, reference: str = DEFAULT_CUTOFF) -> DataFrame:
    return snapshot.geo_time_expand(read_log(prepare(spark), folder), reference)


# User features (whole history, no catalog filter) ----------------------------------


def user_conversion(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return user_features.user_conversion(_aged(spark, folder, cutoff))


def user_recency(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return user_features.user_recency(_aged(spark, folder, cutoff))


def user_recent_counts(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return user_features.user_recent_counts(_aged(spark, folder, cutoff))


def user_item_conversion(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return user_features.user_item_conversion(_aged(spark, folder, cutoff))


def user_active_days(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return user_features.user_active_days(_aged(spark, folder, cutoff))


def user_category_activity(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return user_features.user_category_activity(_aged(spark, folder, cutoff))


# Pair features (catalog items only) -------------------------------------------------


def pair_counts_recency(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return pair_features.pair_counts_recency(_catalog_aged(spark, folder, cutoff))


def pair_active_days(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return pair_features.pair_active_days(_catalog_aged(spark, folder, cutoff))


def pair_affinity(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return pair_features.pair_affinity(_catalog_aged(spark, folder, cutoff))


def pair_day_slices(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return pair_features.pair_day_slices(_catalog_aged(spark, folder, cutoff))


def pair_span(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return pair_features.pair_span(_catalog_aged(spark, folder, cutoff))


def pair_window_activity(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return pair_features.pair_window_activity(_catalog_aged(spark, folder, cutoff))


def pair_last_day_profile(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return pair_features.pair_last_day_profile(_catalog_aged(spark, folder, cutoff))


def pair_feature_merge(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    aged = _catalog_aged(spark, folder, cutoff)
    return pair_features.pair_feature_merge(
        pair_features.pair_counts_recency(aged),
        pair_features.pair_day_slices(aged),
        pair_features.pair_span(aged),
        pair_features.pair_window_activity(aged),
    )


# Item and category features (catalog items only) -----------------------------------


def item_engagement(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return item_features.item_engagement(_catalog_aged(spark, folder, cutoff))


def item_hot_level(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return item_features.item_hot_level(_catalog_aged(spark, folder, cutoff))


def item_trend(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return item_features.item_trend(_catalog_aged(spark, folder, cutoff))


def item_user_conversion(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return item_features.item_user_conversion(_catalog_aged(spark, folder, cutoff))


def category_funnel(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return item_features.category_funnel(_catalog_aged(spark, folder, cutoff))


def item_vs_category(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return item_features.item_vs_category(_catalog_aged(spark, folder, cutoff))


# Candidates, truth and the fixed-score prediction slice ----------------------------


def recent_click_candidates(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, hours: int = 72) -> DataFrame:
    return evaluate.recent_click_candidates(pair_features.pair_counts_recency(_catalog_aged(spark, folder, cutoff)), hours)


def truth_set(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return evaluate.truth_set(read_log(prepare(spark), folder), read_catalog(spark, folder), cutoff)


def minimum_slice_predictions(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, k: int = 1400) -> DataFrame:
    counts = pair_features.pair_counts_recency(_catalog_aged(spark, folder, cutoff))
    recency = user_features.user_recency(_aged(spark, folder, cutoff))
    return evaluate.minimum_slice_predictions(counts, recency, k)


def precision_recall_f1(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, k: int = 1400) -> DataFrame:
    predictions = minimum_slice_predictions(spark, folder, cutoff, k)
    return evaluate.precision_recall_f1(predictions, truth_set(spark, folder, cutoff))


def score_summary(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, hours: int = 72) -> DataFrame:
    counts = pair_features.pair_counts_recency(_catalog_aged(spark, folder, cutoff))
    scored = counts.filter(counts.last_click < hours).select(
        "user_id", "item_id", evaluate.placeholder_score(counts).alias("score")
    )
    return evaluate.score_summary(scored, truth_set(spark, folder, cutoff))


def score_threshold_curve(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, hours: int = 72) -> DataFrame:
    """How precision and recall of the fixed-score predictions change with the least score
    that is kept, to choose how many pairs to predict."""
    counts = pair_features.pair_counts_recency(_catalog_aged(spark, folder, cutoff))
    scored = counts.filter(counts.last_click < hours).select("user_id", "item_id", evaluate.placeholder_score(counts).alias("score"))
    kept = evaluate.repurchase_filter(scored, counts, user_features.user_recency(_aged(spark, folder, cutoff)))
    return evaluate.threshold_curve(kept, truth_set(spark, folder, cutoff))


def user_breadth(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return user_features.user_breadth(_aged(spark, folder, cutoff))


def pair_hourly_cumulative(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return pair_features.pair_hourly_cumulative(_catalog_aged(spark, folder, cutoff))


def pair_location_match(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return locations.pair_location_match(_aged(spark, folder, cutoff), _catalog_aged(spark, folder, cutoff), read_catalog(spark, folder))


# Every midnight ----------------------------------------------------------------------


def point_in_time_snapshots(
    spark: SparkSession, folder: str, first: str = "2014-11-19 00", last: str = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Labelled pair features at each midnight, from only the events that had landed by then.

    They are what a live model would have seen. Written as one dataset per cutoff.
    """
    out = out_dir or new_output_dir(prepare(spark), "point_in_time_snapshots")
    events = snapshot.on_catalog(read_log(spark, folder), read_catalog(spark, folder))
    found = daily.daily_pair_features(events, first, last, daily.known_when_landed())
    found = found.select(daily.midnight_of("day").alias("cutoff"), *[c for c in found.columns if c != "day"])
    by_day = found.withColumn("day", F.to_date("cutoff"))
    write_daily_partitions(by_day, out, "day")
    return spark.read.schema(by_day.schema).parquet(out).select(*found.columns)
