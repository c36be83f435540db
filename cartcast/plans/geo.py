"""Location jobs over the stored tables: profiles, imputation, regions.

Jobs whose recipe includes written tables (region datasets, imputation rounds, the
completed log) write below a fresh folder of the shared output root and return what
they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions import DEFAULT_CUTOFF
from cartcast.operators import geo, snapshot
from cartcast.session import new_output_dir, prepare
from cartcast.sources import read_catalog, read_log, read_region_rules


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(prepare(spark), folder)


def item_geo_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return geo.item_geo_histogram(read_catalog(prepare(spark), folder))


def item_geo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return geo.item_geo_coverage(read_catalog(prepare(spark), folder))


def user_geo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return geo.user_geo_coverage(_log(spark, folder))


def category_geo_coverage(spark: SparkSession, folder: str, share: float | None = None) -> DataFrame:
    return geo.category_geo_coverage(read_catalog(prepare(spark), folder), share)


def user_home_geo(spark: SparkSession, folder: str) -> DataFrame:
    return geo.user_home_geo(_log(spark, folder))


def user_geo_stability(spark: SparkSession, folder: str, reference: str = DEFAULT_CUTOFF) -> DataFrame:
    return geo.user_geo_stability(_log(spark, folder), reference)


def item_geo_votes(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    return geo.item_geo_votes(log, read_catalog(spark, folder), geo.user_home_geo(log))


def nearest_geo_fill(spark: SparkSession, folder: str) -> DataFrame:
    return geo.nearest_geo_fill(_log(spark, folder))


def neighbor_geo_vote(spark: SparkSession, folder: str) -> DataFrame:
    return geo.neighbor_geo_vote(_log(spark, folder), read_catalog(spark, folder))


def _complete(spark: SparkSession, folder: str, reference: str = DEFAULT_CUTOFF) -> DataFrame:
    log = _log(spark, folder)
    catalog = read_catalog(spark, folder)
    return geo.geo_complete_log(log, geo.nearest_geo_fill(log, keep=geo.COMPLETED_FROM), geo.neighbor_geo_vote(log, catalog), reference)


def geo_complete_log(spark: SparkSession, folder: str, reference: str = DEFAULT_CUTOFF) -> DataFrame:
    return _complete(spark, folder, reference)


def infer_user_geo(spark: SparkSession, folder: str, threshold: int = 1) -> DataFrame:
    log = _log(spark, folder)
    return geo.infer_user_geo(geo.engagements(log), read_catalog(spark, folder), geo.user_home_geo(log), None, threshold)


def propagate_user_geo(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    log = _log(spark, folder)
    return geo.propagate_user_geo(geo.engagements(log), read_catalog(spark, folder), geo.user_home_geo(log), state_dir=state_dir)


def union_user_geo(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    return geo.union_user_geo(geo.user_home_geo(log), propagate_user_geo(spark, folder))


def locality_loss(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    return geo.locality_loss(log, geo.user_home_geo(log))


def user_region_groups(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Regions per user, written as one dataset per region and read back."""
    log = _log(spark, folder)
    groups = geo.user_region_groups(log, geo.user_home_geo(log), read_region_rules(spark, folder))
    out = out_dir or new_output_dir(spark, "user_region_groups")
    groups.write.mode("overwrite").partitionBy("region").parquet(out)
    return spark.read.schema(groups.schema).parquet(out).select("user_id", "region")


def region_relative_activity(spark: SparkSession, folder: str, hours: int = 0, min_users: int = 100) -> DataFrame:
    return geo.region_relative_activity(*geo.region_features(_complete(spark, folder), hours, min_users))


def region_activity_profile(spark: SparkSession, folder: str, hours: int = 0, min_users: int = 100) -> DataFrame:
    return geo.region_activity_profile(*geo.region_features(_complete(spark, folder), hours, min_users))


def location_imputation_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Observed homes, ten inference rounds, the union of homes and the completed log.

    Every stage is written below ``out_dir``; the inference rounds keep their own
    folders, so a rerun with the same ``out_dir`` resumes after the last finished round.
    """
    out = out_dir or new_output_dir(spark, "location_imputation_run")
    log = _log(spark, folder)
    catalog = read_catalog(spark, folder)
    geo.user_home_geo(log).write.mode("overwrite").parquet(os.path.join(out, "observed_homes"))
    observed = spark.read.parquet(os.path.join(out, "observed_homes"))
    inferred = geo.propagate_user_geo(geo.engagements(log), catalog, observed, state_dir=os.path.join(out, "inferred_rounds"))
    inferred.write.mode("overwrite").parquet(os.path.join(out, "inferred_homes"))
    geo.union_user_geo(observed, spark.read.parquet(os.path.join(out, "inferred_homes"))).write.mode("overwrite").parquet(
        os.path.join(out, "all_homes")
    )
    completed = _complete(spark, folder)
    completed.write.mode("overwrite").parquet(os.path.join(out, "completed_log"))
    return spark.read.parquet(os.path.join(out, "completed_log"))


def region_relative_features_run(spark: SparkSession, folder: str, out_dir: str | None = None, min_users: int = 100) -> DataFrame:
    """Located events, the completed log, the region profile and the region features, each written."""
    out = out_dir or new_output_dir(spark, "region_relative_features_run")
    log = _log(spark, folder)
    snapshot.geo_time_expand(log).write.mode("overwrite").parquet(os.path.join(out, "located_events"))
    completed = _complete(spark, folder)
    completed.write.mode("overwrite").parquet(os.path.join(out, "completed_log"))
    features = geo.region_features(spark.read.parquet(os.path.join(out, "completed_log")), 0, min_users)
    geo.region_activity_profile(*features).write.mode("overwrite").parquet(os.path.join(out, "region_profile"))
    geo.region_relative_activity(*features).write.mode("overwrite").parquet(os.path.join(out, "features"))
    return spark.read.parquet(os.path.join(out, "features"))
