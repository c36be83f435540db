"""Readers for the four input tables, each with an explicit schema.

All tables live as Parquet under one folder: ``<folder>/<name>.parquet``. Reading with
a fixed schema avoids inference and lets Catalyst prune columns and push filters into
the scan (the log is stored in landing order, so ``time`` filters skip row groups).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("user_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
    ]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REGION_RULES_SCHEMA = T.StructType(
    [
        T.StructField("prefix", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

LOG_COLUMNS = ["seq", "user_id", "item_id", "behavior_type", "user_geohash", "item_category", "time"]
EVENT_COLUMNS = ["seq", "user_id", "item_id", "behavior_type", "user_geohash", "item_category"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The behaviour log ``shop_actions``."""
    return read_table(spark, folder, "shop_actions", LOG_SCHEMA)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The item catalog ``catalog_rows`` (an item may have several rows)."""
    return read_table(spark, folder, "catalog_rows", CATALOG_SCHEMA)


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered behaviour CSV files, one row per text line."""
    return read_table(spark, folder, "raw_log_lines", RAW_LINES_SCHEMA)


def read_region_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed-size map that merges small location prefixes into regions."""
    return read_table(spark, folder, "region_rules", REGION_RULES_SCHEMA)
