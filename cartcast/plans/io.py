"""Ingest, table-load, export and partitioned-write jobs over the stored tables.

Each job writes below a fresh folder of the shared output root (or the folder it is
given) and returns what it wrote, read back with an explicit schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartcast.operators import snapshot
from cartcast.session import new_output_dir, prepare
from cartcast.sources import ingest
from cartcast.sources.tables import LOG_SCHEMA, read_catalog, read_log, read_raw_lines

EXPORT_COLUMNS = ["seq", "user_id", "item_id", "behavior_type", "user_geohash", "item_category", "time"]


def ingest_behavior_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated events from the delivered behaviour lines; refused lines quarantined."""
    out = out_dir or new_output_dir(spark, "ingest_behavior_files")
    lines = read_raw_lines(prepare(spark), folder)
    return ingest.ingest_behavior_files(lines, os.path.join(out, "events"), os.path.join(out, "quarantine"))


def load_behavior_table(spark: SparkSession, folder: str, mode: str = "replace", out_dir: str | None = None) -> DataFrame:
    """The behaviour table after loading the log in ``mode`` (replace or keep)."""
    out = out_dir or new_output_dir(spark, "load_behavior_table")
    return ingest.load_behavior_table(read_log(prepare(spark), folder), os.path.join(out, "behavior"), mode)


def export_csv_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The log exported as CSV with a header and read back unchanged."""
    out = out_dir or new_output_dir(spark, "export_csv_table")
    path = os.path.join(out, "csv")
    log = read_log(prepare(spark), folder).select(*EXPORT_COLUMNS)
    ingest.export_csv(log, path)
    schema = T.StructType([LOG_SCHEMA[c] for c in EXPORT_COLUMNS])
    return ingest.read_csv_export(spark, path, schema)


DAILY_SCHEMA = T.StructType(
    [LOG_SCHEMA[c] for c in EXPORT_COLUMNS] + [T.StructField("event_date", T.DateType())]
)


def daily_partition_write(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Events on catalog items written as one dataset per calendar day, read back."""
    out = out_dir or new_output_dir(spark, "daily_partition_write")
    log = read_log(prepare(spark), folder).select(*EXPORT_COLUMNS)
    events = ingest.log_with_day(snapshot.on_catalog(log, read_catalog(spark, folder)))
    ingest.write_daily_partitions(events, out)
    return spark.read.schema(DAILY_SCHEMA).parquet(out)


def incremental_log_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The behaviour table after upserting every landing day's batch of the log by seq."""
    out = out_dir or new_output_dir(spark, "incremental_log_merge")
    log = read_log(prepare(spark), folder)
    return ingest.merge_landed_batches(log, os.path.join(out, "table"))


