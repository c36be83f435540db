"""Structured Streaming jobs over the behaviour log as it lands.

The log is read as a stream of Parquet files landing in ``loaded_at`` order. Each job
keeps a running aggregate in Spark's state store and emits, per micro-batch, the
groups it changed (update mode). ``foreachBatch`` upserts those rows into a table keyed by
the group, which a stop never leaves half written; because the emitted rows carry running
totals, replaying a micro-batch after a restart stores the same values again. The
checkpoint folder makes a restart resume where it stopped.

All folders come from the caller and must be shared by every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartcast.functions import BEHAVIORS, BUY, CART
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.tables import LOG_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Hours after its event hour beyond which a landed row is too late to be counted.
DEFAULT_LATE_HOURS = 48


def read_log_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """The behaviour log landing under ``landing`` as a stream (``max_files`` per batch)."""
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _hour(col: str = "time") -> F.Column:
    return F.to_timestamp(F.col(col), "yyyy-MM-dd HH")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keep_table(changes: DataFrame, table: KeyedTable, out_dir: str) -> DataFrame:
    """Upsert the changed groups of every micro-batch; returns the final table."""
    _run(
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(lambda batch, batch_id: table.upsert(batch, str(batch_id)))
        .trigger(availableNow=True)
        .start()
    )
    return table.read()


# Hourly counts with a lateness cut ---------------------------------------------------

HOURLY_KEYS = ["landed_on", "ts", "behavior_type", "user_id"]
HOURLY_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("landed_on", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def _with_lateness(events: DataFrame) -> DataFrame:
    ts = _hour()
    late = (F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(ts)) / F.lit(3_600_000_000.0)
    return events.select("seq", "user_id", "behavior_type", ts.alias("ts"), late.alias("late_hours"), F.col("loaded_at").cast("timestamp").alias("landed"))


def run_hourly_behavior_counts(events: DataFrame, out_dir: str, late_hours: int = DEFAULT_LATE_HOURS) -> DataFrame:
    """Events and distinct users per hour and behaviour, leaving out rows landed too late.

    A row is late when it lands more than ``late_hours`` after its hour; late rows go to
    a side table with their seq and lateness. On-time rows are counted per (landing day,
    hour, behaviour, user) in state. The watermark follows the landing time, in whose order
    rows arrive, so the state of past landing days is freed and a row stamped with a far
    hour has no effect on others. Returns the final counts.
    """
    spark = events.sparkSession
    _use_rocksdb(spark)
    rows = _with_lateness(events)
    late_path = os.path.join(out_dir, "late_rows")
    late = rows.filter(F.col("late_hours") > late_hours).select("seq", "late_hours")
    _run(
        late.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_late"))
        .trigger(availableNow=True)
        .start(late_path)
    )
    on_time = rows.filter(F.col("late_hours") <= late_hours).withWatermark("landed", "1 day")
    per_user = on_time.groupBy(F.window("landed", "1 day"), "ts", "behavior_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    table = KeyedTable(spark, os.path.join(out_dir, "hour_user_counts"), HOURLY_DETAIL_SCHEMA, HOURLY_KEYS)
    detail = _keep_table(per_user.withColumn("landed_on", F.col("window.start")), table, out_dir)
    users = detail.groupBy("ts", "behavior_type", "user_id").agg(F.sum("n").alias("n"))
    return users.groupBy("ts", "behavior_type").agg(F.sum("n").cast("long").alias("n_events"), F.count(F.lit(1)).cast("long").alias("n_users"))


# Latest hour per user and behaviour ------------------------------------------------

LAST_ACTION_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(f"last_{name}", T.TimestampType()) for name in BEHAVIORS.values()]
)


def run_user_last_action(events: DataFrame, out_dir: str) -> DataFrame:
    """Per user, the latest hour of each behaviour, upserted into a user-keyed table.

    The running maximum lives in state, so a late row older than the stored hour
    never moves it back.
    """
    spark = events.sparkSession
    _use_rocksdb(spark)
    ts = _hour()
    latest = events.groupBy("user_id").agg(
        *[F.max(F.when(F.col("behavior_type") == code, ts)).alias(f"last_{name}") for code, name in BEHAVIORS.items()]
    )
    table = KeyedTable(spark, os.path.join(out_dir, "user_last_action"), LAST_ACTION_SCHEMA, ["user_id"])
    return _keep_table(latest, table, out_dir)


# Daily activity per user -----------------------------------------------------------

DAILY_ACTIVITY_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("event_date", T.DateType())]
    + [T.StructField(f"n_{name}", T.LongType()) for name in BEHAVIORS.values()]
)


def run_daily_user_activity(events: DataFrame, out_dir: str) -> DataFrame:
    """Per user and day, the count of each behaviour, late rows included.

    A late row updates the running count of its own day.
    """
    spark = events.sparkSession
    _use_rocksdb(spark)
    day = F.to_date(F.substring("time", 1, 10)).alias("event_date")
    counts = events.groupBy("user_id", day).agg(
        *[F.count(F.when(F.col("behavior_type") == code, F.lit(1))).cast("long").alias(f"n_{name}") for code, name in BEHAVIORS.items()]
    )
    table = KeyedTable(spark, os.path.join(out_dir, "daily_user_activity"), DAILY_ACTIVITY_SCHEMA, ["user_id", "event_date"])
    return _keep_table(counts, table, out_dir)


# Open carts --------------------------------------------------------------------------

OPEN_CART_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("carted_at", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("closed", T.BooleanType()),
    ]
)


def run_open_carts(events: DataFrame, out_dir: str) -> DataFrame:
    """Carted (user, item) pairs that were not bought in the hour of their latest cart event
    or later: when they were carted, and when the pair was last seen.

    A pair disappears from the table when a buy closes it and comes back with a later cart.
    State holds the latest hours of every pair, so rows may arrive in any order.
    """
    spark = events.sparkSession
    _use_rocksdb(spark)
    ts = _hour()
    cart, buy = (F.max(F.when(F.col("behavior_type") == code, ts)) for code in (CART, BUY))
    pairs = events.groupBy("user_id", "item_id").agg(cart.alias("carted_at"), buy.alias("bought_at"), F.max(ts).alias("last_seen"))
    carted = pairs.filter(F.col("carted_at").isNotNull()).withColumn("closed", F.coalesce(F.col("bought_at") >= F.col("carted_at"), F.lit(False)))
    table = KeyedTable(spark, os.path.join(out_dir, "open_carts"), OPEN_CART_SCHEMA, ["user_id", "item_id"], deleted="closed")
    return _keep_table(carted, table, out_dir)
