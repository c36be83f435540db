"""Delivered behaviour files, behaviour tables and exports.

Raw files arrive as text lines (one row per line, with its file and line number).
Parsing, validation and typing are column expressions, so a file of any size is
parsed in parallel without a Python row loop; every line ends up either as a typed
event or in a quarantine table with the reason it was refused.

Tables are folders of Parquet files. Writes that may be repeated after a stop use
overwrite semantics (whole table or, with dynamic partition overwrite, only the
partitions a batch touches), so a rerun produces the same folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartcast.session import checkpoint_dir
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.tables import LOG_SCHEMA

# The header line of a delivered behaviour file, and its six fields in order.
HEADER = "user_id,item_id,behavior_type,user_geohash,item_category,time"
FIELDS = ["user_id", "item_id", "behavior_type", "user_geohash", "item_category", "time"]

# The byte-order mark some files start with.
BOM = "\ufeff"

# A comma outside double quotes: followed by an even number of quotes up to the end. The
# possessive repeats never step back, so a line of any number of quotes can be split.
_FIELD_SPLIT = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("user_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def _unquote(field: F.Column) -> F.Column:
    """Trim spaces, then remove enclosing double quotes and undouble inner ones."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(t)


def _positive_long(field: F.Column) -> F.Column:
    """The field as a long when it is a digit string above 0 that fits, else null."""
    value = field.try_cast("long")
    return F.when(field.rlike("^[0-9]+$") & (value > 0), value)


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Every content line with its parsed fields and, when invalid, the reason.

    Header lines (optionally behind a byte-order mark) and blank lines are dropped.
    ``reason`` is null for a valid event.
    """
    raw = F.col("line")
    staged = lines.withColumn("_l", F.when(raw.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(raw))
    line = F.col("_l")
    staged = staged.withColumn("_l", F.when(line.startswith(BOM), F.expr("substring(_l, 2)")).otherwise(line))
    content = staged.filter((F.col("_l") != F.lit(HEADER)) & (F.trim(F.col("_l")) != F.lit("")))
    fields = F.split(F.col("_l"), _FIELD_SPLIT, -1)
    parsed = content.withColumn("_f", fields).select(
        "line_id",
        "file_name",
        "line_no",
        F.size("_f").alias("_n"),
        *[_unquote(F.get(F.col("_f"), i)).alias(f"_{name}") for i, name in enumerate(FIELDS)],
    )
    typed = parsed.select(
        "line_id",
        "file_name",
        "line_no",
        "_n",
        _positive_long(F.col("_user_id")).alias("user_id"),
        _positive_long(F.col("_item_id")).alias("item_id"),
        F.when(F.col("_behavior_type").isin("1", "2", "3", "4"), F.col("_behavior_type").cast("int")).alias("behavior_type"),
        F.when(F.col("_user_geohash") != "", F.col("_user_geohash")).alias("user_geohash"),
        _positive_long(F.col("_item_category")).alias("item_category"),
        F.when(
            F.col("_time").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}$"),
            F.try_to_timestamp(F.col("_time"), F.lit("yyyy-MM-dd HH")),
        ).alias("ts"),
    )
    reason = (
        F.when(F.col("_n") != 6, F.lit("field_count"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("item_id").isNull(), F.lit("item_id"))
        .when(F.col("behavior_type").isNull(), F.lit("behavior_type"))
        .when(F.col("item_category").isNull(), F.lit("item_category"))
        .when(F.col("ts").isNull(), F.lit("time"))
    )
    return typed.select(
        "line_id", "file_name", "line_no", "user_id", "item_id", "behavior_type", "user_geohash", "item_category", "ts",
        reason.alias("reason"),
    )


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*EVENT_SCHEMA.fieldNames())


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def ingest_behavior_files(lines: DataFrame, events_path: str, quarantine_path: str) -> DataFrame:
    """Parse delivered lines; write valid events by event date and the refused lines.

    Lines are parsed once and stored; both tables are written from the stored rows. Both
    writes overwrite, so a rerun after a stop leaves the same tables. Returns the valid
    events read back from their table.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    parsed = parse_behavior_lines(lines).checkpoint()
    quarantined(parsed).write.mode("overwrite").parquet(quarantine_path)
    valid_events(parsed).withColumn("event_date", F.to_date("ts")).write.mode("overwrite").partitionBy(
        "event_date"
    ).parquet(events_path)
    stored = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(stored).parquet(events_path).select(
        *EVENT_SCHEMA.fieldNames()
    )


# Behaviour tables ------------------------------------------------------------------

BEHAVIOR_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("user_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def behavior_rows(log: DataFrame) -> DataFrame:
    """Log rows in the behaviour table's shape: seq, the five fields and the hour as ts."""
    return log.select(
        "seq", "user_id", "item_id", "behavior_type", "user_geohash", "item_category",
        F.to_timestamp("time", "yyyy-MM-dd HH").alias("ts"),
    )


def load_behavior_table(log: DataFrame, path: str, mode: str = "replace") -> DataFrame:
    """Create or replace the behaviour table at ``path``, or append to it (``keep``).

    The table is created when missing in either mode. Returns the table as stored.
    """
    if mode not in ("replace", "keep"):
        raise ValueError("mode must be 'replace' or 'keep'")
    spark = log.sparkSession
    rows = behavior_rows(log)
    rows.write.mode("overwrite" if mode == "replace" else "append").parquet(path)
    return spark.read.schema(BEHAVIOR_TABLE_SCHEMA).parquet(path)


# Exports ---------------------------------------------------------------------------

# Written for a null value so that null and the empty string stay distinct.
CSV_NULL = "\\N"

# Outer spaces, quotes and line breaks in a string come back as they were.
CSV_OPTIONS = {"header": True, "nullValue": CSV_NULL, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _replace_in_strings(table: DataFrame, pattern: str, by: str) -> DataFrame:
    strings = {f.name for f in table.schema if isinstance(f.dataType, T.StringType)}
    return table.select(*[F.regexp_replace(F.col(f"`{c}`"), pattern, by).alias(c) if c in strings else F.col(f"`{c}`") for c in table.columns])


def export_csv(table: DataFrame, path: str) -> None:
    """Write ``table`` as a CSV folder with a header line, replacing earlier output.

    A text that reads like the mark for null gets one more backslash in front.
    """
    table = _replace_in_strings(table, r"^(\\+N)$", r"\\$1")
    table.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its schema; null comes back as null."""
    table = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
    return _replace_in_strings(table, r"^\\(\\+N)$", "$1")


# Daily partitions and keyed upserts ------------------------------------------------


def write_daily_partitions(events: DataFrame, path: str, date_col: str = "event_date") -> None:
    """Write ``events`` partitioned by day; only the days present in ``events`` are replaced.

    Rows are gathered by day first, a large day in several tasks, so the number of files
    follows a day's size and not the number of tasks that made the rows.
    """
    events.hint("rebalance", F.col(date_col)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path)


def log_with_day(log: DataFrame) -> DataFrame:
    """Log rows with ``event_date``, the calendar day of their hour."""
    return log.withColumn("event_date", F.to_date(F.substring("time", 1, 10)))


def merged_log(spark: SparkSession, path: str) -> KeyedTable:
    """The behaviour table keyed by ``seq`` that :func:`merge_landed_batches` keeps."""
    return KeyedTable(spark, path, LOG_SCHEMA, ["seq"])


def merge_landed_batches(log: DataFrame, path: str) -> DataFrame:
    """Upsert the log into a table keyed by ``seq``, one landing day at a time.

    A batch is the rows landed on one calendar day of ``loaded_at``; batches are applied
    in date order. The table records each batch's date with its rows, so a restart resumes
    at the last applied batch, and applying a batch again changes nothing. Returns the
    merged table.
    """
    spark = log.sparkSession
    table = merged_log(spark, path)
    day = F.to_date(F.col("loaded_at"))
    days = [r["d"] for r in log.select(day.alias("d")).distinct().orderBy("d").collect()]
    resume = max((label for label in table.labels() if label), default="")
    for d in days:
        if str(d) < resume:
            continue
        start = F.lit(d).cast("timestamp_ntz")
        batch = log.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < start + F.expr("INTERVAL 1 DAY")))
        table.upsert(batch, str(d))
    return table.read()
