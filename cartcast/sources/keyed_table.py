"""A table with one row per key that can be updated and stopped at any time.

An update writes its rows to a new folder and then adds a record that names the folder.
Only named folders count, so a job that stops in between leaves the table as it was, and
applying the update again gives the same table. Readers take each key's row from the
latest update that has the key. After some updates the table is written anew in one
folder, whose record replaces the earlier ones.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartcast.session import path_exists, remove_output

RECORD = "version long, folder string, whole boolean, label string"
COMPACT_AFTER = 12


class KeyedTable:
    """The table below ``path``, a folder that every executor can reach.

    ``deleted`` names a boolean column of the updates that says that a key's row is gone.
    One job at a time may update the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], deleted: str | None = None) -> None:
        self.spark, self.path, self.keys, self.deleted = spark, path, list(keys), deleted
        self.schema = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
        self.columns = schema.fieldNames()
        # Folders that this object wrote, and those of them that the last compaction replaced;
        # the latter stay until the next one, since a reader may still use them.
        self.own: set[str] = set()
        self.replaced: list[str] = []

    def records(self) -> list[Row]:
        """The records that count: the last whole table and the updates since."""
        commits = os.path.join(self.path, "commits")
        if not path_exists(self.spark, commits):
            return []
        records = self.spark.read.schema(RECORD).parquet(commits).orderBy("version").collect()
        whole = max((i for i, r in enumerate(records) if r["whole"]), default=0)
        return records[whole:]

    def labels(self) -> set[str]:
        """The labels of all updates so far."""
        commits = os.path.join(self.path, "commits")
        if not path_exists(self.spark, commits):
            return set()
        return {r["label"] for r in self.spark.read.schema(RECORD).parquet(commits).select("label").distinct().collect()}

    def write(self, rows: DataFrame) -> str:
        """Store rows in a folder that no record names yet."""
        folder = os.path.join(self.path, "rows", uuid.uuid4().hex)
        rows.select(*self.schema.fieldNames()).write.parquet(folder)
        self.own.add(folder)
        return folder

    def commit(self, version: int, folder: str, whole: bool, label: str | None) -> None:
        """Make the folder count: the record is one file, which appears whole or not at all."""
        record = self.spark.createDataFrame([(version, os.path.basename(folder), whole, label)], RECORD)
        record.coalesce(1).write.mode("append").parquet(os.path.join(self.path, "commits"))

    def upsert(self, batch: DataFrame, label: str | None = None) -> None:
        """Insert the rows of ``batch``, which has each key once, or replace those with their keys."""
        records = self.records()
        version = records[-1]["version"] + 1 if records else 0
        self.commit(version, self.write(batch.withColumn("version", F.lit(version).cast("long"))), False, label)
        if len(records) + 1 >= COMPACT_AFTER:
            self.compact()

    def compact(self) -> None:
        """Write the present rows as one folder."""
        records = self.records()
        self.commit(records[-1]["version"] + 1, self.write(self._latest(records)), True, None)
        for folder in self.replaced:
            remove_output(self.spark, folder)
        self.replaced = [self._folder(r) for r in records if self._folder(r) in self.own]

    def _folder(self, record: Row) -> str:
        return os.path.join(self.path, "rows", record["folder"])

    def _latest(self, records: list[Row]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*map(self._folder, records))
        if len(records) > 1:
            others = [c for c in self.schema.fieldNames() if c not in self.keys]
            rows = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "version").alias("row")).select(*self.keys, "row.*")
        return rows.filter(~F.col(self.deleted)) if self.deleted else rows

    def read(self) -> DataFrame:
        records = self.records()
        shown = [c for c in self.columns if c != self.deleted]
        return (self._latest(records) if records else self.spark.createDataFrame([], self.schema)).select(*shown)
