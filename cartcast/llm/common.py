"""Helpers shared by the text jobs: table readers, stored intermediate tables and
byte-bounded slices of Arrow batches."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.session import new_output_dir

SLICE_BYTES = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file below ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps restart from the files, so a lost executor does not repeat the work
    before them, and Spark knows the table's size when it plans joins.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that start inside hand Python at most ``rows`` rows at once, to save memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def finite_vector(name: str) -> tuple[Column, Column]:
    """The vector column ``name`` as doubles, and whether it has no null, NaN or infinite component."""
    vector = F.col(name).cast("array<double>")
    return vector, F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def cell_sums(partial: DataFrame, shape: tuple[int, ...], kind: str = "long") -> np.ndarray:
    """The sum over all rows (cell, value) of ``partial`` as an array of ``shape``.

    Tasks emit one row per cell, so what reaches the driver has the size of the array.
    """
    rows = partial.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(int(np.prod(shape)), dtype=np.int64 if kind == "long" else np.float64)
    out[rows["cell"].to_numpy(dtype=np.int64)] = rows["value"].to_numpy()
    return out.reshape(shape)


def cell_batch(values: np.ndarray) -> pa.RecordBatch:
    """An array as the rows that :func:`cell_sums` adds up."""
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size, dtype=np.int32)), pa.array(values.reshape(-1))], names=["cell", "value"])


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on after a task."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError):  # not every C library can
        return


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts hold at most ``max_bytes``, or one row.

    Workers live on after a job, so what is freed goes back to the system.
    """
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``parts`` (null id: of '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts
