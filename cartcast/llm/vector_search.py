"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times) sends a unit
vector near one of the signed axes, which names its bucket. Each table rotates anew.
A query looks into the buckets of the axes nearest to it in every table, and what it
finds there is ranked by exact cosine. Buckets are dealt out in chunks of bounded size,
so that many equal vectors do not meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.common import stored

CHUNK_ROWS = 2000
BUCKETED = pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.float64())), ("size", pa.int32()), ("slot", pa.int32()), ("bucket", pa.int32())])
FOUND = "query_id long, vec_id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(rows, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x / np.sqrt(width)


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Rows, padded to a power of two, after the pseudo-rotation of this table."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    x = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for s in signs:
        x = hadamard(x * s)
    return x


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each row, best first."""
    x = rotate(vectors, table)
    return np.argsort(-np.concatenate([x, -x], axis=1), axis=1, kind="stable")[:, :count]


def rank_chunk(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best points for each query of a chunk, by exact cosine, ties to smaller ids."""
    rows: list[tuple[int, int, float]] = []
    if len(points) and len(queries):
        points = points.sort_values("vec_id")
        ids, p, q = points["vec_id"].to_numpy(), np.stack(points["vector"]).astype(np.float64), np.stack(queries["vector"]).astype(np.float64)
        p_size, q_size = np.sqrt((p * p).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
        rough = (q / q_size[:, None]) @ (p / p_size[:, None]).T
        for i, query in enumerate(queries["query_id"].to_numpy()):
            own = np.where(ids == query, -np.inf, rough[i])
            bar = np.partition(own, -k)[-k] if len(own) > k else -2.0
            near = np.flatnonzero(own >= max(bar - 1e-9, -2.0))
            score = (p[near] * q[i]).sum(axis=1) / (p_size[near] * q_size[i])
            best = np.argsort(-score, kind="stable")[:k]
            rows += [(int(query), int(ids[near[b]]), float(score[b])) for b in best]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def search_buckets(points: DataFrame, queries: DataFrame, k: int, tables: range, probes: int | None) -> DataFrame:
    """Candidates (query_id, vec_id, score) from the buckets that the queries look into.

    ``probes`` is the number of buckets per table; None looks into all of them.
    """

    def assign(count: int | None):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                frame = batch.to_pandas()
                for size, rows in frame.groupby(frame["vector"].map(len)):
                    vectors = np.stack(rows["vector"]).astype(np.float64)
                    vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
                    for table in tables:
                        axes = nearest_axes(vectors, table, count or 4 * int(size))
                        out = rows.loc[rows.index.repeat(axes.shape[1])]
                        yield pa.RecordBatch.from_pandas(out.assign(size=int(size), slot=table, bucket=axes.reshape(-1)), schema=BUCKETED, preserve_index=False)

        return run

    schema = "vec_id long, vector array<double>, size int, slot int, bucket int"
    columns = ["size", "slot", "bucket"]
    index = points.mapInArrow(assign(1), schema)
    # One row for each bucket: at most tables x 2 x dimensions for each vector length.
    counts = index.groupBy(columns).agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    counts = F.broadcast(stored(counts, "vector-buckets"))
    index = index.join(counts, columns).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int")).drop("chunks")
    looks = queries.mapInArrow(assign(probes), schema).withColumnRenamed("vec_id", "query_id").join(counts, columns)
    looks = looks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")
    keys = [*columns, "chunk"]
    return index.groupBy(keys).cogroup(looks.groupBy(keys)).applyInPandas(lambda p, q: rank_chunk(p, q, k), FOUND)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 12, probes: int = 8) -> DataFrame:
    """The k nearest other rows of each query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id. Vectors
    that are null, zero or hold a null, NaN or infinite component take no part, nor do
    rows without vec_id; rows that repeat a vec_id count once, with the least vector.
    Only vectors of the same length are compared. A query that finds fewer than k rows
    looks into every bucket of one table, which holds every row.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    points = vectors.filter(F.col("vec_id").isNotNull() & usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(vector).alias("vector"))
    points = stored(points, "vectors")
    queries = points.filter(is_query)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    found = stored(best(search_buckets(points, queries, k, range(tables), probes)), "vector-neighbours")
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = stored(queries.join(full, "vec_id", "left_anti"), "vector-short-queries")
    rest = best(search_buckets(points, short, k, range(1), None))
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest).select("query_id", "rank", "vec_id", "score")
