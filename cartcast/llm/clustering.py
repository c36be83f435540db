"""Exact k-means over integer vectors, with heap-ordered bounds.

After a vector was compared with every centroid, the gap between its distances to the
second nearest and to the nearest one bounds how far centroids may move before it can
change its cluster. Each cluster keeps a heap of these gaps. A move is not subtracted from
them one by one but added to the cluster's drift, so a round only looks at the top of each
heap: vectors whose gap is used up are popped and compared with every centroid again.

Vectors are held in blocks that carry their own heaps from round to round. A round reads
the blocks, writes them anew and passes on what it moved between clusters, as sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.common import batch_rows, cell_batch, cell_sums, finite_vector
from cartcast.session import new_output_dir, remove_output

BLOCK_ROWS = 4096
LARGEST = 1 << 26  # of a component, so that squared distances fit 64 bits
SLACK = 1e-4  # more than the rounding of distances between such vectors
BLOCK = pa.schema([("ids", pa.list_(pa.int64())), ("x", pa.binary()), ("cluster", pa.binary()), ("gap", pa.binary()), ("heap", pa.binary()), ("moved", pa.binary())])
BLOCK_TYPES = "ids array<long>, x binary, cluster binary, gap binary, heap binary, moved binary"
CLUSTERED = "vec_id long, cluster int, distance long"


def two_nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the smaller number first among equals, and the
    gap between the distances to the second nearest one and to it."""
    small = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 20
    kind = np.float64 if small and x.shape[1] <= 1024 else np.int64  # doubles are exact up to 2**53
    x, c = x.astype(kind), centroids.astype(kind)
    squares = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
    best = squares.argmin(axis=1)
    if len(c) == 1:
        return best, np.full(len(x), np.inf)
    nearest = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(np.float64))
    return best, nearest[:, 1] - nearest[:, 0]


class Block:
    """Some vectors, their clusters, and for each cluster a heap of (gap, row)."""

    def __init__(self, row: dict, k: int) -> None:
        self.ids = row["ids"]
        self.x = np.frombuffer(row["x"], "<i4").reshape(len(self.ids), -1)
        self.cluster = np.frombuffer(row["cluster"], "<i4").copy()
        gap, heap = np.frombuffer(row["gap"], "<f8"), np.frombuffer(row["heap"], "<i4")
        sizes = np.bincount(self.cluster, minlength=k) if len(self.cluster) else np.zeros(k, dtype=np.int64)
        ends = np.cumsum(sizes)
        self.heaps = [list(zip(gap[e - n : e].tolist(), heap[e - n : e].tolist())) for n, e in zip(sizes, ends)]

    def move(self, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Assign the vectors whose gap the drift has used up; returns per cluster the
        change of its vectors' sum and, last, of their number."""
        k = len(centroids)
        moved = np.zeros((k, self.x.shape[1] + 1), dtype=np.int64)
        first = not len(self.cluster)
        if first:
            rows = np.arange(len(self.ids))
        else:
            expired = []
            for heap, limit in zip(self.heaps, (drift + SLACK).tolist()):
                while heap and heap[0][0] <= limit:
                    expired.append(heappop(heap)[1])
            rows = np.array(expired, dtype=np.int64)
        if not len(rows):
            return moved
        new, gap = two_nearest(self.x[rows], centroids)
        gap = gap + drift[new]
        counted = np.concatenate([self.x[rows], np.ones((len(rows), 1), dtype=np.int64)], axis=1)
        np.add.at(moved, new, counted)
        if first:
            self.cluster = new.astype("<i4")
            for g, c, r in zip(gap.tolist(), new.tolist(), rows.tolist()):
                self.heaps[c].append((g, r))
            for heap in self.heaps:
                heapify(heap)
        else:
            np.subtract.at(moved, self.cluster[rows], counted)
            self.cluster[rows] = new
            for g, c, r in zip(gap.tolist(), new.tolist(), rows.tolist()):
                heappush(self.heaps[c], (g, r))
        return moved

    def row(self, moved: np.ndarray) -> dict:
        heap = np.array([entry for heap in self.heaps for entry in heap], dtype=np.float64).reshape(-1, 2)
        return {
            "ids": self.ids,
            "x": self.x.tobytes(),
            "cluster": self.cluster.tobytes(),
            "gap": heap[:, 0].tobytes(),
            "heap": heap[:, 1].astype("<i4").tobytes(),
            "moved": moved.tobytes(),
        }


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, salt: str = "2") -> tuple[DataFrame, np.ndarray]:
    """Per vector: vec_id, cluster and distance (squared); and the final centroids.

    ``vectors`` has vec_id and embedding. A component c counts as the integer
    floor(scale * c). Vectors of another length, and those that are null, hold a null,
    NaN or infinite component or an integer beyond 2 ** 26, take no part. Rows that repeat
    a vec_id or a vector all count. Centroids start as the vectors with the least SHA-256
    of ``salt``:vec_id (a null vec_id last, then by vector), fewer if there are fewer
    vectors. A round assigns every vector to its nearest centroid, the smaller number among
    equals, and then moves each centroid that has vectors to their mean, rounded down. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vector, finite = finite_vector("embedding")
    whole = F.transform(vector, lambda c: F.floor(scale * c))
    usable = finite & (F.size(vector) == dimensions) & F.forall(vector, lambda c: F.abs(scale * c) < LARGEST)
    kept = vectors.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.cast("array<int>").alias("x"))
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    start = kept.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()  # ``clusters`` rows
    if not start:
        return spark.createDataFrame([], CLUSTERED), np.zeros((0, dimensions), dtype=np.int64)
    centroids = np.array([r["x"] for r in start], dtype=np.int64)
    k = len(centroids)

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row = {"ids": batch.column("vec_id").to_pylist(), "x": batch.column("x").flatten().to_numpy().astype("<i4").tobytes()}
                yield pa.RecordBatch.from_pylist([row | dict.fromkeys(["cluster", "gap", "heap", "moved"], b"")], schema=BLOCK)

    def assign(centroids: np.ndarray, drift: np.ndarray):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = Block(row, k)
                    yield pa.RecordBatch.from_pylist([block.row(block.move(centroids, drift))], schema=BLOCK)

        return run

    def changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * (dimensions + 1), dtype=np.int64)
        for batch in batches:
            for moved in batch.column("moved").to_pylist():
                total += np.frombuffer(moved, "<i8")
        yield cell_batch(total)

    def distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, k)
                apart = block.x.astype(np.int64) - centroids[block.cluster]
                yield pa.RecordBatch.from_arrays([pa.array(block.ids, pa.int64()), pa.array(block.cluster), pa.array((apart * apart).sum(axis=1))], names=["vec_id", "cluster", "distance"])

    sums, drift, before = np.zeros((k, dimensions + 1), dtype=np.int64), np.zeros(k), None
    with batch_rows(spark, BLOCK_ROWS):
        blocks = kept.mapInArrow(load, BLOCK_TYPES)
        for number in range(rounds + 1):
            path = new_output_dir(spark, "vector-clusters")
            blocks.mapInArrow(assign(centroids, drift), BLOCK_TYPES).write.option("compression", "zstd").parquet(path)
            blocks = spark.read.schema(BLOCK_TYPES).parquet(path)
            if before:
                remove_output(spark, before)
            before = path
            if number == rounds:
                break
            sums += cell_sums(blocks.select("moved").mapInArrow(changes, "cell int, value long"), sums.shape)
            filled = sums[:, -1] > 0
            moved = centroids.copy()
            moved[filled] = sums[filled, :-1] // sums[filled, -1:]
            steps = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(axis=1))
            others = np.array([np.delete(steps, i).max(initial=0.0) for i in range(k)])
            centroids, drift = moved, drift + steps + others
    return blocks.mapInArrow(distances, CLUSTERED), centroids


def with_inertia(clustered: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``clustered`` with the summed distances of each one's cluster and of all, and a
    SHA-256 of its centroid's components."""
    spark = clustered.sparkSession
    sums = {r["cluster"]: r["inertia"] for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # one row per cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, inertia, sum(sums.values()), digests[c]) for c, inertia in sums.items()]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
