"""Packing documents into training windows of a fixed number of tokens, with little padding.

Documents longer than a window are first cut into full windows. The pieces that remain
are placed by best-fit decreasing: longest first, each into the open window with the least
room that still holds it, which a segment tree over the room left finds. No more windows
are opened than the tokens can fill; a piece that fits none of these is cut, which happens
where many documents have the same awkward length.

Pieces of the same length are placed as runs, so the plan needs only the number of pieces
of each length and has a bounded size, however many documents there are. Spark then
numbers the pieces of each length and looks up each one's place in the plan.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.common import batch_rows, stored, text_slices
from cartcast.llm.word_encoder import load_encoder

ENCODED_ROWS = 2000
PIECE = "doc_id long, start long, length int, doc_tokens long, ids binary, part int, rank long"
PLACED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows by the room they have left, in a segment tree of which rooms occur."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.width)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.width)]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` windows from number ``first`` on have this room left."""
        self.runs[room].append((first, count))
        node = room + self.width
        while node and not self.any[node]:
            self.any[node] = True
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room that occurs and holds ``length``."""
        node = length + self.width
        if self.any[node]:
            return length
        while node > 1:  # climb until the right-hand neighbour has a room
            if node % 2 == 0 and self.any[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.any[2 * node] else 2 * node + 1
                return node - self.width
            node //= 2
        return None

    def widest(self) -> int:
        """The greatest room that occurs."""
        node = 1
        while node < self.width:
            node = 2 * node + 1 if self.any[2 * node + 1] else 2 * node
        return node - self.width

    def take(self, room: int) -> tuple[int, int]:
        """Remove and return one run of windows with this room."""
        run = self.runs[room].pop()
        node = room + self.width
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]
        return run


@dataclass
class Plan:
    """Where pieces go. A row is a run of pieces of one length, numbered from ``rank`` on:
    their tokens from ``cut`` on, ``size`` of them, go into windows numbered from
    ``window`` on, ``each`` pieces into one window, the first of them at ``offset``."""

    length: np.ndarray
    cut: np.ndarray
    rank: np.ndarray
    size: np.ndarray
    each: np.ndarray
    window: np.ndarray
    offset: np.ndarray

    def __post_init__(self) -> None:
        self.longest = int(max(self.length.max(initial=0), self.cut.max(initial=0))) + 1
        self.most = int(self.rank.max(initial=0)) + 1
        code = self.length * self.longest + self.cut
        self.codes = np.unique(code)
        self.keys = np.searchsorted(self.codes, code) * self.most + self.rank
        order = np.argsort(self.keys)
        for name in ("keys", "size", "each", "window", "offset", "rank"):
            setattr(self, name, getattr(self, name)[order])

    def find(self, length: np.ndarray, cut: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Size, window and offset of what each piece has from ``cut`` on."""
        group = np.searchsorted(self.codes, length * self.longest + cut)
        row = np.searchsorted(self.keys, group * self.most + np.minimum(rank, self.most - 1), "right") - 1
        nth = rank - self.rank[row]
        return self.size[row], self.window[row] + nth // self.each[row], self.offset[row] + nth % self.each[row] * self.size[row]


def plan_windows(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[Plan, int]:
    """The plan for so many pieces of each length, and its number of windows."""
    most_windows = -(-int((lengths.astype(np.int64) * counts).sum()) // capacity)
    windows, n_windows, rows = OpenWindows(capacity), 0, []
    # Runs of pieces still to place, longest first: size, length, cut, rank, count.
    waiting = [(-size, size, 0, 0, count) for size, count in zip(lengths.tolist(), counts.tolist())]
    heapq.heapify(waiting)
    while waiting:
        size, length, cut, rank, left = heapq.heappop(waiting)
        size = -size
        room = windows.tightest(size)
        if room is None and n_windows < most_windows:
            count = min(-(-left // (capacity // size)), most_windows - n_windows)
            windows.add(capacity, n_windows, count)
            n_windows += count
            room = capacity
        if room is None:
            room = windows.widest()
        first, count = windows.take(room)
        part = min(size, room)
        each = min(room // part, left)  # a window takes such pieces until none fits any more
        used = min(count, left // each)
        rows.append((length, cut, rank, part, each, first, capacity - room))
        if count > used:
            windows.add(room, first + used, count - used)
        if room > each * part:
            windows.add(room - each * part, first, used)
        if size > part:
            heapq.heappush(waiting, (part - size, length, cut + part, rank, used))
        if left > each * used:
            heapq.heappush(waiting, (-size, length, cut, rank + each * used, left - each * used))
    return Plan(*np.array(rows, dtype=np.int64).reshape(-1, 7).T), n_windows


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's ids in pieces of at most ``capacity``, each numbered among the
    pieces of its length and partition."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for some in text_slices(batch):
                rows = []
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text"))):
                    ids += end
                    n = len(ids) // 4
                    for start in range(0, n, capacity):
                        length = min(capacity, n - start)
                        rows.append((doc_id, start, length, n, ids[4 * start : 4 * (start + length)], part, seen[length]))
                        seen[length] += 1
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                names = ["doc_id", "start", "length", "doc_tokens", "ids", "part", "rank"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    columns = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    with batch_rows(docs.sparkSession, ENCODED_ROWS):
        return stored(columns.mapInArrow(cut, PIECE), "document-pieces")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pieces of documents with their windows: doc_id, start, length, doc_tokens (the ids of
    the whole document), sequence_id, offset and ids (little-endian unsigned 32-bit).

    Every id lies in exactly one piece, and a window's pieces follow each other from 0 on.
    A null or empty text has only its end id. Rows that repeat a doc_id, and rows without
    one, are documents of their own; other columns are ignored. An empty table has no pieces.
    """
    spark = docs.sparkSession
    pieces = cut_documents(docs, tokenizer_path, end_id, capacity)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = stored(counts.select("length", "part", "n", before.alias("before")), "piece-counts")
    total = counts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()  # one row per length, at most ``capacity``
    plan, _ = plan_windows(total["length"].to_numpy(dtype=np.int64), total["n"].to_numpy(dtype=np.int64), capacity)
    shared = spark.sparkContext.broadcast(plan)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            row, cut = np.arange(len(length)), np.zeros(len(length), dtype=np.int64)
            while len(row):
                size, window, offset = shared.value.find(length[row], cut, rank[row])
                some = batch.take(pa.array(row))
                ids = some.column("ids")
                if len(row) < len(length) or (size < length[row]).any():
                    ids = pa.array([x[4 * a : 4 * b] for x, a, b in zip(ids.to_pylist(), cut.tolist(), (cut + size).tolist())], pa.binary())
                start = pa.array(some.column("start").to_numpy() + cut)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), start, pa.array(size), some.column("doc_tokens"), pa.array(window), pa.array(offset), ids],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
                more = cut + size < length[row]
                row, cut = row[more], (cut + size)[more]

    ranked = pieces.join(counts.drop("n"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.drop("before", "part").mapInArrow(place, PLACED)


def joined_windows(pieces: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """One row per window of :func:`pack_documents`: sequence_id, n_tokens and ids.

    ``ids`` are filled up with ``pad_id`` to ``capacity``, except where their number is a
    power of two. A window holds at most ``capacity`` ids, so no group grows with the data.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    windows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
    filled = F.rpad("ids", 4 * capacity, F.lit(int(pad_id).to_bytes(4, "little")))
    return windows.withColumn("ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(filled))
