"""Token ids in compressed binary files, coded with range asymmetric numeral systems.

One static frequency table, counted over all documents, serves every block. A document's
ids are cut into blocks of at most BLOCK_IDS; LANES interleaved coders share a block's
words. Each block starts with a checkpoint (its coders' states and its lengths) and a
checksum of its ids, so any block can be decoded alone and any number of them at once.

A table of token files is a folder with three Parquet tables: ``frequencies`` (id,
frequency), ``ids`` (the plain ids the codes were made from) and ``documents``, whose
files hold the coded documents in ascending doc_id order, each with its position.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.llm.common import batch_rows, text_slices
from cartcast.llm.word_encoder import load_encoder

SCALE_BITS = 20
LANES = 8
BLOCK_IDS = 4096
TOGETHER = 512
STATE_LOW = np.uint64(1 << 31)
LOW_WORD = np.uint64(0xFFFFFFFF)
HEADER = np.dtype([("n_ids", "<u4"), ("n_words", "<u4"), ("crc32", "<u4"), ("states", "<u8", LANES)])
ENCODED_ROWS = 2000
CODED_BYTES = 4 << 20


@dataclass
class Frequencies:
    """A frequency for each id that occurs; they add up to 2 ** SCALE_BITS."""

    ids: np.ndarray
    frequency: np.ndarray
    rank: np.ndarray = field(init=False)
    start: np.ndarray = field(init=False)
    slots: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.frequency = self.frequency.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.frequency.astype(np.int64))
        self.rank = np.zeros(int(self.ids.max(initial=0)) + 1, dtype=np.int32)
        self.rank[self.ids] = np.arange(len(self.ids))

    @classmethod
    def scaled(cls, ids: np.ndarray, counts: np.ndarray) -> Frequencies:
        """Counts scaled so that each id keeps at least 1; the commonest takes the rest."""
        room = (1 << SCALE_BITS) - len(ids)
        if room < 0:
            raise ValueError(f"{len(ids)} distinct ids do not fit a table of 2**{SCALE_BITS}")
        order = np.argsort(ids)
        ids, counts = ids[order], counts[order]
        frequency = 1 + (counts / counts.sum() * room).astype(np.int64)
        frequency[counts.argmax()] += (1 << SCALE_BITS) - frequency.sum()
        return cls(ids, frequency)


def _groups(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Blocks of similar length, longest first, to be coded side by side."""
    order = np.argsort(-lengths, kind="stable")
    for i in range(0, len(order), TOGETHER):
        yield order[i : i + TOGETHER]


def encode_blocks(blocks: list[np.ndarray], table: Frequencies) -> list[bytes]:
    """Each block of ids as checkpoint, checksum and words."""
    out = [b""] * len(blocks)
    filler = int(table.frequency.argmax())
    for rows in _groups(np.array([len(b) for b in blocks])):
        steps = np.array([-(-len(blocks[i]) // LANES) for i in rows])
        ranks = np.full((len(rows), int(steps[0]) * LANES), filler, dtype=np.int32)
        for k, i in enumerate(rows):
            ranks[k, : len(blocks[i])] = table.rank[blocks[i]]
        ranks = ranks.reshape(len(rows), -1, LANES)
        state = np.full((len(rows), LANES), STATE_LOW)
        words = np.zeros(ranks.shape, dtype="<u4")
        full = np.zeros(ranks.shape, dtype=bool)
        for t in range(int(steps[0]) - 1, -1, -1):
            n = int(np.searchsorted(-steps, -t, "left"))
            f, c, x = table.frequency[ranks[:n, t]], table.start[ranks[:n, t]], state[:n]
            over = x >= f << np.uint64(63 - SCALE_BITS)
            words[:n, t], full[:n, t] = x & LOW_WORD, over
            x = np.where(over, x >> np.uint64(32), x)
            high = x // f
            state[:n] = (high << np.uint64(SCALE_BITS)) + (x - high * f) + c
        n_words = full.sum(axis=(1, 2))
        flat, ends = words[full], np.cumsum(n_words)
        for k, i in enumerate(rows):
            head = np.array([(len(blocks[i]), n_words[k], zlib.crc32(blocks[i].astype("<u4").tobytes()), state[k])], dtype=HEADER)
            out[i] = head.tobytes() + flat[ends[k] - n_words[k] : ends[k]].tobytes()
    return out


def decode_blocks(blocks: list[tuple[np.void, np.ndarray]], table: Frequencies) -> list[np.ndarray]:
    """The ids of each block, given as (header, words); all blocks are decoded at once."""
    out: list[np.ndarray] = [np.zeros(0, dtype="<u4")] * len(blocks)
    for rows in _groups(np.array([int(head["n_ids"]) for head, _ in blocks])):
        lengths = np.array([int(blocks[i][0]["n_ids"]) for i in rows])
        steps = -(-lengths // LANES)
        state = np.array([blocks[i][0]["states"] for i in rows], dtype=np.uint64).reshape(-1, LANES)
        sizes = np.array([len(blocks[i][1]) for i in rows])
        flat = np.concatenate([*(blocks[i][1] for i in rows), np.zeros(1, dtype="<u4")]).astype(np.uint64)
        at = np.cumsum(sizes) - sizes
        ranks = np.zeros((len(rows), int(steps[0]), LANES), dtype=np.int32)
        for t in range(int(steps[0])):
            n = int(np.searchsorted(-steps, -t, "left"))
            x = state[:n]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            rank = table.slots[slot.astype(np.int64)]
            x = table.frequency[rank] * (x >> np.uint64(SCALE_BITS)) + slot - table.start[rank]
            low = x < STATE_LOW
            read = np.cumsum(low, axis=1)
            word = flat[np.minimum(at[:n, None] + read - 1, len(flat) - 1)]
            state[:n] = np.where(low, (x << np.uint64(32)) | word, x)
            at[:n] += read[:, -1]
            ranks[:n, t] = rank
        for k, i in enumerate(rows):
            out[i] = table.ids[ranks[k].reshape(-1)[: lengths[k]]].astype("<u4")
            if zlib.crc32(out[i].tobytes()) != int(blocks[i][0]["crc32"]):
                raise ValueError("a block's ids do not match its checksum")
    return out


def encode_documents(ids: list[np.ndarray], table: Frequencies) -> list[bytes]:
    blocks = [[x[i : i + BLOCK_IDS] for i in range(0, len(x), BLOCK_IDS)] for x in ids]
    coded = iter(encode_blocks([b for bs in blocks for b in bs], table))
    return [b"".join(next(coded) for _ in bs) for bs in blocks]


def decode_documents(codes: list[bytes], table: Frequencies) -> list[np.ndarray]:
    blocks, owners = [], []
    for k, code in enumerate(codes):
        at = 0
        while at < len(code):
            head = np.frombuffer(code, HEADER, 1, at)[0]
            at += HEADER.itemsize
            blocks.append((head, np.frombuffer(code, "<u4", int(head["n_words"]), at)))
            owners.append(k)
            at += 4 * int(head["n_words"])
    out: list[list[np.ndarray]] = [[] for _ in codes]
    for k, ids in zip(owners, decode_blocks(blocks, table) if blocks else []):
        out[k].append(ids)
    return [np.concatenate(x) if x else np.zeros(0, dtype="<u4") for x in out]


def read_frequencies(spark: SparkSession, path: str) -> Frequencies:
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()  # one row per vocabulary entry at most
    return Frequencies(rows["id"].to_numpy(dtype=np.int64), rows["frequency"].to_numpy(dtype=np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text and write token files below ``path``, a new folder.

    A null text counts as empty, and ``end_id`` closes each document. A null doc_id comes
    first; rows that repeat a doc_id stay, ordered by length and codes. Other columns are
    ignored. An empty table gives files without rows.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch):
                ids = [x + end for x in encoder.encode(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    columns = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    with batch_rows(spark, ENCODED_ROWS):
        columns.mapInArrow(tokenize, "doc_id long, ids binary").write.option("compression", "zstd").parquet(f"{path}/ids")
    plain = spark.read.schema("doc_id long, ids binary").parquet(f"{path}/ids")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch, "ids", CODED_BYTES):
                seen = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u4"), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["id", "n"])

    counts = plain.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    table = Frequencies.scaled(counts["id"].to_numpy(dtype=np.int64), counts["n"].to_numpy(dtype=np.int64)) if len(counts) else Frequencies(np.zeros(0, dtype=np.int64), np.zeros(0))
    rows = [(int(i), int(f)) for i, f in zip(table.ids, table.frequency)]
    spark.createDataFrame(rows, "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table)
    # Files hold ranges of ids, bounded by quantiles that are read from the ids alone.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = plain.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    bounds = np.array((quantiles or [])[: parts - 1], dtype=np.int64)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "ids", CODED_BYTES):
                ids = [np.frombuffer(x, "<u4") for x in part.column("ids").to_pylist()]
                codes = encode_documents(ids, shared.value)
                doc_ids = part.column("doc_id")
                owner = np.searchsorted(bounds, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "left")
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array([len(x) for x in ids], pa.int64()), pa.array(codes, pa.binary()), pa.array(owner, pa.int32())], names=["doc_id", "n_tokens", "code", "part"])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
            starts = ends - batch.column("n_tokens").to_numpy()
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.int64())], names=[*batch.schema.names, "start_in_part"])

    schema = "doc_id long, n_tokens long, code binary, part int"
    ordered = plain.mapInArrow(encode, schema).repartitionById(parts, "part").sortWithinPartitions("doc_id", "n_tokens", "code")
    with batch_rows(spark, ENCODED_ROWS):
        ordered.mapInArrow(place, f"{schema}, start_in_part long").write.option("compression", "none").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. Blocks are decoded in parallel,
    and ids that do not match their checksum end the job.
    """
    files = spark.read.parquet(f"{path}/documents")
    shared = spark.sparkContext.broadcast(read_frequencies(spark, path))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "code", CODED_BYTES):
                ids = decode_documents(part.column("code").to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("part"), part.column("start_in_part"), pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"],
                )

    found = files.select("doc_id", "part", "start_in_part", "code").mapInArrow(decode, "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long")
    # One row for each file that was written.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("part", before.alias("before"))
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
