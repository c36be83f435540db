"""Toxicity scores of documents, after undoing disguised spelling.

A disguised word (``1d10t``, ``i.d.i.o.t``, ``idiooot``) is seen as the output of a noisy
channel: each sign may stand for a letter, separate two letters or words, or repeat the
one before.
Viterbi decoding picks the path through this lattice that a character model, counted over
all documents, finds likeliest. Restored words are then scored by how often their
beginnings occur in toxic rather than other labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartcast.llm.common import text_slices

# Letters that a sign can stand for in disguised spelling.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
EDGES = "\"'`.,;:?!#%&*()[]{}<>=~^_-/\\"
SPACED = re.compile(r"(?<!\S)(?:[^\W_][ .\-_*]){3,}[^\W_](?!\w)")
LETTER, NO_LETTER, STRETCHED = re.compile(r"[^\W\d_]"), re.compile(r"[\W\d_]"), re.compile(r"(.)\1\1", re.DOTALL)
SIGNS = 28
OTHER = SIGNS - 1
FEATURE_BITS = 20
CACHED_WORDS = 200_000


def sign_classes(text: str) -> np.ndarray:
    """0 for anything but a letter, 1 to 26 for a to z, 27 for other letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    plain = (codes >= 97) & (codes <= 122)
    return np.where(plain, codes - 96, np.where(codes > 191, OTHER, 0)).astype(np.int32)


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after the two before it, counted over all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIGNS**3, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                c = sign_classes(" ".join(t for t in part.column("text").to_pylist() if t))
                first = np.where(c[1:-1] == 0, 0, c[:-2])
                total += np.bincount((first * SIGNS + c[1:-1]) * SIGNS + c[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["cell", "n"])

    # At most SIGNS ** 3 rows, whatever the number of documents.
    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(SIGNS**3, 0.1)
    table[rows["cell"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=float)
    table = table.reshape(SIGNS, SIGNS, SIGNS)
    return np.log(table / table.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray) -> list[str]:
    """The likeliest plain words for a lower-cased one; a plain word stays as it is."""
    if not (LETTER.search(word) and NO_LETTER.search(word) or STRETCHED.search(word)):
        return [word]
    # A path is its last sign and the path before it, so that long words take linear time.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    before = ""
    for sign in word:
        ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        letters = [(x, ord(x) - 96 if "a" <= x <= "z" else OTHER) for x in (sign if sign.isalpha() else STANDS_FOR.get(sign, ""))]
        for (a, b), (score, path) in paths.items():
            options = [((b, k), score + model[a, b, k], (path, x)) for x, k in letters]
            if sign == before or not sign.isalnum() or not letters:
                options.append(((a, b), score - 3.0, path))
            if b and not sign.isalnum():
                options.append(((0, 0), score + model[a, b, 0], (path, " ")))
            for state, value, found in options:
                if state not in ahead or value > ahead[state][0]:
                    ahead[state] = (value, found)
        paths, before = ahead or paths, sign
    path = max(((score + model[a, b, 0], path) for (a, b), (score, path) in paths.items()), key=lambda p: p[0])[1]
    signs = []
    while path:
        path, sign = path
        signs.append(sign)
    return "".join(reversed(signs)).split(" ")


def words_of(text: str) -> list[str]:
    """Lower-cased words; letters written apart are joined to one word with their separators."""
    text = text.lower()
    return SPACED.sub(lambda m: m[0].replace(" ", "."), text).split()


def features(word: str, model: np.ndarray) -> list[int]:
    """Hashed beginnings of the restored words, and the whole of each."""
    kept = {x for plain in restore(word.strip(EDGES), model) for x in (plain + "$", *(plain[:n] for n in (4, 5, 6) if len(plain) >= n))}
    return [zlib.crc32(x.encode()) >> (32 - FEATURE_BITS) for x in kept if len(x) > 3]


@dataclass
class ToxicityModel:
    characters: np.ndarray
    weights: np.ndarray
    scale: np.ndarray


class WordWeights(dict):
    """The largest weight among a word's features, worked out once for each word."""

    def __init__(self, characters: np.ndarray, weights: np.ndarray) -> None:
        super().__init__()
        self.characters, self.weights = characters, weights

    def __missing__(self, word: str) -> float:
        value = max((float(self.weights[f]) for f in features(word, self.characters)), default=0.0)
        self[word] = value
        return value

    def evidence(self, text: str) -> tuple[float, float]:
        """From the two largest weights among a text's words: the sum of squares, and the smaller."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = words_of(text)
        found = np.sort(np.fromiter(map(self.__getitem__, words), np.float64, len(words)))
        return float((found[-2:] ** 2).sum()), float(found[-2]) if len(found) > 1 else 0.0


def feature_weights(counts: pd.DataFrame, toxic: int, other: int) -> np.ndarray:
    """Log odds of a feature in toxic against other documents, less one standard error."""
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    t, c = counts["toxic"].to_numpy(dtype=float) + 0.5, counts["other"].to_numpy(dtype=float) + 0.5
    value = np.log(t / (toxic + 1)) - np.log(c / (other + 1)) - np.sqrt(1 / t + 1 / c)
    weights[counts["feature"].to_numpy(dtype=np.int64)] = np.maximum(value, 0)
    return weights


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        w = w - np.clip(np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty * np.eye(len(w)), slope), -2, 2)
    return w


def fit(docs: DataFrame, labels: DataFrame, train: Column, max_rows: int = 12_000) -> ToxicityModel:
    """Learn from labelled documents (``labels``: doc_id, toxic) that pass ``train``.

    ``max_rows`` bounds the labelled documents used for the word weights, chosen by a
    hash of their id; the character model is counted over all documents. Without toxic
    labels every score is low.
    """
    characters = character_model(docs)
    labels = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).filter(train)
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    count = labels.count()
    order = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    chosen = labels.filter(order < int(1_000_000 * min(1.0, 0.95 * max_rows / max(1, count)))).withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int"))
    # The sample is bounded by max_rows, so it is small enough for every executor.
    columns = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    rows = columns.join(F.broadcast(chosen), "doc_id").select("text", "toxic", "half")

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((4, 1 << FEATURE_BITS), dtype=np.int32)
        known: dict[str, list[int]] = {}
        for batch in batches:
            for part in text_slices(batch):
                for text, toxic, half in zip(*(part.column(c).to_pylist() for c in ("text", "toxic", "half"))):
                    own: set[int] = set()
                    for word in set(words_of(text or "")):
                        if word not in known:
                            known[word] = features(word, characters)
                        own.update(known[word])
                    seen[2 * half + int(toxic > 0), list(own)] += 1
                if len(known) > CACHED_WORDS:
                    known.clear()
        at = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(seen[k, at].astype(np.int64)) for k in range(4))], names=["feature", "c0", "t0", "c1", "t1"])

    schema = "feature long, c0 long, t0 long, c1 long, t1 long"
    totals = rows.mapInArrow(count_features, schema).groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("c0", "t0", "c1", "t1")))
    # One toxic document proves nothing about a word; what is left is below 2 ** FEATURE_BITS rows.
    counts = totals.filter(F.col("t0") + F.col("t1") > 1).toPandas()
    size = {(r["half"], int(r["toxic"] > 0)): r["count"] for r in chosen.groupBy("half", "toxic").count().collect()}
    first = counts.rename(columns={"t0": "toxic", "c0": "other"})
    half_weights = feature_weights(first[["feature", "toxic", "other"]], size.get((0, 1), 0), size.get((0, 0), 0))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordWeights(characters, half_weights)
        for batch in batches:
            for part in text_slices(batch):
                found = [words.evidence(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), *(pa.array([f[k] for f in found], pa.float64()) for k in range(2))], names=["toxic", "both", "second"])

    other_half = rows.filter(F.col("half") == 1).mapInArrow(gather, "toxic int, both double, second double").toPandas()
    y = (other_half["toxic"].to_numpy() > 0).astype(float)
    scale = logistic_fit(other_half[["both", "second"]].to_numpy(), y) if y.any() else np.array([0.0, 0.0, -3.0])
    counts["toxic"], counts["other"] = counts["t0"] + counts["t1"], counts["c0"] + counts["c1"]
    weights = feature_weights(counts, sum(n for (_, t), n in size.items() if t), sum(n for (_, t), n in size.items() if not t))
    return ToxicityModel(characters, weights, scale)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (any columns, with ``text``) and a new last column ``toxicity``, 0 to 1.

    A null text is scored like an empty one. ``docs`` may have no column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words = WordWeights(model.characters, model.weights)
        for batch in batches:
            for part in text_slices(batch):
                found = np.array([words.evidence(t or "") for t in part.column("text").to_pylist()]).reshape(-1, 2)
                value = 1 / (1 + np.exp(-np.clip(found @ model.scale[:2] + model.scale[2], -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(value)], names=[*part.schema.names, "toxicity"])

    return docs.mapInArrow(rate, schema)
