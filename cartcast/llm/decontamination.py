"""Find documents that contain items of a benchmark.

The items form a BM25 inverted index; every passage of every document is a query to it.
An item's weights are divided by its score for its own words, so that a passage with all
of them scores 1. As in block-max WAND, upper bounds rule out most of the work. The words most
items share add at most COMMON_WEIGHT to any score, so a passage is dropped if the largest
weights of its other words cannot make up the rest, and so is a block of items. What scores above the threshold is checked word for word: enough of the runs of
words in the item's question, and in its answer, must occur in the document, or most runs
of the whole item, as the answer is only taken to be its last sentence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.common import stored, text_slices

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.?!])\s+(?=\S)")
PART_WORDS = 64
PASSAGE_WORDS = 2 * PART_WORDS
BLOCK_ITEMS = 64
RUN_WORDS = 5
K1, B = 1.2, 0.75
COMMON_WEIGHT = 0.3


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def split_answer(text: str) -> tuple[str, str]:
    """The question and the answer of an item given as one text: its last sentence answers."""
    parts = SENTENCE_END.split(text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def word_runs(words: list[str]) -> set[tuple[str, ...]]:
    n = min(RUN_WORDS, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def item_words(items: DataFrame) -> DataFrame:
    """Rows (item, part, word, n, length): words of parts of at most PART_WORDS words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                words = words_of(text)
                for part, start in enumerate(range(0, len(words), PART_WORDS)):
                    own = words[start : start + PART_WORDS]
                    rows += [(item, part, w, n, len(own)) for w, n in Counter(own).items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()))], names=["item", "part", "word", "n", "length"])

    return items.mapInArrow(count, "item long, part int, word string, n int, length int")


def item_weights(items: DataFrame) -> DataFrame:
    """BM25 weights (item, part, word, weight), 1 in sum for each part of an item."""
    words = stored(item_words(items), "benchmark-words")
    parts = words.select("item", "part", "length").distinct().agg(F.count("*").alias("parts"), F.avg("length").alias("mean"))
    spread = words.groupBy("word").agg(F.count("*").alias("df"))
    idf = F.log(1 + (F.col("parts") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tf = F.col("n") * (K1 + 1) / (F.col("n") + K1 * (1 - B + B * F.col("length") / F.col("mean")))
    scored = words.join(spread, "word").join(F.broadcast(parts)).withColumn("weight", idf * tf)
    own = Window.partitionBy("item", "part")
    return scored.select("item", "part", "word", (F.col("weight") / F.sum("weight").over(own)).alias("weight"))


def _rows_of(starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The rows of all these words in a table in which word w begins at ``starts[w]``."""
    first, n = starts[words], starts[words + 1] - starts[words]
    before = np.cumsum(n) - n
    return np.repeat(first - before, n) + np.arange(n.sum())


@dataclass
class ItemIndex:
    """Postings of one shard of items, by word, with the largest weight in each block."""

    words: dict[str, int]
    posting_start: np.ndarray
    posting_item: np.ndarray
    posting_weight: np.ndarray
    block_start: np.ndarray
    block_id: np.ndarray
    block_most: np.ndarray
    rare_most: np.ndarray
    common_most: float
    items: np.ndarray
    item_ids: dict[int, int | None]
    questions: dict[int, set[tuple[str, ...]]]
    answers: dict[int, set[tuple[str, ...]]]
    texts: dict[int, str]

    @classmethod
    def build(cls, weights: pd.DataFrame, items: pd.DataFrame) -> ItemIndex:
        parts = weights[["item", "part"]].drop_duplicates().sort_values(["item", "part"]).reset_index(drop=True)
        rows = weights.merge(parts.reset_index(names="row"), on=["item", "part"]).sort_values(["word", "row"])
        code, names = pd.factorize(rows["word"], sort=True)
        code = code + 1  # 0 stands for words that no item has
        blocks = rows.assign(code=code, block=rows["row"] // BLOCK_ITEMS).groupby(["code", "block"])["weight"].max().reset_index()
        most = np.zeros(len(names) + 1)
        np.maximum.at(most, code, rows["weight"].to_numpy())
        rare, common_most = most.copy(), 0.0
        added = np.zeros(len(parts))
        for word, group in sorted(rows.assign(code=code).groupby("code"), key=lambda g: -len(g[1])):
            added[group["row"]] += group["weight"]
            if added.max() > COMMON_WEIGHT:
                break
            rare[word], common_most = 0.0, float(added.max())
        codes = np.arange(len(names) + 2)
        texts = {i: split_answer(t) for i, t in zip(items["item"], items["text"])}
        return cls(
            dict(zip(names, range(1, len(names) + 1))),
            np.searchsorted(code, codes), rows["row"].to_numpy(), rows["weight"].to_numpy(),
            np.searchsorted(blocks["code"].to_numpy(), codes), blocks["block"].to_numpy(), blocks["weight"].to_numpy(),
            rare, common_most, parts["item"].to_numpy(),
            {i: None if pd.isna(name) else int(name) for i, name in zip(items["item"], items["item_id"])},
            {i: word_runs(words_of(q)) for i, (q, _) in texts.items()},
            {i: word_runs(words_of(a)) for i, (_, a) in texts.items()},
            dict(zip(items["item"], items["text"])),
        )

    def search(self, words: np.ndarray, least: float) -> dict[int, float]:
        """Items with a score of ``least`` or more for one passage's distinct words."""
        at = _rows_of(self.block_start, words)
        bounds = np.bincount(self.block_id[at], self.block_most[at])
        good = bounds >= least
        if not good.any():
            return {}
        at = _rows_of(self.posting_start, words)
        at = at[good[self.posting_item[at] // BLOCK_ITEMS]]
        scores = np.bincount(self.posting_item[at], self.posting_weight[at])
        found: dict[int, float] = {}
        for row in np.flatnonzero(scores >= least):
            item = int(self.items[row])
            found[item] = max(found.get(item, 0.0), float(scores[row]))
        return found


def passages(codes: np.ndarray, starts: np.ndarray, most: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """(document, distinct words) of the overlapping passages that may reach ``least``.

    ``codes`` has the words of all documents in a row, ``starts`` where each begins, and
    ``most`` the largest weight of each word.
    """
    total = np.concatenate([[0.0], np.cumsum(most[codes])])
    lengths = np.diff(starts)
    count = np.where(lengths > 0, np.maximum(1, -(-(lengths - PART_WORDS) // PART_WORDS)), 0)
    doc = np.repeat(np.arange(len(lengths)), count)
    first = starts[doc] + PART_WORDS * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
    last = np.minimum(first + PASSAGE_WORDS, starts[doc + 1])
    for i in np.flatnonzero(total[last] - total[first] >= least - 1e-6):
        words = np.unique(codes[first[i] : last[i]])
        words = words[words > 0]
        if most[words].sum() >= least - 1e-6:
            yield int(doc[i]), words


def contaminated(docs: DataFrame, items: DataFrame, least_score: float = 0.5, least_overlap: float = 0.5, least_whole: float = 0.8, shard_items: int = 20_000) -> DataFrame:
    """Rows (doc_id, item_id, score, question_overlap, answer_overlap), one for each
    document row and each benchmark item found in it.

    ``items`` has item_id and text. Overlaps are the shares of the item's runs of five
    words that occur in the document; both must reach ``least_overlap``, an item without
    a separate answer counting as its question alone, or the share of the whole item's runs
    must reach ``least_whole``. Items are searched in shards of
    about ``shard_items`` rows, so that an index of any size fits the executors. Null or
    empty texts match nothing. Each distinct pair of item_id and text is an item of its
    own, so that benchmarks with their own numbering, or none, can stand in one table.
    """
    items = items.selectExpr("cast(item_id as long) item_id", "cast(text as string) text").filter("text is not null").distinct()
    # Ids go to the index as text, since pandas would turn whole numbers beside nulls into floats.
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string"), "text"), "benchmark-items")
    weights = stored(item_weights(items), "benchmark-index")
    shards = max(1, -(-items.count() // shard_items))
    columns = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    found = None
    for shard in range(shards):
        own = F.pmod(F.xxhash64("item"), F.lit(shards)) == shard
        index = ItemIndex.build(weights.filter(own).toPandas(), items.filter(own).toPandas())
        part = _search(columns, index, least_score, least_overlap, least_whole)
        found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, index: ItemIndex, least_score: float, least_overlap: float, least_whole: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        code = index.words.get
        for batch in batches:
            for part in text_slices(batch):
                ids, texts = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
                words = [words_of(t or "") for t in texts]
                starts = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
                flat = np.fromiter(map(code, chain.from_iterable(words), repeat(0)), np.int64, int(starts[-1]))
                best: dict[tuple[int, int], float] = {}
                for doc, own in passages(flat, starts, index.rare_most, least_score - index.common_most):
                    for item, score in index.search(own, least_score).items():
                        best[doc, item] = max(best.get((doc, item), 0.0), score)
                runs: dict[tuple[int, int], set[tuple[str, ...]]] = {}
                rows = []

                def share(doc: int, own: set[tuple[str, ...]]) -> float | None:
                    """The share of an item's runs of words that occur in the document."""
                    if not own:
                        return None
                    n = len(next(iter(own)))
                    if (doc, n) not in runs:
                        runs[doc, n] = {tuple(words[doc][i : i + n]) for i in range(len(words[doc]) - n + 1)}
                    return len(own & runs[doc, n]) / len(own)

                for (doc, item), score in best.items():
                    shares = [share(doc, index.questions[item]), share(doc, index.answers[item])]
                    if all(x is None or x >= least_overlap for x in shares) or share(doc, word_runs(words_of(index.texts[item]))) >= least_whole:
                        rows.append((ids[doc], index.item_ids[item], score, *shares))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()))],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

    return docs.mapInArrow(search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
