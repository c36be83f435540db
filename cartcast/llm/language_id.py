"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probability for each piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, found with the
forward algorithm for many distinct words at once; a text's score adds up its words'.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.common import text_slices

SPACE = "▁"
BATCHED_CHARS = 48  # longer words are scored one by one
CACHED_CHARS = 4_000_000
HASH_BITS = 21


def _mix(a: np.ndarray, length: int) -> np.ndarray:
    a = (a + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)
    return a ^ (a >> np.uint64(29))


def _windows(codes: np.ndarray, longest: int = BATCHED_CHARS + 1) -> Iterator[tuple[int, np.ndarray]]:
    """For l = 1 to ``longest``: hashes of all substrings of l characters, one row per word."""
    rolling = np.zeros(codes.shape, dtype=np.uint64)
    width = codes.shape[1]
    for length in range(1, min(longest, width) + 1):
        rolling = rolling[:, : width - length + 1] * np.uint64(0x100000001B3) + codes[:, length - 1 :] + np.uint64(1)
        yield length, _mix(rolling, length)


def _codes(words: list[str]) -> np.ndarray:
    return np.array(words, dtype=str).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


@dataclass
class PieceModel:
    """Log probabilities of pieces by language, found by the hash of a piece's text."""

    languages: list[str]
    prior: np.ndarray
    hashes: np.ndarray
    prob: np.ndarray
    unknown: np.ndarray
    longest: int = BATCHED_CHARS + 1
    slots: np.ndarray = field(init=False)
    deepest: int = field(init=False)

    def __post_init__(self) -> None:
        order = np.argsort(self.hashes)
        self.hashes, self.prob = self.hashes[order], self.prob[order]
        start = np.arange((1 << HASH_BITS) + 1, dtype=np.uint64) << np.uint64(64 - HASH_BITS)
        start[-1] = np.uint64(2**64 - 1)
        self.slots = np.searchsorted(self.hashes, start).astype(np.int32)
        self.deepest = int(np.diff(self.slots).max(initial=0))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of ``prob`` for these hashes, -1 where no piece has that hash."""
        at = self.slots[(hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)]
        found = np.full(hashes.shape, -1, dtype=np.int32)
        for _ in range(self.deepest):
            inside = np.minimum(at, len(self.hashes) - 1)
            found = np.where(self.hashes[inside] == hashes, inside, found)
            at = at + 1
        return found

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all its segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        lengths = np.array([len(w) + 1 for w in words])
        for i in np.flatnonzero(lengths > BATCHED_CHARS + 1):
            out[i] = self._forward_long(SPACE + words[i])
        for low in range(0, BATCHED_CHARS + 1, 4):
            rows = np.flatnonzero((lengths > low) & (lengths <= min(low + 4, BATCHED_CHARS + 1)))
            for start in range(0, len(rows), 20_000):
                part = rows[start : start + 20_000]
                out[part] = self._forward([SPACE + words[i] for i in part], lengths[part])
        return out

    def _forward(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        codes = _codes(words)
        width = codes.shape[1]
        pieces = {length: self.find(hashes) for length, hashes in _windows(codes, self.longest)}
        prob = np.vstack([self.prob, np.zeros(len(self.languages))])
        alpha = np.zeros((width + 1, len(words), len(self.languages)))
        alpha[0] = 1.0
        scale = np.zeros((len(words), 1))
        out = np.zeros((len(words), len(self.languages)))
        for end in range(1, width + 1):
            total = alpha[end - 1] * self.unknown * (pieces[1][:, end - 1] < 0)[:, None]
            for length in range(1, min(self.longest, end) + 1):
                found = pieces[length][:, end - length]
                hit = np.flatnonzero(found >= 0)
                total[hit] += alpha[end - length, hit] * prob[found[hit]]
            # Recent values are kept near 1, so that long words do not underflow.
            top = np.maximum(total.max(axis=1, keepdims=True), 1e-300)
            alpha[max(0, end - self.longest) : end] /= top
            alpha[end] = total / top
            scale += np.log(top)
            done = lengths == end
            out[done] = np.log(np.maximum(alpha[end, done], 1e-300)) + scale[done]
        return out


    def _forward_long(self, word: str) -> np.ndarray:
        """The same sum for one word of any length, going only where pieces were found."""
        starts, ends, rows = [], [], []
        for length, hashes in _windows(_codes([word]), self.longest):
            found = self.find(hashes)[0]
            at = np.flatnonzero(found >= 0)
            starts.append(at)
            ends.append(at + length)
            rows.append(found[at])
            if length == 1:
                known = found >= 0
        order = np.argsort(np.concatenate(ends), kind="stable")
        start, end, row = (np.concatenate(x)[order] for x in (starts, ends, rows))
        first = np.searchsorted(end, np.arange(len(word) + 2))
        alpha = np.zeros((len(word) + 1, len(self.languages)))
        alpha[0] = 1.0
        scale = np.zeros(len(self.languages))
        for at in range(1, len(word) + 1):
            here = slice(first[at], first[at + 1])
            alpha[at] = (alpha[start[here]] * self.prob[row[here]]).sum(axis=0)
            if not known[at - 1]:
                alpha[at] += alpha[at - 1] * self.unknown
            if at % 8 == 0:
                top = alpha[at].copy()
                alpha[max(0, at - self.longest) : at + 1] /= top
                scale += np.log(top)
        return np.log(alpha[-1]) + scale


def fit(docs: DataFrame, train: Column, model_path: str, per_language: int = 3000, smoothing: float = 0.5) -> PieceModel:
    """Estimate piece probabilities from labelled rows of ``docs`` (text, lang).

    About ``per_language`` distinct texts are used of each language, chosen by their hash,
    and each counts once, however many copies it has; the prior counts all rows. Pieces
    are counted on executors as the tokenizer segments the text.
    """
    labelled = docs.filter(train & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang", F.xxhash64("text").alias("text_hash"))
    groups = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.countDistinct("text_hash").alias("texts")).collect()
    sizes, texts_of = {r["lang"]: r["n"] for r in groups}, {r["lang"]: r["texts"] for r in groups}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, per_language / texts_of[lang])).otherwise(share)
    chosen = labelled.filter(F.pmod("text_hash", F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["lang", "text_hash"]).select("text", "lang")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch):
                for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                    ids = model.encode(text.lower(), num_threads=1)
                    seen = totals.setdefault(lang, np.zeros(model.get_piece_size(), dtype=np.int64))
                    seen += np.bincount(np.asarray(ids, dtype=np.int64), minlength=len(seen))
        for lang, seen in totals.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(seen[at])], names=["lang", "piece", "n"])

    # At most one row for each language and vocabulary entry.
    counts = chosen.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    usable = [i for i, t in enumerate(texts) if t and not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    table = np.full((len(texts), len(languages)), smoothing)
    column = {lang: k for k, lang in enumerate(languages)}
    for row in counts:
        table[row["piece"], column[row["lang"]]] += row["n"]
    total = table.sum(axis=0) if languages else np.ones(0)
    by_length: dict[int, list[int]] = {}
    for i in usable:
        by_length.setdefault(len(texts[i]), []).append(i)
    order, hashes = [], []
    for length, at in by_length.items():
        order += at
        hashes.append([h for n, h in _windows(_codes([texts[i] for i in at]), length) if n == length][0][:, 0])
    prior = np.array([sizes[lang] for lang in languages], dtype=float)
    return PieceModel(languages, np.log(prior / max(1.0, prior.sum())), np.concatenate(hashes), table[order] / total, smoothing / total, max(by_length))


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred and score, the posterior of that language.

    A text that is null or has no letter gets ``und`` and 0; so does every text if no
    language was learned. Repeated rows are scored alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        cache: dict[str, int] = {}
        held = 0
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").to_pylist()
                words = [(t or "").lower().split() if model.languages else [] for t in texts]
                if held > CACHED_CHARS:
                    cache, scores, held = {}, scores[:0], 0
                new = list({w for ws in words for w in ws if w not in cache})
                cache.update(zip(new, range(len(cache), len(cache) + len(new))))
                held += sum(map(len, new))
                if new:
                    scores = np.vstack([scores, model.word_scores(new)])
                names, best = [], []
                for text, ws in zip(texts, words):
                    if not model.languages or not text or not any(map(str.isalpha, text)):
                        names.append("und")
                        best.append(0.0)
                        continue
                    total = model.prior + scores[np.fromiter(map(cache.__getitem__, ws), np.int64, len(ws))].sum(axis=0)
                    k = int(total.argmax())
                    names.append(model.languages[k])
                    best.append(float(1 / np.exp(total - total[k]).sum()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(best, pa.float64())], names=["doc_id", "lang_pred", "score"])

    columns = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return columns.mapInArrow(predict, "doc_id long, lang_pred string, score double")
