"""Personal data in texts: exact rules for four kinds, and a tagger for what they miss.

The rules find e-mail addresses, IP addresses, card numbers and international phone
numbers. A linear-chain conditional random field over word shapes, trained on a small
labelled table, adds spans that look alike but break a rule (a phone number without its
country code, an address on a local host). It reads the words around each word that has
a digit or an at sign, since no span of these kinds lacks both, and decodes all such
runs of words of a batch together with the Viterbi algorithm.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartcast.llm.common import text_slices

KINDS = ("email", "ip", "card", "phone")
TAGS = ["O", *(f"{p}-{k}" for k in KINDS for p in "BI")]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
EXAMPLE_SPAN = re.compile(r"\[(\w+)\|([^]]*)\]")
FEATURES = 1 << 13
CONTEXT = 2
BATCH_WORDS = 100_000
EDGES = " .,;:!?()[]{}<>\"'"

Span = tuple[int, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, at sign and dotted domain, in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """(start, kind, end) of all rule matches, by start, then by kind."""
    spans = [(s, 0, e) for s, e in emails(text)]
    if MARKED.search(text) is None:
        return spans
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def word_features(word: str) -> list[str]:
    """What the tagger sees of one word: its shape, never the word itself."""
    long = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", "a", word))
    short = re.sub(r"(.)\1+", r"\1", long)
    digits = sum(c.isdigit() for c in word)
    return [f"l{long}", f"s{short}", f"d{digits}", f"e{long[-1:]}", f"b{long[:1]}", f"@{'@' in word}", f"p{word.count('.')}"]


def feature_rows(runs: list[list[str]]) -> list[np.ndarray]:
    """Hashed features of each word of each run, with those of its neighbours."""
    rows = []
    for run in runs:
        own = [word_features(w) for w in run]
        padded = [["<"], *own, [">"]]
        rows.append(np.array([[zlib.crc32(f"{k}{f}".encode()) % FEATURES for k, fs in enumerate(padded[i : i + 3]) for f in (fs * 7)[:7]] for i in range(len(run))]))
    return rows


@dataclass
class Tagger:
    """Weights of the random field: of features by tag, and of each pair of tags."""

    weights: np.ndarray
    moves: np.ndarray

    def tag(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The likeliest tags of each run of words, by Viterbi over runs of equal length."""
        out: list[np.ndarray] = [np.zeros(0, dtype=int)] * len(runs)
        by_length: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            by_length.setdefault(len(run), []).append(i)
        for length, all_rows in by_length.items():
            at_once = max(1, BATCH_WORDS // length)
            for start in range(0, len(all_rows), at_once):
                rows = all_rows[start : start + at_once]
                features = np.stack(feature_rows([runs[i] for i in rows]))
                step = max(1, BATCH_WORDS // len(rows))
                scores = np.concatenate([self.weights[features[:, t : t + step]].sum(axis=2) for t in range(0, length, step)], axis=1)
                best, back = scores[:, 0], []
                for t in range(1, length):
                    total = best[:, :, None] + self.moves
                    back.append(total.argmax(axis=1))
                    best = total.max(axis=1) + scores[:, t]
                tags = [best.argmax(axis=1)]
                for step in reversed(back):
                    tags.append(step[np.arange(len(rows)), tags[-1]])
                for i, found in zip(rows, np.stack(tags[::-1], axis=1)):
                    out[i] = found
        return out


def labelled_words(line: str) -> tuple[list[str], list[int]]:
    """Words and tags of one line of the labelled table."""
    spans, text, last = [], "", 0
    for m in EXAMPLE_SPAN.finditer(line):
        text += line[last : m.start()]
        spans.append((len(text), len(text) + len(m[2]), m[1]))
        text, last = text + m[2], m.end()
    text += line[last:]
    words, tags = [], []
    for m in WORD.finditer(text):
        inside = next((s for s in spans if m.start() < s[1] and s[0] < m.end()), None)
        words.append(m[0])
        tags.append(0 if inside is None else TAGS.index(("B-" if m.start() <= inside[0] else "I-") + inside[2]))
    return words, tags


def train(lines: Iterable[str], steps: int = 150, rate: float = 0.15, penalty: float = 0.002) -> Tagger:
    """Maximise the conditional likelihood of the labelled lines with Adam."""
    examples = [labelled_words(x) for x in lines if x.strip() and not x.startswith("#")]
    rows = feature_rows([w for w, _ in examples])
    k, width = len(TAGS), max(map(len, rows))
    real = np.array([[t < len(r) for t in range(width)] for r in rows])
    features = np.stack([np.pad(r, ((0, width - len(r)), (0, 0))) for r in rows])
    gold = np.array([[*t, *[0] * (width - len(t))] for _, t in examples])
    weights = [np.zeros((FEATURES, k)), np.zeros((k, k))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

    for step in range(1, steps + 1):
        scores = weights[0][features].sum(axis=2)
        ahead, behind = [scores[:, 0]], [np.zeros((len(rows), k))]
        for t in range(1, width):
            on = real[:, t, None]
            ahead.append(np.where(on, log_sum(ahead[-1][:, :, None] + weights[1], 1) + scores[:, t], ahead[-1]))
        for t in range(width - 1, 0, -1):
            on = real[:, t, None]
            behind.append(np.where(on, log_sum(weights[1] + (scores[:, t] + behind[-1])[:, None, :], 2), behind[-1]))
        behind = behind[::-1]
        norm = log_sum(ahead[-1], 1)[:, None]
        wrong = [penalty * w for w in weights]
        for t in range(width):
            on = real[:, t]
            error = np.exp(ahead[t] + behind[t] - norm) - np.eye(k)[gold[:, t]]
            np.add.at(wrong[0], features[on, t], error[on][:, None, :] / len(rows))
            if t:
                pair = np.exp(ahead[t - 1][:, :, None] + weights[1] + (scores[:, t] + behind[t])[:, None, :] - norm[:, :, None])
                wrong[1] += pair[on].sum(axis=0) / len(rows)
                np.add.at(wrong[1], (gold[on, t - 1], gold[on, t]), -1 / len(rows))
        for w, g, m, s in zip(weights, wrong, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Tagger(*weights)


def default_tagger() -> Tagger:
    """A tagger trained on the labelled table that comes with the library."""
    return train((Path(__file__).parent / "personal_data_examples.txt").read_text(encoding="utf-8").splitlines())


def word_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words around those with a digit or an at sign, as (start, end) positions."""
    runs: list[list[tuple[int, int]]] = []
    for line in re.finditer(r"[^\n]+", text):
        if MARKED.search(text, line.start(), line.end()) is None:
            continue
        words = [m.span() for m in WORD.finditer(text, line.start(), line.end())]
        near, last = [], -1
        for i, (start, end) in enumerate(words):
            if MARKED.search(text, start, end):
                near.extend(range(max(last + 1, i - CONTEXT), min(len(words), i + CONTEXT + 1)))
                last = near[-1]
        for i, k in enumerate(near):
            if not i or near[i - 1] != k - 1:
                runs.append([])
            runs[-1].append(words[k])
    return runs


def tagged_spans(text: str, runs: list[list[tuple[int, int]]], tags: list[np.ndarray], taken: list[Span]) -> list[Span]:
    """Spans of the tagger that look plausible and touch no span in ``taken``."""
    found: list[list[int]] = []
    for run, own in zip(runs, tags):
        before = 0
        for (start, end), tag in zip(run, own):
            if tag:
                kind = (int(tag) - 1) // 2
                if tag % 2 == 0 and before and found[-1][1] == kind:
                    found[-1][2] = end
                else:
                    found.append([start, kind, end])
            before = int(tag)
    out = []
    for start, kind, end in found:
        while start < end and text[start] in EDGES and text[start] != "(":
            start += 1
        while end > start and text[end - 1] in EDGES:
            end -= 1
        digits = sum(c.isdigit() for c in text[start:end])
        fits = ("@" in text[start + 1 : end - 1], 4 <= digits <= 17, 14 <= digits <= 19, 7 <= digits <= 15)[kind]
        if fits and not any(start < e and s < end for s, _, e in taken):
            out.append((start, kind, end))
    return out


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of rule matches of each kind, and spans.

    ``rule_spans`` lists the rule matches and ``spans`` these and the tagger's, each as
    kind:start:end in code points, end exclusive, by start and then kind. A null or empty
    text has none; repeated rows are treated alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                rules = [rule_spans(t) for t in texts]
                runs = [word_runs(t) for t in texts]
                tags = iter(shared.value.tag([[t[a:b] for a, b in run] for t, rs in zip(texts, runs) for run in rs]))
                spans = [sorted(r + tagged_spans(t, rs, [next(tags) for _ in rs], r)) for t, rs, r in zip(texts, runs, rules)]
                counts = [pa.array([sum(s[1] == k for s in r) for r in rules], pa.int64()) for k in range(len(KINDS))]
                base = [joined(r) for r in rules]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts, pa.array(base), pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base]), pa.array(map(joined, spans))],
                    names=["doc_id", *(f"n_{k}" for k in KINDS), "rule_spans", "rule_sha256", "spans"],
                )

    columns = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "rule_spans string", "rule_sha256 string", "spans string"])
    return columns.mapInArrow(scan, schema)
