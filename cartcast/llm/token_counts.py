"""Token counts of documents without keeping the ids.

Texts are encoded in Arrow batches that hold about the same number of bytes. A long text
is cut into pieces at safe boundaries first: a single space between two other characters
than white space, where no vocabulary entry can cross, so that the pieces' counts add up
to the count of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cartcast.llm.common import text_slices

PIECE_CHARS = 20_000
SPACE = "▁"


@lru_cache(maxsize=2)
def load_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The tokenizer, and whether texts may be cut at single spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    crossing = any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size()))
    whole, parts = model.encode("a b"), [*model.encode("a"), *model.encode("b")]
    return model, not crossing and whole == parts


def split_text(text: str, limit: int = PIECE_CHARS) -> list[str]:
    """``text`` in pieces of about ``limit`` characters; the space at each cut is left out."""
    pieces, start = [], 0
    cut = re.compile(r"(?<=[A-Za-z0-9.,]) (?=[A-Za-z0-9])")
    while len(text) - start > limit:
        found = cut.search(text, start + limit)
        if found is None:
            break
        pieces.append(text[start : found.start()])
        start = found.end()
    return [*pieces, text[start:]]


def count_tokens(texts: list[str], model_path: str) -> list[int]:
    model, may_split = load_model(model_path)
    pieces = [split_text(t) if may_split else [t] for t in texts]
    lengths = iter([len(ids) for ids in model.encode([p for ps in pieces for p in ps], num_threads=1)])
    return [sum(next(lengths) for _ in ps) for ps in pieces]


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens and over_limit (more than ``limit``).

    A null text counts as empty, with 0 tokens. Repeated rows and null ids stay as they
    are, other columns are ignored, and an empty table gives an empty result.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                n = count_tokens(texts, model_path)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(t.encode()) for t in texts], pa.int64()),
                        pa.array(n, pa.int64()),
                        pa.array([x > limit for x in n], pa.bool_()),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    columns = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return columns.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
