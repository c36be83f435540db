"""Encodes whole texts with a BPE tokenizer, running the tokenizer once for each distinct word.

Such a tokenizer splits a text into letters, digits and other signs before it merges
bytes, and no merge crosses such a boundary. A text is therefore cut at its spaces, each
distinct word of a batch is looked up in a table of known ids, and only words that the
table lacks reach the tokenizer's model. Texts with characters whose class may differ
between Unicode versions, and texts with the tokenizer's special strings, are encoded by
the tokenizer itself.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KNOWN_WORDS = 200_000
LONG_WORD = 64
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
SIGNS = "‘’“”–—…«»¿¡€£§°©®"
UNUSUAL = rf"[^\t\n\r -~{LETTERS}{SIGNS}]"
ENDING = "'(?:s|t|re|ve|m|ll|d)"
SPACED_PIECES = re.compile(rf"{ENDING}| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
BARE_PIECES = re.compile(rf"{ENDING}|[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+")
SPACE_RUN = r"\s |^ | \s| $|^$"
PROBE = "It's 12 o'clock,\n\n(Über-Maß) we'll  go\t.. A b\n c "
NO_SPACE = "\x01"
SIGN_AFTER_WORD = rf"([{LETTERS}0-9])([^\s{LETTERS}0-9])"

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from 256 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
SHOWN = {b: 256 + i for i, b in enumerate(HIDDEN)}
SHOWN_SPACE = chr(SHOWN[32])


class Encoder:
    """Two tables of known words: the younger takes new ones, the older is dropped when it fills."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.keeps_space = self.tokenizer.normalizer is None
        self.pieces = SPACED_PIECES if self.keeps_space else BARE_PIECES
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = "|".join([UNUSUAL, *special])
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.by_word = self._tokenize(NO_SPACE + (PROBE if self.keeps_space else PROBE.lower())) == self._whole([PROBE])[0]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokenize(self, word: str) -> bytes:
        """Ids of a word as it stands in a text: after a space, or marked as directly after a sign."""
        bare = word.startswith(NO_SPACE)
        word = word[1:] if bare else word
        if word.isalpha() and word.isascii():  # one piece, the commonest case
            pieces = [word if bare or not self.keeps_space else SHOWN_SPACE + word]
        else:
            pieces = self.pieces.findall(word if bare or not self.keeps_space else " " + word)
            pieces = [p.encode().decode("latin-1").translate(SHOWN) for p in pieces]
        return array("I", [t.id for p in pieces for t in self.model.tokenize(p)]).tobytes()

    def _new_word(self, word: str) -> bytes:
        """Ids of a word that the younger table lacks."""
        ids = self.old.get(word)
        if ids is None:
            ids = self._tokenize(word)
        if len(word) <= LONG_WORD:
            if len(self.young) >= KNOWN_WORDS:
                self.old, self.young = self.young, {}
            self.young[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.unusual) if self.by_word else pa.array(np.ones(len(texts), dtype=bool))
        out = [b""] * len(texts)
        for i, ids in zip(np.flatnonzero(whole), self._whole(texts.filter(whole).to_pylist())):
            out[i] = ids
        rest = np.flatnonzero(~whole.to_numpy(zero_copy_only=False))
        if self.keeps_space:  # a run of white space can be one piece, so such texts stay in one part
            runs = pc.match_substring_regex(texts.take(pa.array(rest)), SPACE_RUN).to_numpy(zero_copy_only=False)
            for i in rest[runs]:
                out[i] = self._tokenize(NO_SPACE + texts[int(i)].as_py())
            rest = rest[~runs]
        if len(rest):
            plain = texts.take(pa.array(rest))
            if self.keeps_space:
                first, empty = pa.scalar(NO_SPACE, pa.large_string()), pa.scalar("", pa.large_string())
                plain = pc.binary_join_element_wise(first, plain, empty)
            else:
                plain = pc.utf8_lower(plain)
            words = pc.split_pattern(pc.replace_substring_regex(plain, SIGN_AFTER_WORD, rf"\1 {NO_SPACE}\2"), " ")
            for i, ids in zip(rest, self._by_word(words)):
                out[i] = ids
        return out

    def _by_word(self, words: pa.ListArray) -> list[bytes]:
        """Per list of words their joined ids."""
        coded = words.flatten().dictionary_encode()
        known = [self.young.get(w) or self._new_word(w) for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        size = np.fromiter(map(len, known), dtype=np.int32, count=len(known)) // 4
        pool, begin = np.frombuffer(b"".join(known), dtype="<u4"), np.cumsum(size, dtype=np.int32) - size
        order = coded.indices.to_numpy()
        sizes = size[order]
        ends = np.cumsum(sizes, dtype=np.int32)
        ids = pool[np.repeat(begin[order] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)].tobytes()
        stops = (4 * ends[np.cumsum(pc.list_value_length(words).to_numpy()) - 1].astype(np.int64)).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    return Encoder(path)

