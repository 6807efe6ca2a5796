"""Fast, exact token ids for a word-level BPE tokenizer: every distinct unit of text is encoded once per process.

The tokenizer lower-cases, drops white space and never merges across the borders of words, digits and punctuation. A
text can therefore be cut into units at white space and at clear borders between ASCII letters, digits and
punctuation, and its ids are those of its units in a row.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seglab.llm import text_arrays as ta

#: Classes of bytes. Apostrophes, control characters and bytes of other scripts never start or end a unit by themselves.
LETTER, DIGIT, MARK, JOINER, SPACE = range(5)
KIND = np.full(256, JOINER, np.uint8)
KIND[(ta.BYTES | 32 >= 97) & (ta.BYTES | 32 <= 122) & (ta.BYTES < 128)] = LETTER
KIND[48:58] = DIGIT
KIND[[b for b in range(33, 127) if not chr(b).isalnum() and b != ord("'")]] = MARK
KIND[ta.IS_SPACE] = SPACE
_BREAK = np.zeros((5, 5), bool)
_BREAK[LETTER, MARK] = _BREAK[MARK, LETTER] = True
_BREAK[[LETTER, MARK, DIGIT], DIGIT] = _BREAK[DIGIT, [LETTER, MARK, DIGIT]] = True
BREAK = _BREAK.reshape(-1)

LATIN = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")

#: Units kept per process; beyond that the memory starts afresh.
MOST_UNITS = 1_500_000


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, to be sent to the tasks; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def units(texts: ta.Texts) -> ta.Spans:
    kind = KIND[texts.data]
    breaks = np.zeros(len(kind), bool)
    breaks[1:] = BREAK[kind[:-1] * np.uint8(5) + kind[1:]]
    return ta.cut(texts, kind != SPACE, breaks)


class Ids(NamedTuple):
    """Token ids of consecutive texts; text i has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    bounds: np.ndarray


class UnitMemory:
    """Ids of distinct units; ``encode_new`` turns a list of new units (bytes) into one list of ids each."""

    def __init__(self, encode_new: Callable[[list[bytes]], list[list[int]]], lower: bool):
        self.encode_new, self.lower = encode_new, lower
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, texts: ta.Texts, key: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raw = texts.data.tobytes()
        runs = self.encode_new([raw[a:b] for a, b in zip(start.tolist(), end.tolist())])
        size = np.fromiter(map(len, runs), np.int64, len(runs))
        ids = np.fromiter(itertools.chain.from_iterable(runs), np.int32, int(size.sum()))
        place = np.searchsorted(self.known, key)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.known = np.insert(self.known, place, key)
        self.ids = np.concatenate((self.ids, ids))

    def find(self, texts: ta.Texts, spans: ta.Spans) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each unit lie in ``self.ids``, and how many there are."""
        found = pa.array(ta.keys(texts, spans.start, spans.end, self.lower)).dictionary_encode()
        # The dictionary lists keys as they first occur; here they are put in order.
        number, key = found.indices.to_numpy(), found.dictionary.to_numpy()
        first = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))
        order = np.argsort(key)
        key, first = key[order], first[order]
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.arange(len(order))
        inverse = inverse[number]
        if len(self.known) > MOST_UNITS:
            self._forget()
        place = np.minimum(np.searchsorted(self.known, key), max(len(self.known) - 1, 0))
        new = self.known[place] != key if len(self.known) else np.ones(len(key), bool)
        if new.any():
            self._learn(texts, key[new], spans.start[first[new]], spans.end[first[new]])
            place = np.searchsorted(self.known, key)
        return self.at[place][inverse], self.size[place][inverse]

    def encode(self, texts: ta.Texts, spans: ta.Spans) -> Ids:
        """The ids of all units of every text in a row."""
        at, size = self.find(texts, spans)
        ends = np.concatenate(([0], np.cumsum(size)))
        return Ids(self.ids[np.repeat(at - ends[:-1], size) + np.arange(ends[-1])], ends[spans.first])


class UnitEncoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        cut, clean = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.normalizer.normalize_str
        #: Each Latin letter as the model knows it.
        self.letters = {ord(c): cut(clean(c))[0][0] for c in map(chr, range(256)) if LATIN.fullmatch(c)}
        self.memory = UnitMemory(self._encode_new, lower=True)

    def _encode_new(self, new: list[bytes]) -> list[list[int]]:
        """Words of Latin letters go to the model itself, past the rules that clean and cut a text: these leave them whole."""
        texts = [u.decode("utf-8") for u in new]
        plain = [LATIN.fullmatch(t) is not None for t in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
        pieces = self.tokenizer.model.tokenize
        return [[x.id for x in pieces(t.translate(self.letters))] if p else next(others).ids for t, p in zip(texts, plain)]

    def count(self, text: str) -> int:
        """How many ids a text has."""
        return len(self.encode(pa.array([text])).ids)

    def has_special(self, column: pa.Array) -> np.ndarray:
        """Texts in which the name of a special token occurs; such a name is one token and can't be cut into units."""
        found = np.zeros(len(column), bool)
        for name in self.special:
            found |= pc.fill_null(pc.match_substring(column, name), False).to_numpy(zero_copy_only=False)
        return found

    def encode(self, column: pa.Array) -> Ids:
        """Ids of every text of a string column; null and empty texts have none."""
        texts = ta.read_texts(column)
        ids, bounds = self.memory.encode(texts, units(texts))
        special = np.flatnonzero(self.has_special(column))
        if len(special):
            runs = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            for i in special:
                runs[i] = np.array(self.tokenizer.encode(column[i].as_py(), add_special_tokens=False).ids, np.int32)
            ids, bounds = np.concatenate(runs), np.concatenate(([0], np.cumsum([len(r) for r in runs])))
        return Ids(ids, bounds)


_encoders: dict[int, UnitEncoder] = {}


def encoder(definition: str) -> UnitEncoder:
    """This process's encoder for a tokenizer definition; it remembers units between batches."""
    key = hash(definition)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[key] = UnitEncoder(definition)
    return _encoders[key]
