"""A full-text index of a list of words that finds those within one error of many queries at once.

The words lie in one ring of text, each after a delimiter. An FM-index keeps the letters that precede its sorted suffixes;
from these alone, the suffixes that begin with some text are a range of ranks, and one more letter on the left narrows the range.
A second index of the reversed words extends to the right in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

DELIMITER = 0


def as_letters(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts (with the end of the last)."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return points, np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))


class Ranges(NamedTuple):
    """Ranges of ranks, each with the query it belongs to."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, chosen: np.ndarray) -> Ranges:
        return Ranges(self.query[chosen], self.low[chosen], self.high[chosen])

    def __or__(self, other: Ranges) -> Ranges:
        return Ranges(*(np.concatenate(x) for x in zip(self, other)))


class FmIndex:
    """Index of distinct words, none of them empty, in code-point order."""

    def __init__(self, words: Sequence[str]):
        points, first = as_letters(words)
        self.n_words = len(words)
        self.alphabet = np.unique(points)
        self.size = len(points) + len(words)
        text = np.full(self.size, DELIMITER, np.int64)
        delimiters = first[:-1] + np.arange(len(words))
        inside = np.ones(self.size, bool)
        inside[delimiters] = False
        text[inside] = np.searchsorted(self.alphabet, points) + 1
        # Ranks of suffixes by their first 1, 2, 4 ... letters. A delimiter ranks as the word after it, so no two suffixes tie.
        rank = text + len(words)
        rank[delimiters] = np.arange(len(words))
        reach = 1
        while True:
            kinds, rank = np.unique(rank * (self.size + len(self.alphabet) + 1) + np.roll(rank, -reach), return_inverse=True)
            if len(kinds) == self.size:
                break
            reach *= 2
        before = np.empty(self.size, np.int64)
        before[rank] = np.roll(text, 1)
        self.before = before.astype(np.int32)
        order = np.argsort(before, kind="stable")
        self.places = before[order] * (self.size + 1) + order

    def letters(self, points: np.ndarray) -> np.ndarray:
        """Numbers of code points in this index; one that no word has gets a number without places."""
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, len(self.alphabet) + 1)

    def extend(self, ranges: Ranges, letter: np.ndarray | int) -> Ranges:
        """The ranges with one more letter on the left, without the empty ones."""
        base = letter * (self.size + 1)
        found = Ranges(ranges.query, np.searchsorted(self.places, base + ranges.low), np.searchsorted(self.places, base + ranges.high))
        return found.where(found.low < found.high)

    def possible_letters(self, ranges: Ranges) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of a range, letter) that cover all letters found before each range.

        A range of fewer suffixes than there are letters is read; a wider one gets the whole alphabet.
        """
        n, size = len(self.alphabet), ranges.high - ranges.low
        wide, narrow = np.flatnonzero(size > n), np.flatnonzero(size <= n)
        size = size[narrow]
        ends = np.cumsum(size)
        ranks = np.repeat(ranges.low[narrow] - (ends - size), size) + np.arange(size.sum())
        read = np.unique(np.repeat(narrow, size) * (n + 1) + self.before[ranks])
        read = read[read % (n + 1) != DELIMITER]
        every = (np.repeat(wide, n), np.tile(np.arange(1, n + 1), len(wide)))
        return tuple(np.concatenate(x) for x in zip(every, np.divmod(read, n + 1)))

    def near(self, queries: Sequence[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) of numbers where the word is the query but for one letter inserted, deleted or replaced.

        The last ``exact`` letters of each query have to match as they are. A pair may occur more than once.
        """
        points, first = as_letters(queries)
        letters, size = self.letters(points), np.diff(first)
        everything = np.arange(len(queries))
        sound = Ranges(everything, np.zeros(len(queries), np.int64), np.full(len(queries), self.n_words))
        flawed = Ranges(*(np.zeros(0, np.int64),) * 3)
        found = [flawed]
        for done in range(int(size.max(initial=0)) + 1):
            # From here on, one letter may differ: an inserted one is read without leaving the query's own letter behind.
            open_ = sound.where(done >= exact[sound.query])
            place, letter = self.possible_letters(open_)
            other = self.extend(open_.where(place)._replace(query=np.arange(len(place))), letter)
            letter, other = letter[other.query], other._replace(query=open_.query[place[other.query]])
            flawed |= other
            ended = size[flawed.query] == done
            found.append(self.extend(flawed.where(ended), DELIMITER))
            flawed = flawed.where(~ended)
            sound = sound.where(size[sound.query] > done)
            own = lambda ranges: letters[first[ranges.query + 1] - 1 - done]
            going = size[other.query] > done
            other, letter = other.where(going), letter[going]
            replaced = other.where(letter != own(other))
            deleted = open_.where(size[open_.query] > done)
            flawed = self.extend(flawed, own(flawed)) | replaced | deleted
            sound = self.extend(sound, own(sound))
            if not len(sound.query) and not len(flawed.query):
                break
        return np.concatenate([f.query for f in found]), np.concatenate([f.low for f in found])


def within_one_error(words: Sequence[str], queries: Sequence[str], forwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (query, word) of numbers that differ by one letter in one half of the query.

    ``forwards``: the first half matches as it is and the error lies behind it; else the second half does. Both searches
    together find every word within one error.
    """
    turned = (lambda w: w[::-1]) if forwards else (lambda w: w)
    order = sorted(range(len(words)), key=lambda i: turned(words[i]))
    index = FmIndex([turned(words[i]) for i in order])
    place, found = np.array(order), []
    for at in range(0, len(queries), 10_000):
        some = queries[at : at + 10_000]
        size = np.array([len(q) for q in some])
        query, word = index.near([turned(q) for q in some], size // 2 if forwards else size - size // 2)
        found.append(np.unique((query + at) * len(words) + place[word]))
    return np.divmod(np.concatenate(found), len(words)) if found else (np.zeros(0, np.int64),) * 2
