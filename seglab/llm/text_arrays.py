"""Vectorised views of a batch of texts: bytes, words and 64-bit word keys as NumPy arrays.

Spark hands batches to ``mapInArrow`` functions; these helpers read the text bytes in place, so that work per word is
a few array operations instead of Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BYTES = np.arange(256)
#: ASCII white space: blank and \x09 to \x0D.
IS_SPACE = (BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D))
#: Each byte value with A-Z lower-cased.
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * FACTOR)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``FACTOR`` and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = 1 << int(n).bit_length()
        for name, factor in (("up", FACTOR), ("down", INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Texts(NamedTuple):
    """Consecutive texts: ``data`` holds their UTF-8 bytes, text i lies from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Spans(NamedTuple):
    """Byte spans inside texts; spans of text i lie from ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def read_texts(column: pa.Array) -> Texts:
    """The bytes of a string column; nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]] if len(bounds) else raw[:0], bounds.astype(np.int64) - (bounds[0] if len(bounds) else 0))


def slices(batches: Iterator[pa.RecordBatch], most: int = 4_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so memory doesn't depend on the sizes Spark sends.

    A longer text makes a batch of its own.
    """
    for batch in batches:
        bounds = read_texts(batch.column(column)).bounds
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def cut(texts: Texts, inside: np.ndarray, breaks: np.ndarray | None = None) -> Spans:
    """Spans of bytes where ``inside`` holds; a span also ends where a text ends or ``breaks`` holds."""
    n = len(texts.data)
    fresh = np.zeros(n + 1, bool)
    fresh[texts.bounds] = True
    if breaks is not None:
        fresh[:n] |= breaks
    padded = np.zeros(n + 2, bool)
    padded[1 : n + 1] = inside
    start = np.flatnonzero(padded[1:] & (~padded[:-1] | fresh))
    end = np.flatnonzero(padded[:-1] & (~padded[1:] | fresh))
    return Spans(start, end, np.searchsorted(start, texts.bounds))


def words(texts: Texts) -> Spans:
    """Runs of bytes other than ASCII white space."""
    return cut(texts, ~IS_SPACE[texts.data])


def key_sums(texts: Texts, lower: bool = True) -> np.ndarray:
    """Running sums from which ``span_keys`` takes the key of any span; ``lower`` treats A-Z as a-z."""
    up, _ = _power_table(len(texts.data) + 1)
    values = BYTE_KEYS[LOWER] if lower else BYTE_KEYS
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(values[texts.data] * up[: len(texts.data)], out=sums[1:])
    return sums


def span_keys(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key of each span's bytes, the same wherever the span lies."""
    _, down = _power_table(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def keys(texts: Texts, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """The keys of spans of ``texts``."""
    return span_keys(key_sums(texts, lower), start, end)
