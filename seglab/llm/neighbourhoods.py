"""Dealing a corpus into bounded shards so that documents on one subject lie together.

In how many documents each word occurs is counted over the whole corpus. A document's anchor is the most widespread of its few
most characteristic words: documents on one subject share many of these, and mostly agree on the one that all of them use. Words in
more documents than a shard holds are chosen last, so subjects get finer as a corpus grows. Shards are filled anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seglab.llm import text_arrays as ta

#: Words are counted by hash in this many places, so that the counts have one size for every corpus. Rare words share places.
PLACE_BITS = 20
PLACES = 1 << PLACE_BITS

#: How many of its most characteristic words a document's anchor is chosen from.
CHARACTERISTIC = 8

#: A word in less than this part of the documents of a shard brings too few together; it counts only where there is no other.
LEAST_PART = 1 / 16


class Spread(NamedTuple):
    """Documents and bytes of a corpus, and the documents that contain each word, by its place."""

    n_docs: int
    n_bytes: int
    docs_with: np.ndarray


def distinct_words(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and count of every distinct word of each text, text by text."""
    spans = ta.words(texts)
    place = (ta.keys(texts, spans.start, spans.end) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(spans.first))
    both, count = np.unique(text << PLACE_BITS | place, return_counts=True)
    return both >> PLACE_BITS, both & (PLACES - 1), count


def word_spread(docs: DataFrame) -> Spread:
    """Count the documents of each word. At most one number for each place reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(PLACES + 2, np.int64)
        for batch in ta.slices(batches):
            texts = ta.read_texts(batch.column("text"))
            found[:PLACES] += np.bincount(distinct_words(texts)[1], minlength=PLACES)
            found[PLACES:] += len(texts), len(texts.data)
        at = np.flatnonzero(found)
        yield pa.record_batch({"place": pa.array(at), "n": pa.array(found[at])})

    rows = docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(PLACES + 2, np.int64)
    found[rows.column("place").to_numpy()] = rows.column("n").to_numpy()
    return Spread(int(found[PLACES]), int(found[PLACES + 1]), found[:PLACES])


def first_of_each(group: np.ndarray, most: int = 1) -> np.ndarray:
    """Positions of the first ``most`` entries of each group; equal groups stand together."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return np.flatnonzero(np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group)))) < most)


def anchors(texts: ta.Texts, spread: Spread, shard_docs: float) -> np.ndarray:
    """The place of each text's anchor, or -1 where no word occurs in any other text."""
    text, place, count = distinct_words(texts)
    docs_with = spread.docs_with[place]
    usable = docs_with > 1
    text, place, count, docs_with = (x[usable] for x in (text, place, count, docs_with))
    weight = np.log(spread.n_docs / docs_with) * count / (count + 1.0)
    order = np.lexsort((-weight, docs_with < LEAST_PART * shard_docs, text))
    order = order[first_of_each(text[order], CHARACTERISTIC)]
    rank = np.where(docs_with <= shard_docs, -docs_with, docs_with)
    order = order[np.lexsort((place[order], rank[order], text[order]))]
    order = order[first_of_each(text[order])]
    found = np.full(len(texts), -1, np.int64)
    found[text[order]] = place[order]
    return found


def with_shards(rows: DataFrame, shard_bytes: int, shard_docs: int) -> DataFrame:
    """Adds ``shard`` to ``rows`` (``anchor, n_bytes`` and others), each of about ``shard_bytes`` or ``shard_docs`` rows at most.

    Anchors are laid end to end, each as long as the part of a shard it fills, and cut at whole shards. A row lies anywhere on
    its anchor's length, so an anchor with very many rows, as of copies, takes several shards. There is one length for each
    place of a word at most, which makes them few enough for one task and for a broadcast.
    """
    length = F.greatest(F.sum("n_bytes") / shard_bytes, F.count(F.lit(1)) / shard_docs)
    lengths = rows.groupBy("anchor").agg(length.alias("length"))
    before = Window.orderBy("anchor").rowsBetween(Window.unboundedPreceding, -1)
    lengths = lengths.withColumn("begin", F.coalesce(F.sum("length").over(before), F.lit(0.0)))
    part = F.pmod(F.xxhash64("doc_id", "ids"), F.lit(1 << 30)) / (1 << 30)
    shard = F.floor(F.col("begin") + F.col("length") * part)
    return rows.join(F.broadcast(lengths), "anchor").withColumn("shard", shard).drop("begin", "length", "anchor", "n_bytes")
