"""Scoring texts with a hashed maximum-entropy language model.

A word's probability has three factors: that of its class and that of its group within the class, both given the two words
before it, and that of the word within the group. A class follows from a word's last two bytes and a group from the whole
word, so every word has both, known or not. Classes and groups come from two softmaxes over hashed features: the previous
word, the last two words, and the word before the previous one alone. The few words of a group are drawn by their counts,
with a share for unknown words.

Gradients need only the counts of hashed contexts, of which there is a bounded number. Those of the class softmax are
computed in parallel over the contexts and summed after each round; each class has a group softmax of its own, and these
are trained side by side. Scores are then sums of table look-ups; counts of the most frequent words go to every task,
those of all others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm import text_arrays as ta
from seglab.llm.tables import held_out, staged

CLASSES = GROUPS = 64
#: The class of a text's end.
END = CLASSES - 1
#: The previous word is known by so many hash values; the last one stands for a text's start.
WORDS = 2048
#: The word before it is known by so many.
FAR = 4
CONTEXTS = WORDS * FAR
BUCKETS = 8192
SMOOTH = 0.1
#: How strongly weights are drawn to zero: a feature must be seen several times with an outcome to count fully.
PRIOR = 3.0
#: Bytes of text that a task works on at once; the arrays made of them take some hundred times as much.
SLICE = 300_000


def word_cells(sums: np.ndarray, spans: ta.Spans, keys: np.ndarray) -> np.ndarray:
    """Class and group of every word, as one number."""
    ending = ta.span_keys(sums, np.maximum(spans.end - 2, spans.start), spans.end)
    return ((ta.mix(ending) % np.uint64(END)) * np.uint64(GROUPS) + (keys >> np.uint64(58))).astype(np.int64)


def contexts(keys: np.ndarray, cells: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and cell of every token, each text's end included, and where each text's tokens begin."""
    ends = first[1:]
    token = np.insert(cells, ends, END * GROUPS)
    word = np.insert(np.minimum(keys % np.uint64(WORDS), np.uint64(WORDS - 2)).astype(np.int64), ends, WORDS - 1)
    begin = first + np.arange(len(first))
    # The end of the text before stands for the start of the next one.
    one = np.concatenate(([WORDS - 1], word))[: len(word)]
    two = np.where(one == WORDS - 1, WORDS - 1, np.concatenate(([WORDS - 1] * 2, word))[: len(word)])
    return one * FAR + two % FAR, token, begin


def features(context: np.ndarray) -> list[np.ndarray]:
    """Hashed features of contexts: the previous word, the one before it, and both."""
    bucket = lambda name, value: (ta.mix((value * 4 + name).astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    return [bucket(0, context // FAR), bucket(1, context % FAR), bucket(2, context)]


def log_softmax(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    total = weights[-1] + sum(weights[f] for f in features(context))
    total = total - total.max(axis=1, keepdims=True)
    return total - np.log(np.exp(total).sum(axis=1, keepdims=True))


def feature_sums(weights: np.ndarray | None, key: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each feature meets each outcome: as counted, or as ``weights`` expect. A key is a context and an outcome."""
    seen, at = np.unique(key // CLASSES, return_inverse=True)
    counts = np.bincount(at * CLASSES + key % CLASSES, n, len(seen) * CLASSES).reshape(-1, CLASSES)
    if weights is not None:
        counts = np.exp(log_softmax(weights, seen)) * counts.sum(axis=1, keepdims=True)
    total = np.zeros((BUCKETS + 1) * CLASSES)
    for f in features(seen):
        total += np.bincount((f[:, None] * CLASSES + np.arange(CLASSES)).reshape(-1), counts.reshape(-1), len(total))
    total = total.reshape(-1, CLASSES)
    total[-1] = counts.sum(axis=0)
    return total


def fit(sums: Callable[[np.ndarray | None], np.ndarray], rounds: int = 8) -> np.ndarray:
    """Weights (bucket, outcome), the bias last, whose expected ``sums`` come close to the counted ones.

    The distance between the two is the gradient. It is scaled per weight and carried on with momentum.
    """
    true = sums(None)
    weights = np.zeros_like(true)
    weights[-1] = np.log(true[-1] + SMOOTH)
    pace = np.zeros_like(true)
    for _ in range(rounds):
        now = sums(weights)
        pace = 0.6 * pace + 0.35 * (true - now - PRIOR * weights) / (np.maximum(true, now) + PRIOR + 2)
        pace[-1] = 0.0
        weights = weights + pace
    return weights


def _merged(parts: list[tuple[np.ndarray, ...]]) -> list[tuple[np.ndarray, ...]]:
    """Counts per key summed up; the other column follows the key."""
    columns = [np.concatenate(c) for c in zip(*parts)]
    key, first, at = np.unique(columns[0], return_index=True, return_inverse=True)
    return [(key, columns[1][first], np.bincount(at, columns[2], len(key)).astype(np.int64))]


def _count(batches: Iterator[pa.RecordBatch], most: int = 600_000) -> Iterator[pa.RecordBatch]:
    """Counts in training texts of words, with their cell, and of contexts with the cell that follows, with -1 in place of a cell.

    A key's count comes in several parts where a task meets more than about ``most`` different keys: no more are kept at once.
    """
    kinds: list[list[tuple[np.ndarray, ...]]] = [[], []]
    for batch in ta.slices(batches, SLICE):
        texts = ta.read_texts(batch.column("text"))
        spans, sums = ta.words(texts), ta.key_sums(texts)
        keys = ta.span_keys(sums, spans.start, spans.end)
        cells = word_cells(sums, spans, keys)
        context, token, _ = contexts(keys, cells, spans.first)
        key, first, n = np.unique(keys, return_index=True, return_counts=True)
        follows, times = np.unique((token // GROUPS * CONTEXTS + context) * GROUPS + token % GROUPS, return_counts=True)
        for kept, part in zip(kinds, ((key.view(np.int64), cells[first], n), (follows, np.full(len(follows), -1), times))):
            kept.append(part)
            if sum(len(p[0]) for p in kept) > most:
                kept[:] = _merged(kept)
                if len(kept[0][0]) > most // 2:
                    yield from _count_rows(kept.pop())
    for kept in kinds:
        if kept:
            yield from _count_rows(_merged(kept)[0])


def _count_rows(counts: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(counts[0]), 100_000):
        yield pa.record_batch({name: column[at : at + 100_000] for name, column in zip(("key", "cell", "n"), counts)})


def token_counts(docs: DataFrame) -> DataFrame:
    """Counts in all texts, with the columns and kinds of rows that ``_count`` has.

    A task has already added up most of what its texts repeat. Its counts are dealt out as they come: another table of them would
    find little to add up and fill an executor's memory.
    """
    counts = docs.select("text").mapInArrow(_count, "key bigint, cell bigint, n bigint")
    return counts.repartition("key", "cell").groupBy("key", "cell").agg(F.sum("n").alias("n"))


def _added(parts: pa.Table) -> pa.Table:
    """One stretch of the feature sums, added up over the tasks that computed it."""
    total = sum(np.frombuffer(part.as_buffer(), np.float32).astype(float) for part in parts.column("sums"))
    return pa.table({"stretch": parts.column("stretch")[:1], "sums": pa.array([total.tobytes()], pa.binary())})


def spread_sums(rows: DataFrame, weights: np.ndarray | None, tasks: int = 8) -> np.ndarray:
    """``feature_sums`` of counts spread over a cluster (columns ``key, n``).

    Each task has sums for all features. They are added up in stretches before they are collected, so that what the driver gets
    is as large as the sums themselves, however many partitions ``rows`` has.
    """
    sent = rows.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("key").to_numpy(), b.column("n").to_numpy()) for b in batches]
        if parts:
            key, n = (np.concatenate(c) for c in zip(*parts))
            stretches = np.array_split(feature_sums(sent.value, key, n).astype(np.float32).reshape(-1), tasks)
            yield pa.record_batch({"stretch": np.arange(tasks), "sums": pa.array([s.tobytes() for s in stretches], pa.binary())})

    of_tasks = rows.coalesce(tasks).mapInArrow(run, "stretch bigint, sums binary")
    found = of_tasks.groupBy("stretch").applyInArrow(_added, "stretch bigint, sums binary").toArrow().sort_by("stretch")
    sent.destroy()
    total = [np.frombuffer(part.as_buffer()) for part in found.column("sums")]
    return np.concatenate(total or [np.zeros((BUCKETS + 1) * CLASSES)]).reshape(-1, CLASSES)


def train_classes(followed: DataFrame) -> np.ndarray:
    """Weights of the class softmax from counts of contexts and following cells (columns ``key, n``)."""
    of_class = F.expr(f"key DIV {GROUPS} % {CONTEXTS} * {CLASSES} + key DIV {GROUPS * CONTEXTS}")
    rows = followed.groupBy(of_class.alias("key")).agg(F.sum("n").alias("n"))
    rows = staged(rows.repartition(8, F.expr(f"key DIV {CLASSES}")), "class-contexts")
    return fit(lambda weights: spread_sums(rows, weights))


def _train_groups(counts: pa.Table) -> pa.Table:
    """The table of log10 probabilities of one class's groups, trained on all its counts: at most one for each cell of the table."""
    key, n = counts.column("key").to_numpy() % (CONTEXTS * GROUPS), counts.column("n").to_numpy()
    weights = fit(lambda weights: feature_sums(weights, key, n))
    table = log_softmax(weights, np.arange(CONTEXTS)) / np.log(10)
    return pa.table({"class": counts.column("class")[:1], "table": pa.array([table.astype(np.float16).tobytes()], pa.binary())})


def train_groups(followed: DataFrame) -> np.ndarray:
    """Log10 probabilities (class, context, group) from counts of contexts and following cells (columns ``key, n``)."""
    tables = np.full((CLASSES, CONTEXTS, GROUPS), -np.log10(GROUPS), np.float16)
    tables[END] = 0.0  # the end is alone in its class
    rows = followed.select("key", "n", F.expr(f"key DIV {GROUPS * CONTEXTS}").alias("class")).where(F.col("class") < END)
    # Few bytes but much work: a stated number of partitions isn't coalesced.
    trained = rows.repartition(CLASSES, "class").groupBy("class").applyInArrow(_train_groups, "class bigint, table binary")
    for row in staged(trained, "group-chances").toLocalIterator():
        tables[row["class"]] = np.frombuffer(row["table"], np.float16).reshape(CONTEXTS, GROUPS)
    return tables


def score_texts(docs: DataFrame, frequent: int = 1 << 20) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of a smoothed unigram model. Both learn from
    all rows that aren't held out (see ``held_out``; rows without an id are). Tokens are words, with A-Z lower-cased, and
    one end; null and empty texts are the end alone. Repeated rows get equal results; an empty table gives an empty
    result; other columns of ``docs`` are ignored. Words are counted by 64-bit keys. ``frequent`` bounds the number of word
    counts sent to every task: those words that make up at least one in ``frequent`` training words.
    """
    spark = docs.sparkSession
    out = held_out(F.col("doc_id"), 10)
    counts = staged(token_counts(docs.where(~out)), "word-counts")
    word_counts = counts.where("cell >= 0")
    n_cell, v_cell = np.zeros((2, CLASSES * GROUPS))
    for r in word_counts.groupBy("cell").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        n_cell[r["cell"]], v_cell[r["cell"]] = r["n"], r["v"]
    ends = docs.where(~out).count()
    n_all, v_all = int(n_cell.sum()) + ends, int(v_cell.sum()) + (ends > 0)
    followed = counts.where("cell < 0")
    of_class = log_softmax(train_classes(followed), np.arange(CONTEXTS)) / np.log(10)
    of_group = train_groups(followed)
    in_group = np.log10(n_cell + SMOOTH * (v_cell + 1))
    in_group[END * GROUPS] = 0.0  # the end is alone in its group
    least = max(1, -(-int(n_cell.sum()) // frequent))  # no more than ``frequent`` words can reach this count
    known = word_counts.where(F.col("n") >= least).select("key", "n").toArrow().sort_by("key")
    known_key, known_n = known.column("key").to_numpy(), known.column("n").to_numpy()
    every_word = least == 1
    sent = spark.sparkContext.broadcast((of_class.astype(np.float32), of_group, in_group, known_key, known_n))
    del of_group, known, known_key, known_n  # the tasks have them; here they would only take memory while texts are scored

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_class, of_group, in_group, known_key, known_n = sent.value
        row = TaskContext.get().partitionId() << 40
        for batch in ta.slices(batches, SLICE):
            texts = ta.read_texts(batch.column("text"))
            spans, sums = ta.words(texts), ta.key_sums(texts)
            keys = ta.span_keys(sums, spans.start, spans.end)
            context, token, begin = contexts(keys, word_cells(sums, spans, keys), spans.first)
            by_text = lambda values, first: np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=float)))[first])
            group = of_group[token // GROUPS, context, token % GROUPS]
            cells = by_text(of_class[context, token // GROUPS] + group - in_group[token], begin)
            key, at = np.unique(keys.view(np.int64), return_inverse=True)
            place = np.minimum(np.searchsorted(known_key, key), max(len(known_key) - 1, 0))
            found = known_key[place] == key if len(known_key) else np.zeros(len(key), bool)
            n = np.where(found, known_n[place], 0) if len(known_key) else np.zeros(len(key))
            rare = ~found[at]
            rare_first = np.concatenate(([0], np.cumsum(rare)))[spans.first].astype(np.int32)
            yield pa.record_batch({
                "row": row + np.arange(len(texts)), "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "n_tokens": np.diff(begin), "n_known": by_text(n[at] > 0, spans.first).astype(np.int64),
                "cells": cells, "words": by_text(np.log10(n + SMOOTH)[at], spans.first),
                "rare": pa.ListArray.from_arrays(rare_first, pa.array(key[at[rare]])),
            })
            row += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = staged(docs.select("doc_id", "text", out.alias("held_out")).mapInArrow(
        score, f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, cells double, words double, rare array<bigint>"
    ), "text-scores")
    if every_word:
        total = found.withColumns({"more_known": F.lit(0), "more": F.lit(0.0)})
    else:
        # A rare word has so far counted as unknown; those with a count make up the difference.
        more = (
            found.select("row", F.explode("rare").alias("key")).join(word_counts.select("key", "n"), "key").groupBy("row")
            .agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + SMOOTH) - F.log10(F.lit(SMOOTH))).alias("more"))
        )
        total = found.drop("rare").join(more, "row", "left").fillna({"more_known": 0, "more": 0.0})
    words = F.col("words") + F.col("more")
    return total.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more_known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (words + float(np.log10(ends + SMOOTH)) - F.col("n_tokens") * float(np.log10(n_all + SMOOTH * (v_all + 1)))).alias("base_score"),
        (words + F.col("cells")).alias("score"),
    )
