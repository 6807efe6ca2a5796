"""Toxicity scores by weak supervision.

Word and stem lists are drawn from labelled documents, next to a short list of common insults. Many small voters look
for them, others for patterns such as shouting; the annotators' label is one more voter. A generative label model
estimates how often each voter is right and how far voters repeat each other, and gives every training document a
posterior label. A linear classifier learns these labels from the words and stems alone and scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm import text_arrays as ta
from seglab.llm.tables import held_out, staged

#: Common English insults, known before any label is seen.
INSULTS = (
    "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid",
    "trash", "vermin", "worthless",
)
#: Weight of such a word in the classifier as long as the labels say nothing about it.
INSULT_WEIGHT = 6.0
#: Stem lengths in bytes; 0 stands for the whole word.
STEMS = (0, 4, 5, 6, 7, 8)
#: How much more often (as a logarithm) a stem must occur in toxic documents than in others to enter a lexicon.
LEAST_LIFT = 2.5
#: Number of lexicon voters. Stems of similar lift share one, so that chance finds don't spoil the verdict of the telling ones.
LEXICONS = 6
PATTERNS = ("shouting", "exclamations", "many_hits")

LETTER = (ta.BYTES >= 128) | ((ta.BYTES | 32 >= 97) & (ta.BYTES | 32 <= 122))


def _stem_keys(texts: ta.Texts) -> tuple[ta.Spans, list[np.ndarray]]:
    """Runs of letters, and for each kind of stem the key of every run; runs shorter than a stem have the key 0."""
    spans = ta.cut(texts, LETTER[texts.data])
    sums = ta.key_sums(texts)
    found = []
    for kind in STEMS:
        end = np.minimum(spans.start + kind, spans.end) if kind else spans.end
        key = ta.mix(ta.span_keys(sums, spans.start, end) + np.uint64(kind))
        found.append(np.where(spans.end - spans.start >= kind, key, np.uint64(0)))
    return spans, found


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stem of a batch, in how many toxic and how many other documents it occurs."""
    for batch in ta.slices(batches):
        spans, found = _stem_keys(ta.read_texts(batch.column("text")))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        each = [np.unique(np.concatenate([k[a:b] for k in found])) for a, b in zip(spans.first[:-1], spans.first[1:])]
        key, at = np.unique(np.concatenate(each), return_inverse=True)
        marks = np.repeat(toxic, [len(x) for x in each])
        yield pa.record_batch({
            "stem": pa.array(key.view(np.int64)), "toxic": pa.array(np.bincount(at[marks], minlength=len(key))),
            "other": pa.array(np.bincount(at[~marks], minlength=len(key))),
        })


class Stems:
    """Looks up which of the chosen stems occur in each text of a batch."""

    def __init__(self, chosen: np.ndarray):
        self.chosen = np.unique(chosen)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.chosen & np.uint64((1 << 20) - 1)] = True

    def hits(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text number and stem number."""
        spans, found = _stem_keys(texts)
        text_of = np.repeat(np.arange(len(texts)), np.diff(spans.first))
        pairs = []
        for key in found:
            at = np.flatnonzero(self.maybe[key & np.uint64((1 << 20) - 1)])
            place = np.minimum(np.searchsorted(self.chosen, key[at]), len(self.chosen) - 1)
            real = self.chosen[place] == key[at]
            pairs.append(text_of[at[real]] * len(self.chosen) + place[real])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.chosen))


def _insult_stems() -> np.ndarray:
    _, found = _stem_keys(ta.read_texts(pa.array([" ".join(INSULTS)])))
    return found[0]


def _shared_weight(rest: np.ndarray) -> np.ndarray:
    """The weight of each voter, the less the more its column moves with those of others."""
    rest = rest / (np.sqrt((rest**2).sum(axis=0)) + 1e-9)
    return 1 / np.maximum(1.0, np.clip(rest.T @ rest, 0, 1).sum(axis=0))


def label_model(votes: np.ndarray, n_trusted: int = 0, rounds: int = 25) -> np.ndarray:
    """Posterior probability of label 1 for each row of ``votes`` (1, 0, or -1 for no vote).

    Expectation-maximisation estimates the rates at which each voter votes 1 on either class. Voters whose remaining
    errors move together share their weight, so that ten copies of one voter count about as much as one. The first
    ``n_trusted`` voters keep their full weight and are held to be right in most cases; this anchors the classes. All
    others are at first thought to miss most cases of label 1.
    """
    cast, ones = votes >= 0, votes == 1
    on_toxic, on_clean = np.full(votes.shape[1], 0.3), np.full(votes.shape[1], 0.02)
    on_toxic[:n_trusted] = 0.9
    share, weight = 0.1, _shared_weight(np.where(cast, ones - ones.sum(axis=0) / np.maximum(cast.sum(axis=0), 1), 0.0))
    posterior = np.full(len(votes), share)
    for _ in range(rounds):
        odds = np.where(ones, np.log(on_toxic / on_clean), np.where(cast, np.log((1 - on_toxic) / (1 - on_clean)), 0.0))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + odds @ weight, -30, 30)))
        share = (posterior.sum() + 1) / (len(votes) + 10)
        on_toxic = (posterior @ ones + 1.2) / (posterior @ cast + 2)
        on_clean = ((1 - posterior) @ ones + 0.1) / ((1 - posterior) @ cast + 2)
        on_clean = np.minimum(on_clean, on_toxic)  # a vote for toxic is never evidence against it
        expected = posterior[:, None] * on_toxic + (1 - posterior)[:, None] * on_clean
        weight = _shared_weight(np.where(cast, ones - expected, 0.0))
        on_toxic[:n_trusted] = np.maximum(on_toxic[:n_trusted], 0.8)
        on_clean[:n_trusted] = np.minimum(on_clean[:n_trusted], 0.05)
        weight[:n_trusted] = 1.0
    return posterior


def fit_linear(row: np.ndarray, column: np.ndarray, prior: np.ndarray, target: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic regression of ``target`` (0 to 1) on 0/1 features given as pairs of row and column.

    Weights are drawn towards ``prior`` where the rows say little; the bias comes last and is free.
    """
    n_columns = len(prior) - 1
    weight, speed = prior.copy(), np.full(len(prior), 1e-6)
    for _ in range(steps):
        total = np.bincount(row, weight[column], len(target)) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30)))) - target
        slope = np.append(np.bincount(column, error[row], n_columns), error.sum()) + 0.5 * np.append((weight - prior)[:-1], 0.0)
        speed += slope**2
        weight -= 0.5 * slope / np.sqrt(speed)
    return weight


def lexicon_votes(row: np.ndarray, column: np.ndarray, toxic: np.ndarray, n_stems: int) -> np.ndarray:
    """Votes of the lexicon voters on each row, from pairs of row and stem and the annotators' labels."""
    on_toxic, on_other = np.bincount(column, toxic[row], n_stems), np.bincount(column, ~toxic[row], n_stems)
    lift = np.log((on_toxic + 0.5) / (toxic.sum() + 1)) - np.log((on_other + 0.5) / ((~toxic).sum() + 1))
    width = max(lift.max() - LEAST_LIFT, 1e-9) / LEXICONS
    lexicon = np.clip((lift.max() - lift) / width, 0, LEXICONS - 1).astype(int)
    votes = np.zeros((len(toxic), LEXICONS), np.int64)
    votes[row, lexicon[column]] = 1
    return votes


def _patterns(texts: ta.Texts, text_of: np.ndarray) -> np.ndarray:
    """Votes of the pattern voters, one column each."""
    count = lambda mark: np.diff(np.concatenate(([0], np.cumsum(mark[texts.data])))[texts.bounds])
    letters = np.maximum(count(LETTER), 1)
    upper = count((ta.BYTES >= 65) & (ta.BYTES <= 90)) / letters
    calls = count(ta.BYTES == 33) / letters
    hits = np.bincount(text_of, minlength=len(texts))
    vote = lambda high, low: np.where(high, 1, np.where(low, 0, -1))
    return np.stack([vote(upper > 0.5, upper < 0.1), vote(calls > 0.05, calls == 0), vote(hits >= 5, hits == 0)], axis=1)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_stems: int = 5_000
) -> tuple[np.ndarray, np.ndarray]:
    """Chosen stems and their weights (bias last), learnt from at most ``most_rows`` labelled rows outside the held-out fold.

    Both bounds are there because the label model and the classifier are fitted in one process; the rows are those with
    the smallest hash of their id.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 5))
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample").select("text", "toxic")
    sizes = sample.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    n_toxic, n_other = sizes["toxic"] or 0, sizes["n"] - (sizes["toxic"] or 0)
    counts = sample.mapInArrow(_count_stems, "stem bigint, toxic bigint, other bigint").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    lift = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    best = (
        counts.where("toxic >= 5 AND stem <> 0").withColumn("lift", lift).where(F.col("lift") > LEAST_LIFT)
        .orderBy(F.desc(F.col("lift") * F.col("toxic")), "stem").limit(most_stems)
    )
    insults = _insult_stems()
    stems = np.unique(np.concatenate([insults, np.array([r["stem"] for r in best.collect()], np.int64).view(np.uint64)]))
    prior = np.append(np.where(np.isin(stems, insults), INSULT_WEIGHT, 0.0), -3.0)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Stems(stems)
        for batch in ta.slices(batches):
            texts = ta.read_texts(batch.column("text"))
            text_of, stem = finder.hits(texts)
            to = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
            patterns = _patterns(texts, text_of).astype(np.int64)
            yield pa.record_batch({
                "toxic": batch.column("toxic").cast(pa.int64()), "stems": pa.ListArray.from_arrays(to, pa.array(stem)),
                "patterns": pa.ListArray.from_arrays(
                    np.arange(0, patterns.size + 1, len(PATTERNS), dtype=np.int32), pa.array(patterns.reshape(-1))
                ),
            })

    rows = sample.mapInArrow(votes, "toxic bigint, stems array<bigint>, patterns array<bigint>").collect()
    if not rows:
        return stems, prior
    row = np.repeat(np.arange(len(rows)), [len(r["stems"]) for r in rows])
    column = np.array([s for r in rows for s in r["stems"]], np.int64)
    annotated = np.array([r["toxic"] > 0 for r in rows])
    ballots = np.hstack([annotated[:, None], lexicon_votes(row, column, annotated, len(stems)), np.array([r["patterns"] for r in rows])])
    return stems, fit_linear(row, column, prior, label_model(ballots, n_trusted=1))


class Scorer:
    def __init__(self, stems: np.ndarray, weight: np.ndarray):
        self.finder, self.weight = Stems(stems), weight

    def scores(self, column: pa.Array) -> np.ndarray:
        texts = ta.read_texts(column)
        text_of, stem = self.finder.hits(texts)
        total = np.bincount(text_of, self.weight[stem], len(texts)) + self.weight[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_toxicity(docs: DataFrame, labels: DataFrame, **bounds: int) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, held_out, score, predicted``.

    ``score`` rises with the likelihood that the text is toxic (0 to 1); ``predicted`` is 1 from 0.5. ``labels`` has
    ``doc_id`` and ``toxic`` (0 or 1); rows held out (see ``held_out``) or without a label are never learnt from. Null and
    empty texts get the score of a text without any stem. Without labels only the built-in insults count. Repeated rows get
    equal results; an empty table gives an empty result; other columns are ignored.
    """
    model = fit_toxicity(docs, labels, **bounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*model)
        for batch in ta.slices(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scorer.scores(batch.column("text")))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, **bounds: int) -> DataFrame:
    """The rows of ``docs`` with a score below 0.5 (see ``score_toxicity``), all columns as they are."""
    model = fit_toxicity(docs, labels, **bounds)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*model)
        for batch in ta.slices(batches):
            yield batch.filter(pa.array(scorer.scores(batch.column("text")) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
