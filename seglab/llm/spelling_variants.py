"""Grouping the spelling variants of a corpus's words.

Words one letter apart are near each other. A word leans on its most frequent near word if that is much more frequent, and
following these leads to the root of its spelling. To find near words, one half of a word is matched as it is and the other with
one error, by an index of the vocabulary (see ``fm_index``). Words that may match share a half, so the vocabulary is dealt by
halves, and each task indexes and searches its own share.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm.fm_index import within_one_error
from seglab.llm.tables import staged

#: Runs of Latin letters, among them two signs that share their range.
LETTERS = r"[A-Za-zÀ-ÿ]"
RUN = re.compile(f"{LETTERS}+")


def stretches(text: str, size: int = 1_000_000) -> Iterator[str]:
    """``text`` in pieces of about ``size``, never cut within a run of letters."""
    at = 0
    while at < len(text):
        end = min(at + size, len(text))
        rest = RUN.match(text, end)
        end = rest.end() if rest else end
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """``word, n`` of every run of at least ``min_length`` letters, with A-Z lower-cased."""
    run = re.compile(f"{LETTERS}{{{min_length},}}")
    lower = {upper: upper + 32 for upper in range(65, 91)}

    def flushed(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([w.translate(lower) for w in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for part in stretches(text.as_py() or ""):
                    counts.update(run.findall(part))
                if len(counts) > 300_000:
                    yield flushed(counts)
                    counts = Counter()
        yield flushed(counts)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, shard_words: int = 20_000) -> DataFrame:
    """``word, near, near_n`` for all pairs of ``words`` (``word, n``) that are one inserted, deleted or replaced letter apart.

    A word searches among those that share its first half, and among those that share its second. A task gets about
    ``shard_words`` words to index; where more share a half, they are split and each part is searched by all of them.
    """
    length = F.length("word")
    halves = []
    for forwards in (True, False):
        # The half of a query one letter longer or shorter may be cut elsewhere, so a word is indexed under every such cut.
        cut = lambda size: F.floor(size / 2) if forwards else size - F.floor(size / 2)
        sizes = F.array_distinct(F.transform(F.array(F.lit(0), F.lit(-1), F.lit(1)), lambda more: cut(length + more)))
        piece = F.substring(F.col("word"), F.lit(1), F.col("size")) if forwards else F.right("word", F.col("size"))
        halves.append(
            words.select("word", "n", cut(length).alias("own"), F.explode(sizes).alias("size"))
            .select("word", "n", (F.col("own") == F.col("size")).alias("asks"), F.lit(forwards).alias("forwards"), "size", piece.alias("half"))
        )
    placed = staged(halves[0].unionByName(halves[1]), "word-halves")
    key = ["forwards", "size", "half"]
    parts = F.ceil(F.col("sharing") / shard_words).cast("int")
    sharing = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("sharing"), F.count_if("asks").alias("asking"))
    # A half that only one word has, or that nobody asks for, has nothing to find.
    sharing = sharing.where("sharing > 1 and asking > 0").select(*key, parts.alias("parts"))
    n_shards = max(1, math.ceil(placed.count() / 2 / shard_words))
    part = F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("home")))
    shard = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("size", "half"), F.lit(n_shards))).otherwise(F.xxhash64("size", "half", "part"))
    dealt = (
        placed.join(sharing, key).withColumn("home", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
        .withColumn("part", part).withColumn("shard", shard)
        .select("forwards", "shard", "word", "n", "asks", (F.col("part") == F.col("home")).alias("indexed"))
    )

    def search(table: pa.Table) -> pa.Table:
        forwards = table.column("forwards")[0].as_py()
        rows = list(zip(*(table.column(c).to_pylist() for c in ("word", "n", "asks", "indexed"))))
        known = {word: n for word, n, _, indexed in rows if indexed}
        words, queries = list(known), sorted({word for word, _, asks, _ in rows if asks})
        query, found = within_one_error(words, queries, forwards) if words and queries else ((), ())
        near = [words[i] for i in found]
        return pa.table({
            "word": pa.array([queries[i] for i in query], pa.string()), "near": pa.array(near, pa.string()),
            "near_n": pa.array([known[w] for w in near], pa.int64()),
        })

    return dealt.groupBy("forwards", "shard").applyInArrow(search, "word string, near string, near_n bigint").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows ``word, form``: the last word that following the forms leads to. Forms may not run in circles."""
    found = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:  # each round doubles how far a word sees
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        joined = staged(found.join(onward, "root", "left"), "spelling-roots")
        found = joined.select("word", F.coalesce("beyond", "root").alias("root"))
        if joined.where("beyond is not null").isEmpty():
            return found


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters of at least ``min_length`` code points that occur ``min_count`` times or more, with A-Z
    lower-cased. ``n_near`` counts the words one letter apart. ``form`` is the most frequent of them (of equally frequent ones
    the first by code points) if it occurs at least ``times`` as often as the word, else null; ``root`` is the last form in a
    row, or the word itself. Null, empty and letterless texts have no words; repeated rows count as often as they occur; a
    table without words gives an empty result. Columns other than ``text`` are ignored.
    """
    if min_length < 2 or times < 2:
        raise ValueError("words need two letters to have halves, and a form has to be more frequent than the word")
    words = staged(word_counts(docs, min_length).where(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear = -F.col("best.less") >= times * F.col("n")
    found = staged(words.join(near, "word", "left").select(
        "word", F.when(clear, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(clear, -F.col("best.less")).alias("form_n"),
    ), "spelling-forms")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
