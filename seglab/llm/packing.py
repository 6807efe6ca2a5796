"""Packing documents into fixed training windows together with their lexical neighbours.

The corpus is dealt by subject into shards of bounded size (see ``neighbourhoods``), each with its own BM25 index. A seed
document opens a window; the index ranks the shard's documents by their likeness to the seed, and those still unused fill the
window in that order. The document that no longer fits is cut, and its rest seeds the next window, so only a shard's last window
has padding.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seglab.llm import text_arrays as ta
from seglab.llm.neighbourhoods import anchors, with_shards, word_spread
from seglab.llm.tables import staged
from seglab.llm.unit_tokens import encoder, tokenizer_json

K1, B = 1.2, 0.75


def document_terms(runs: list[np.ndarray], ends_word: np.ndarray, at_once: int = 500) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct words of each document, as keys made from their token ids, and how often each occurs."""
    terms, counts = [], []
    for at in range(0, len(runs), at_once):
        some = runs[at : at + at_once]
        bounds = np.concatenate(([0], np.cumsum([len(r) for r in some])))
        ids = np.concatenate(some)
        first = np.zeros(len(ids) + 1, bool)
        first[1:] = ends_word[ids]
        first[bounds] = True
        start = np.flatnonzero(first)  # the last one is the end of all words
        place = np.arange(len(ids)) - np.repeat(start[:-1], np.diff(start))
        keys = ta.mix(ids.astype(np.uint64) + place.astype(np.uint64) * ta.FACTOR)
        keys = np.add.reduceat(keys, start[:-1]) if len(ids) else keys
        bounds = np.searchsorted(start, bounds)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            keys[a:b].sort()
        fresh = np.ones(len(keys) + 1, bool)
        fresh[1:-1] = keys[1:] != keys[:-1]
        fresh[bounds] = True
        distinct = np.flatnonzero(fresh)
        cuts = np.searchsorted(distinct, bounds[1:-1])
        terms += np.split(keys[distinct[:-1]], cuts)
        counts += np.split(np.diff(distinct), cuts)
    return terms, counts


class Bm25Index:
    """Inverted index of one shard. Terms in over half or in only one of the documents can't tell neighbours apart."""

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray]):
        n = len(terms)
        size = np.array([c.sum() for c in counts], float)
        norm = K1 * (1 - B + B * size / max(size.mean(), 1.0)) if n else size
        term, doc = np.concatenate(terms), np.repeat(np.arange(n), [len(t) for t in terms])
        order = np.argsort(term, kind="stable")
        df = np.diff(np.append(np.flatnonzero(np.diff(term[order], prepend=~term[order][:1])), len(term)))
        idf = np.log(np.maximum((n - df + 0.5) / (df + 0.5), 1.0))
        idf[df < 2] = 0.0
        number = np.empty(len(term), np.int32)
        number[order] = np.repeat(np.arange(len(df), dtype=np.int32), df)
        self.terms_of = np.split(number, np.cumsum([len(t) for t in terms])[:-1])
        tf = np.concatenate(counts)[order]
        self.doc = doc[order]
        self.weight = np.repeat(idf, df) * tf * (K1 + 1) / (tf + norm[self.doc])
        self.ends = np.concatenate(([0], np.cumsum(df)))
        self.n = self.left = n
        self._keep(np.repeat(idf > 0, df))

    def _keep(self, entries: np.ndarray) -> None:
        self.doc, self.weight = self.doc[entries], self.weight[entries]
        self.ends = np.concatenate(([0], np.cumsum(entries)))[self.ends]

    def ranking(self, doc: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share terms with ``doc``: best BM25 score first. A document once used must stay so."""
        left = np.count_nonzero(unused)
        if left < 0.9 * self.left:  # the index shrinks with the documents left, and so does the work for each ranking
            self._keep(unused[self.doc])
            self.left = left
        at = self.terms_of[doc]
        first = self.ends[at]
        df = self.ends[at + 1] - first
        ends = np.cumsum(df)
        place = np.repeat(first - (ends - df), df) + np.arange(ends[-1] if len(ends) else 0)
        scores = np.bincount(self.doc[place], self.weight[place], self.n)
        found = np.flatnonzero((scores > 0) & unused)
        return best_first(found, scores[found])


def best_first(found: np.ndarray, scores: np.ndarray, most: int = 64) -> Iterator[int]:
    """``found`` by falling score, equal ones in their order. Often the first few are enough: the others are sorted when asked for."""
    while len(found):
        best = scores >= (np.partition(scores, -most)[-most] if len(found) > most else 0)
        yield from found[best][np.argsort(-scores[best], kind="stable")].tolist()
        found, scores, most = found[~best], scores[~best], most * 8


def fill_windows(sizes: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, window number, offset)`` that cover every token of every document once."""
    index = Bm25Index(terms, counts)
    unused = np.ones(len(sizes), bool)
    in_order = iter(range(len(sizes)))
    number, offset, ranking = 0, 0, None
    for _ in range(len(sizes)):
        doc = next((d for d in itertools.chain(ranking or (), in_order) if unused[d]))
        unused[doc] = False
        start = 0
        while start < sizes[doc]:
            length = min(window - offset, int(sizes[doc]) - start)
            if offset == 0:
                ranking = None  # what opens a window is its seed
            yield doc, start, length, number, offset
            start, offset = start + length, offset + length
            if offset == window:
                number, offset = number + 1, 0
        if offset == 0:
            ranking = None
        elif ranking is None:
            ranking = index.ranking(doc, unused)


def pack(
    docs: DataFrame, window: int = 4096, end_id: int = 2, shard_bytes: int = 16_000_000, shard_docs: int = 20_000, tokenizer_folder: str | None = None
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A document is its token ids and ``end_id``; null and empty texts are ``end_id`` alone. Rows that repeat an id are packed
    as documents of their own. An empty table gives an empty result; other columns of ``docs`` are ignored. A shard holds
    about ``shard_bytes`` of text and ``shard_docs`` documents at most, however large the corpus is.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer_folder))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spread = word_spread(docs)
    fitting = min(shard_docs, spread.n_docs * shard_bytes / max(spread.n_bytes, 1))
    n_shards = max(1, round(spread.n_bytes / shard_bytes), round(spread.n_docs / shard_docs))
    shared = spark.sparkContext.broadcast(spread)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(definition.value)
        kind = np.uint16 if tool.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in ta.slices(batches):
            found = tool.encode(batch.column("text"))
            ids = np.insert(found.ids, found.bounds[1:], end_id).astype(kind)
            bounds = (found.bounds + np.arange(len(found.bounds))) * ids.itemsize
            column = pa.Array.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)]
            )
            texts = ta.read_texts(batch.column("text"))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "anchor": pa.array(anchors(texts, shared.value, fitting)),
                "n_bytes": pa.array(np.diff(texts.bounds)), "ids": column,
            })

    def pack_shard(shard: pa.Table) -> pa.Table:
        tool = encoder(definition.value).tokenizer
        vocabulary = tool.get_vocab()
        kind = np.uint16 if len(vocabulary) <= 1 << 16 else np.uint32
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[[i for name, i in vocabulary.items() if name.endswith("</w>")]] = True
        shard = shard.combine_chunks().sort_by("doc_id")
        runs = [np.frombuffer(x.as_buffer(), kind) for x in shard.column("ids")]
        terms, counts = document_terms([r[:-1] for r in runs], ends_word)
        base = shard.column("shard")[0].as_py() << 32
        sizes = np.array([len(r) for r in runs])
        pieces = list(fill_windows(sizes, terms, counts, window))
        doc, start, length, number, offset = (np.array(x, np.int64) for x in zip(*pieces))
        crc = [zlib.crc32(runs[d][a : a + n].astype("<u4").tobytes()) for d, a, n, _, _ in pieces]
        return pa.table({
            "doc_id": shard.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
            "ids_crc32": pa.array(crc, pa.int64()), "doc_tokens": sizes[doc], "sequence_id": base + number, "offset": offset,
        })

    tokenized = staged(
        docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {id_type}, anchor bigint, n_bytes bigint, ids binary"), "tokenized-documents"
    )
    return (
        with_shards(tokenized, shard_bytes, shard_docs).repartition(n_shards, "shard")
        .groupBy("shard").applyInArrow(
            pack_shard,
            f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
        )
    )
