"""Token counts that follow edits without encoding a document anew.

Each document has a segment tree: its leaves are stretches of about equal length that begin after white space, with their
token counts, and every node above holds the sum of its two children. An edit encodes only the leaves it touches, plus
the next one where the edit removed the white space between them, and corrects the sums on the way to the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm import text_arrays as ta
from seglab.llm.unit_tokens import UnitEncoder, encoder, tokenizer_json, units

LEAF = 512
SPACES = b" \t\n\x0b\x0c\r"


def tree_sums(counts: np.ndarray) -> np.ndarray:
    """Segment tree over leaf counts as a heap: node k has the children 2k and 2k + 1, node 1 is the root."""
    width = 1 << max(len(counts) - 1, 0).bit_length()
    sums = np.zeros(2 * width, np.int64)
    sums[width : width + len(counts)] = counts
    while width > 1:
        sums[width // 2 : width] = sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
        width //= 2
    return sums


class CountTree:
    """A text (UTF-8) cut into leaves, with their token counts. All leaves but the last one end in white space."""

    def __init__(self, raw: bytes, starts: np.ndarray, sums: np.ndarray):
        self.leaves = [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)])]
        self.sums = sums.copy()
        #: Leaves whose text has changed and is still to be counted.
        self.open: set[int] = set()

    def set_count(self, leaf: int, count: int) -> None:
        """Correct the count of a leaf and the sums above it."""
        node = leaf + len(self.sums) // 2
        change = count - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Replace the bytes from ``start`` to ``end`` by ``new``."""
        ends = np.cumsum([len(leaf) for leaf in self.leaves])
        first = min(int(np.searchsorted(ends, start, "right")), len(self.leaves) - 1)
        last = min(max(first, int(np.searchsorted(ends, end, "left"))), len(self.leaves) - 1)
        begin = int(ends[first]) - len(self.leaves[first])
        touched = b"".join(self.leaves[first : last + 1])
        touched = touched[: start - begin] + new + touched[end - begin :]
        while touched and touched[-1] not in SPACES and last + 1 < len(self.leaves):
            last += 1
            touched += self.leaves[last]
        for leaf in range(first + 1, last + 1):
            self.leaves[leaf] = b""
        self.leaves[first] = touched
        self.open.update(range(first, last + 1))


def _leaf_counts(column: pa.Array, tool: UnitEncoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the leaves of each text begin, and their token counts."""
    texts = ta.read_texts(column)
    spans = units(texts)
    _, size = tool.memory.find(texts, spans)
    after_space = np.concatenate(([True], ta.IS_SPACE[texts.data]))[spans.start]
    special = tool.has_special(column)
    for i in range(len(texts)):
        part = slice(spans.first[i], spans.first[i + 1])
        at = spans.start[part] - texts.bounds[i]
        free = at[after_space[part]]
        _, first = np.unique(free // LEAF, return_index=True)
        starts = np.concatenate(([0], free[first[1:]]))
        if special[i]:
            raw = column[i].as_py().encode("utf-8")
            yield starts, np.array([tool.count(raw[a:b].decode("utf-8")) for a, b in zip(starts, [*starts[1:], len(raw)])])
        else:
            yield starts, np.bincount(np.searchsorted(starts, at, "right") - 1, size[part], len(starts)).astype(np.int64)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    sizes = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(parts), kind))


def count_tokens(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_hash, n_tokens`` and the tree, ``starts`` (of leaves, in bytes) and ``sums``.

    Null and empty texts have no tokens and one empty leaf. Repeated rows get equal results; an empty table gives an empty
    result; other columns of ``docs`` are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_folder))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(definition.value)
        for batch in ta.slices(batches):
            starts, sums = [], []
            for at, counts in _leaf_counts(batch.column("text"), tool):
                starts.append(at)
                sums.append(tree_sums(counts))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_tokens": pa.array([s[1] for s in sums], pa.int64()),
                "starts": _lists(starts, pa.int32()), "sums": _lists(sums, pa.int64()),
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        count, f"doc_id {id_type}, text_hash bigint, n_tokens bigint, starts array<int>, sums array<bigint>"
    )


def apply_edits(docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Counts after edits, one row per document of ``docs`` that has a tree and edits.

    ``edits`` has ``doc_id, start, end, new``: the characters from ``start`` to ``end`` (end exclusive, code points of the
    text as it is in ``docs``) become ``new``. Positions beyond the text mean its end; where edits overlap, the later one
    keeps its place and the earlier one ends before it; a null ``new`` deletes. Returns ``doc_id, n_edits, tokens_before,
    n_tokens, n_bytes, encoded_bytes``, the last being how much text was encoded anew. Where rows of ``docs`` share an id, the
    edits of that id apply to each of them, and each is counted by the tree of its own text; rows without an id are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_folder))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(definition.value)
        for batch in ta.slices(batches):
            trees_of, sizes = [], []
            for row in batch.select(["text", "starts", "sums", "edits"]).to_pylist():
                text = row["text"] or ""
                tree = CountTree(text.encode("utf-8"), row["starts"], np.array(row["sums"], np.int64))
                limit = len(text)
                for e in sorted(row["edits"], key=lambda e: (e["start"], e["end"], e["new"] or ""), reverse=True):
                    start = min(max(e["start"], 0), limit)
                    end = min(max(e["end"], start), limit)
                    at = len(text[:start].encode("utf-8"))
                    tree.edit(at, at + len(text[start:end].encode("utf-8")), (e["new"] or "").encode("utf-8"))
                    limit = start
                trees_of.append(tree)
                sizes.append((len(row["edits"]), row["sums"][1]))
            # All changed leaves of the batch are encoded together.
            changed = [(tree, leaf) for tree in trees_of for leaf in tree.open]
            found = tool.encode(pa.array([tree.leaves[leaf].decode("utf-8") for tree, leaf in changed], pa.string()))
            for (tree, leaf), count in zip(changed, np.diff(found.bounds).tolist()):
                tree.set_count(leaf, count)
            rows = [
                (*size, int(tree.sums[1]), sum(map(len, tree.leaves)), sum(len(tree.leaves[leaf]) for leaf in tree.open))
                for size, tree in zip(sizes, trees_of)
            ]
            names = ("n_edits", "tokens_before", "n_tokens", "n_bytes", "encoded_bytes")
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | {n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*rows))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    grouped = edits.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "new")).alias("edits"))
    key = ["doc_id", "text_hash"]
    edited = trees.select(*key, "starts", "sums").dropDuplicates(key).join(grouped, "doc_id")
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(edited, key)
        .mapInArrow(apply, f"doc_id {id_type}, n_edits bigint, tokens_before bigint, n_tokens bigint, n_bytes bigint, encoded_bytes bigint")
    )
