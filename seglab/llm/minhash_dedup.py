"""Near-duplicate detection with circulant MinHash, banding and exact confirmation.

A text is the set of its distinct two-word shingles. Two permutations give all signature coordinates: the first spreads
the shingles over a circle of 2**32 places, the second, turned by k places, orders them for coordinate k; the smallest
is kept. Documents that agree on all coordinates of a band are candidates, and a link needs the full sets to have at
least 80 % of their union in common.

Large groups are never expanded into all pairs. Equal sets are one node. In each bucket every node is first compared
with one hub only. Afterwards only nodes of one bucket that are still in different components are compared with each
other, as other pairs can't change the result, and only if what they share with the hub leaves room for a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm import text_arrays as ta
from seglab.llm.components import connected_components
from seglab.llm.tables import staged

BANDS, ROWS = 50, 6
#: Bits (one per coordinate) in which two sketches may differ. At similarity 0.8 they differ in 30, give or take 5.2.
SKETCH_LONGS, SKETCH_BITS_APART = 5, 72

#: Size of the bitmap of what a set doesn't share with its hub.
REST_LONGS = 16

TURNS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
#: A pair is missed with a probability of (1 - 0.8**6)**50, about 3 in 10 million, at similarity 0.8, and less above.


def shingle_set(word_keys: np.ndarray) -> np.ndarray:
    """Distinct keys of the two-word shingles, sorted; a single word is a shingle of its own."""
    if len(word_keys) < 2:
        return ta.mix(word_keys)
    return np.unique(ta.mix(word_keys[:-1] * ta.FACTOR + word_keys[1:]))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a set of 64-bit keys that isn't empty."""
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(TURNS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(places), 512):
        x = places[None, at : at + 512] + TURNS
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _lists(rows: np.ndarray) -> pa.Array:
    """One list for each row of a table of numbers."""
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.reshape(-1)))


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    texts = ta.read_texts(batch.column("text"))
    spans = ta.words(texts)
    keys = ta.keys(texts, spans.start, spans.end)
    for a, b in zip(spans.first[:-1], spans.first[1:]):
        yield shingle_set(keys[a:b])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = BANDS + SKETCH_LONGS
    band_salt = ta.mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in ta.slices(batches):
        sizes = np.zeros(batch.num_rows, np.int64)
        digests = np.zeros((2, batch.num_rows), np.uint64)
        found = np.zeros((batch.num_rows, width), np.uint64)
        for i, shingles in enumerate(_sets(batch)):
            if not len(shingles):
                continue
            sizes[i] = len(shingles)
            digests[0, i] = ta.mix(shingles).sum()
            digests[1, i] = ta.mix(shingles ^ ta.FACTOR).sum()
            coordinates = signature(shingles)
            key = band_salt.copy()
            for column in coordinates.reshape(BANDS, ROWS).T:
                key = ta.mix(key + column)
            found[i, :BANDS] = key
            bits = np.zeros(SKETCH_LONGS * 64, np.uint8)
            bits[: len(coordinates)] = coordinates >> np.uint32(7) & np.uint32(1)
            found[i, BANDS:] = np.packbits(bits).view(np.uint64)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes),
            "set_a": pa.array(digests[0].view(np.int64)), "set_b": pa.array(digests[1].view(np.int64)),
            "bands": _lists(found[:, :BANDS].view(np.int64)), "sketch": _lists(found[:, BANDS:].view(np.int64)),
        })


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.slices(batches):
        yield pa.record_batch({
            "node": batch.column("doc_id"), "shingles": pa.array([s.tobytes() for s in _sets(batch)], pa.binary())
        })


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of sets: how many shingles they share, whether that makes a link, and the rest of the second set.

    The rest is given as a bitmap in which every shingle sets one bit, and the number of shingles that found theirs set.
    """
    for batch in batches:
        n = batch.num_rows
        sizes, doubled, bits = np.zeros((3, n), np.int64), np.zeros(n, np.int64), np.zeros((n, REST_LONGS * 64), np.uint8)
        for i, (x, y) in enumerate(zip(batch.column("shingles_a"), batch.column("shingles_b"))):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            rest = y[~np.isin(y, x, assume_unique=True)]
            bits[i, rest % np.uint64(REST_LONGS * 64)] = 1
            sizes[:, i] = len(x), len(y), len(y) - len(rest)
            doubled[i] = len(rest) - np.count_nonzero(bits[i])
        linked = 100 * sizes[2] >= 80 * (sizes[0] + sizes[1] - sizes[2])
        yield pa.record_batch({
            "a": batch.column("a"), "b": batch.column("b"), "shared": pa.array(sizes[2]), "linked": pa.array(linked),
            "doubled": pa.array(doubled), "rest": _lists(np.packbits(bits, axis=1).view(np.int64).reshape(n, REST_LONGS)),
        })


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    return pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").select("a", "b", "shingles_a", "shingles_b")


def _buckets(signatures: DataFrame) -> DataFrame:
    """``bucket, node, hub`` of every bucket with several nodes.

    The hub is the node that shares most buckets with others: in a group of altered copies, usually their original.
    """
    each = signatures.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    sizes = each.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    each = staged(each.join(sizes, "bucket"), "buckets")
    known = each.groupBy("node").agg(F.sum("n").alias("known"))
    hubs = each.join(known, "node").groupBy("bucket").agg(F.max(F.struct("known", "node")).alias("hub"))
    return staged(each.join(hubs, "bucket").select("bucket", "node", F.col("hub.node").alias("hub")), "buckets-with-hubs")


def _other_pairs(members: DataFrame, to_hub: DataFrame, components: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs of one bucket that may be links and would join two components.

    What two sets share lies in their hub's set or in both of the rests. The first part is at most what either shares with
    the hub; the second at most the bits that both bitmaps have set, plus the shingles that found their bit set. Altered
    copies that differ too much from their original are ruled out by this without comparing their sets.
    """
    parts = members.join(components.select("node", F.col("component").alias("part")), "node", "left").withColumn("part", F.coalesce("part", "node"))
    mixed = parts.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    nodes = staged(
        parts.join(mixed.select("bucket"), "bucket", "left_semi")
        .join(to_hub.select(F.col("a").alias("hub"), F.col("b").alias("node"), "shared", "doubled", "rest"), ["hub", "node"])
        .join(signatures.select(F.col("doc_id").alias("node"), "n_shingles", "sketch"), "node"), "open-nodes",
    )
    columns = ("node", "part", "shared", "doubled", "rest", "n_shingles", "sketch")
    side = lambda name: nodes.select("bucket", *(F.col(c).alias(f"{c}_{name}") for c in columns))
    apart = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_LONGS))
    rests = sum(F.bit_count(F.col("rest_a")[i].bitwiseAND(F.col("rest_b")[i])) for i in range(REST_LONGS))
    most = F.least("shared_a", "shared_b") + rests + F.least("doubled_a", "doubled_b")
    return side("a").join(side("b"), "bucket").where(
        (F.col("node_a") < F.col("node_b")) & (F.col("part_a") != F.col("part_b"))
        & (100 * F.least("n_shingles_a", "n_shingles_b") >= 80 * F.greatest("n_shingles_a", "n_shingles_b"))
        & (180 * most >= 80 * (F.col("n_shingles_a") + F.col("n_shingles_b"))) & (apart <= SKETCH_BITS_APART)
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    A component holds all documents that a chain of links connects; its id is its smallest ``doc_id``, and that document
    is the one kept. Texts without words, null ones included, are linked with nothing and kept. A row without an id
    belongs to the component of its text, if another row with an id has the same shingles. Rows that repeat an id get
    equal results. An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = staged(docs.select("doc_id", "text").mapInArrow(
        _signatures,
        f"doc_id {id_type}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch array<bigint>",
    ), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = staged(found.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("node")), "equal-sets")
    one_each = found.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = _buckets(one_each)

    in_buckets = members.select(F.col("node").alias("doc_id")).distinct()
    sets = staged(
        docs.select("doc_id", "text").join(in_buckets, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .mapInArrow(_set_rows, f"node {id_type}, shingles binary"), "shingle-sets",
    )
    compared = f"a {id_type}, b {id_type}, shared bigint, linked boolean, doubled bigint, rest array<bigint>"
    pairs = members.where("hub <> node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    to_hub = staged(_with_sets(pairs, sets).mapInArrow(_shared, compared), "links-to-hubs")
    links = to_hub.where("linked").select("a", "b")
    components = staged(connected_components(links), "components")

    pairs = staged(_other_pairs(members, to_hub, components, one_each), "other-pairs")
    other_links = _with_sets(pairs, sets).mapInArrow(_shared, compared).where("linked").select("a", "b")
    components = staged(connected_components(links.union(other_links)), "components")

    return (
        found.select("doc_id", *same_set).join(classes, same_set, "left")
        .join(components, "node", "left")
        .withColumn("component_id", F.coalesce("component", "node", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
    )
