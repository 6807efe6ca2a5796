"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system message followed by turns that alternate between user and assistant and
end with the assistant. Rows are kept, given the other role, deleted or inserted; the cheapest list of edits wins.

Only a row's role and fault matter for that, so a conversation is a short string of symbols. A rule of a grammar stands for a
pair of symbols that occurs often (Re-Pair), whatever conversation it is in. Each symbol has one matrix: the cost and the edits
that lead from any state of the sound order to any other. A rule's matrix is the min-plus product of its two parts and is
computed once; a conversation takes the product of the few symbols that are left of it. Edits are ropes, joined without copying.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.llm.tables import staged

#: What a row's symbol says: its role (system, user, assistant or other) and its fault.
ROLES, FAULTS = "sua", ("sound", "blank", "duplicate", "truncated")
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
N_SYMBOLS = 16

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: States of the sound order: nothing yet, after the system, after a user, after an assistant. Ends are the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

PRIME, BASE = (1 << 61) - 1, 1_000_003


class Rope(NamedTuple):
    """Text made of two shorter ropes, or of one letter; ``digest`` tells equal texts without reading them."""

    size: int
    digest: int
    power: int
    parts: tuple[Rope, Rope] | str

    def letters(self) -> str:
        found, waiting = [], [self]
        while waiting:
            rope = waiting.pop()
            if isinstance(rope.parts, str):
                found.append(rope.parts)
            else:
                waiting += reversed(rope.parts)
        return "".join(found)

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        digest = (self.digest * other.power + other.digest) % PRIME
        return Rope(self.size + other.size, digest, self.power * other.power % PRIME, (self, other))

    def before(self, other: Rope) -> bool:
        """Whether this text is less than ``other``, letter by letter."""
        stacks = [self], [other]
        while stacks[0] and stacks[1]:
            a, b = stacks[0].pop(), stacks[1].pop()
            if a.size == b.size and a.digest == b.digest:
                continue
            if a.size == b.size == 1:
                return a.parts < b.parts
            for rope, stack, size in ((a, stacks[0], b.size), (b, stacks[1], a.size)):
                stack += reversed(rope.parts) if rope.size > 1 and rope.size >= size else [rope]
        return bool(stacks[1])


EMPTY = Rope(0, 0, 1, "")
LETTER = {x: Rope(1, ord(x), BASE, x) for x in (KEEP, REROLE, DELETE, INSERT)}

#: Cost and edits from one state to another; a missing pair can't be reached.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def cheapest(matrix: Matrix, states: tuple[int, int], cost: int, edits: Rope) -> None:
    """Enter a way between two states if it is cheaper than the known one, or as cheap and first by its letters."""
    known = matrix.get(states)
    if known is None or cost < known[0] or (cost == known[0] and edits.before(known[1])):
        matrix[states] = cost, edits


def product(left: Matrix, right: Matrix) -> Matrix:
    """Ways through both in a row. Equally dear edits of the same rows are never the beginning of one another, so that the
    first by letters on each side give the first of all."""
    found: Matrix = {}
    for (a, b), (cost, edits) in left.items():
        for c in range(4):
            if (b, c) in right:
                more, rest = right[b, c]
                cheapest(found, (a, c), cost + more, edits + rest)
    return found


def insertions() -> Matrix:
    """Ways that consume no row: up to three insertions lead from any state to any that can be reached at all."""
    one: Matrix = {(i, i): (0, EMPTY) for i in range(4)}
    for (a, role), b in STEPS.items():
        if role != "s":
            cheapest(one, (a, b), INSERT_COST, LETTER[INSERT])
    return product(product(one, one), one)


INSERTIONS = insertions()


def row_matrix(symbol: int) -> Matrix:
    """Ways through one row, with insertions before it."""
    role, fault = divmod(symbol, len(FAULTS))
    found: Matrix = {}
    for i in range(4):
        cheapest(found, (i, i), DELETE_COST, LETTER[DELETE])
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        for (a, needed), b in STEPS.items():
            if role < len(ROLES) and needed == ROLES[role]:
                cheapest(found, (a, b), more, LETTER[KEEP])
            elif needed != "s":
                cheapest(found, (a, b), more + REROLE_COST, LETTER[REROLE])
    return product(INSERTIONS, found)


def shared_pairs(symbols: np.ndarray, breaks: int, first_rule: int, least_uses: int = 8) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol, again and again; ``breaks`` is never part of a pair.

    Ends when no pair occurs ``least_uses`` times, as a rare rule costs as much as it saves.
    """
    rules: list[tuple[int, int]] = []
    while True:
        inner = (symbols[:-1] != breaks) & (symbols[1:] != breaks)
        pairs = np.where(inner, symbols[:-1] << 32 | symbols[1:], -1)
        kinds, counts = np.unique(pairs[inner], return_counts=True)
        if not len(counts) or counts.max() < least_uses:
            return symbols, rules
        pair = int(kinds[counts.argmax()])
        left, right = pair >> 32, pair & 0xFFFFFFFF
        at = np.flatnonzero(pairs == pair)
        if left == right:  # in a run of equal symbols, every other place
            starts = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
            at = at[(at - np.repeat(at[starts], np.diff(np.append(starts, len(at))))) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = first_rule + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append((left, right))


def cheapest_edits(conversations: Sequence[bytes]) -> list[tuple[int, str]]:
    """Cost and letters of the cheapest edits of each conversation, given as one byte for each row.

    Of equally cheap edits those count whose letters (Delete, Insert, Keep, Rerole) come first in the alphabet.
    """
    distinct = {c: i for i, c in enumerate(dict.fromkeys(conversations))}
    text = np.frombuffer(bytes([N_SYMBOLS]).join(distinct), np.uint8).astype(np.int64)
    text, rules = shared_pairs(text, N_SYMBOLS, N_SYMBOLS + 1)
    matrices = {i: row_matrix(i) for i in range(N_SYMBOLS)}
    for i, (left, right) in enumerate(rules):
        matrices[N_SYMBOLS + 1 + i] = product(matrices[left], matrices[right])
    found = []
    for part in np.split(text, np.flatnonzero(text == N_SYMBOLS)):
        ways = reduce(product, (matrices[i] for i in part.tolist() if i != N_SYMBOLS), {(START, START): (0, EMPTY)})
        ends: Matrix = {}
        for (_, state), (cost, edits) in product(ways, INSERTIONS).items():
            if state in (START, ASSISTANT):
                cheapest(ends, (START, START), cost, edits)
        cost, edits = ends[START, START]
        found.append((cost, edits.letters()))
    return [found[distinct[c]] for c in conversations]


def _with_faults(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, row_key, symbol, first_turn``: null roles and texts are one space.

    ``row_key`` stands for a role and a text in a conversation. ``first_turn`` is set where it occurs more than once.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    last = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    place = F.when(F.length("role") > 0, F.position(F.substring("role", 1, 1), F.lit(ROLES))).otherwise(0)
    kind = F.when(place > 0, place - 1).otherwise(len(ROLES))
    key = F.md5(F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), F.lit("\0")), "role", "text"))
    keyed = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role, text).withColumns(
        {"row_key": F.unhex(key), "symbol": (kind * len(FAULTS) + fault).cast("int")}
    )
    repeated = keyed.groupBy("row_key").agg(F.min(F.struct("turn")).alias("first_turn"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(repeated.drop("n"), "row_key", "left")


def _in_order(rows: DataFrame, *first: Column) -> DataFrame:
    """The rows of each conversation together and in order: by turn, nulls first; rows of one turn by role and content."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "row_key")


def _id_type(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    """The type of ``conv_id``, and the same batches."""
    first = next(batches, None)
    return (pa.null(), iter(())) if first is None else (first.schema.field("conv_id").type, itertools.chain([first], batches))


def _each_conversation(batches: Iterable[pa.RecordBatch], columns: Sequence[str]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """``conv_id`` and the rows of each conversation, which may lie in any number of batches."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *columns))))
    for conv_id, group in itertools.groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def _row_symbols(rows: Iterable[tuple]) -> tuple[int, bytes]:
    """How many turn numbers are missing between the first and the last, and one byte for each row."""
    symbols, turns, lowest, highest, last_key = bytearray(), 0, None, None, None
    for turn, symbol, row_key, first_turn in rows:
        seen_earlier = row_key == last_key or (first_turn is not None and first_turn["turn"] != turn)
        if seen_earlier and symbol % len(FAULTS) != BLANK:
            symbol += DUPLICATE - symbol % len(FAULTS)
        symbols.append(symbol)
        if turn is not None and turn != highest:
            lowest, highest, turns = turn if lowest is None else lowest, turn, turns + 1
        last_key = row_key
    return highest - lowest + 1 - turns if turns else 0, bytes(symbols)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_type, batches = _id_type(batches)
    legal = np.zeros((4, 4), bool)
    for pair in ("su", "ua", "au"):
        legal[ROLES.index(pair[0]), ROLES.index(pair[1])] = True
    found = _each_conversation(batches, ("turn", "symbol", "row_key", "first_turn"))
    for some in itertools.batched(((conv_id, *_row_symbols(rows)) for conv_id, rows in found), 10_000):
        ids, gaps, symbols = zip(*some)
        roles, faults = zip(*(np.divmod(np.frombuffer(s, np.uint8), len(FAULTS)) for s in symbols))
        edits = cheapest_edits(symbols)
        yield pa.record_batch({
            "conv_id": pa.array(ids, id_type), "gaps": pa.array(gaps, pa.int64()),
            **{FAULTS[i]: pa.array([np.count_nonzero(f == i) for f in faults], pa.int64()) for i in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": pa.array([np.count_nonzero(~legal[r[:-1], r[1:]]) for r in roles], pa.int64()),
            "cost": pa.array([cost for cost, _ in edits], pa.int64()), "audit": pa.array([audit for _, audit in edits], pa.string()),
        })


def repaired(edits: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each row after the edits."""
    turn_of_user = True
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "user" if turn_of_user else "assistant"
        turn_of_user = role[:1] != "u"
        yield role, text


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_type, batches = _id_type(batches)
    found = _each_conversation(batches, ("audit", "role", "text"))
    rows = (
        (conv_id, place, *row)
        for conv_id, group in found for place, row in enumerate(repaired(next(group)[0], (row[1:] for row in group)))
    )
    for some in itertools.batched(rows, 1_000):
        ids, places, roles, texts = zip(*some)
        yield pa.record_batch({"conv_id": pa.array(ids, id_type), "place": pa.array(places, pa.int64()), "role": roles, "text": texts})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_type, batches = _id_type(batches)
    for conv_id, rows in _each_conversation(batches, ("role", "text")):
        digest = hashlib.sha256()
        for i, (role, text) in enumerate(rows):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield pa.record_batch({"conv_id": pa.array([conv_id], id_type), "repaired_sha256": [digest.hexdigest()]})


class Repair(NamedTuple):
    """``summary`` has one row for each conversation, ``rows`` the messages after the repair, in order within a partition."""

    summary: DataFrame
    rows: DataFrame


def repair_conversations(messages: DataFrame) -> Repair:
    """Find faults in conversations (``conv_id, turn, role, text``) and mend their structure.

    ``summary``: ``conv_id``; ``gaps``, turn numbers missing between the lowest and the highest; ``blank``, ``duplicate`` and
    ``truncated`` rows, each counted under its first fault; ``illegal`` neighbours; ``cost`` and ``audit``, the cheapest edits.
    ``rows``: ``conv_id, place, role, text``.

    Blank and repeated rows are always deleted. Null roles and texts count as one space, null turns come first, rows without a
    ``conv_id`` are one conversation, and an empty table gives empty results. Rows that share a turn are taken by role and
    content. Other columns are ignored. Each conversation passes through one task as a stream, which holds a byte for a row.
    """
    id_type = messages.schema["conv_id"].dataType.simpleString()
    rows = _with_faults(messages)
    counts = ", ".join(f"{name} bigint" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    columns = ("conv_id", "turn", "role", "row_key")
    summary = staged(
        _in_order(rows.select(*columns, "symbol", "first_turn")).mapInArrow(_summaries, f"conv_id {id_type}, {counts}, audit string"),
        "conversation-faults",
    )
    texts = rows.select(*columns, "text", F.lit(None).cast("string").alias("audit"))
    edits = summary.select("conv_id", "audit")
    both = texts.unionByName(edits, allowMissingColumns=True)
    return Repair(summary, _in_order(both, F.col("audit").isNull()).mapInArrow(_apply, f"conv_id {id_type}, place bigint, role string, text string"))


def repair_digests(repair: Repair) -> DataFrame:
    """The summary with ``repaired_sha256``, the digest of each repaired conversation's lines ``role:text``."""
    id_type = repair.summary.schema["conv_id"].dataType.simpleString()
    digests = repair.rows.mapInArrow(_digests, f"conv_id {id_type}, repaired_sha256 string")
    of = digests.withColumnRenamed("conv_id", "of")
    joined = repair.summary.join(of, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
