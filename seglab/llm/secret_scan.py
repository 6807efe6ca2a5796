"""Finding credentials in texts with regular expressions that an index of trigrams spares most texts.

From each rule's pattern follows which trigrams a match must contain, as alternatives of sets. An inverted index of the texts at
hand lists the texts of each such trigram; joined and intersected, these lists leave the texts that may match, and only those
are searched. A rule whose matches have no trigram in common searches all texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seglab.llm import text_arrays as ta


class Rule(NamedTuple):
    """``long_enough`` decides on a match; one that fails is dropped, and the search goes on behind it."""

    kind: str
    pattern: re.Pattern
    long_enough: Callable[[re.Match], bool] = bool


#: Kinds of secrets: assignments, access keys and long hexadecimal strings, then forms that services document.
RULES = (
    Rule("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
    ), lambda m: len(m[2]) >= 8),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Rule("hex", re.compile(r"[0-9a-f]{32,}")),
    Rule("private_key", re.compile(r"-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY(?: BLOCK)?-----")),
    Rule("github", re.compile(r"gh[opsur]_[A-Za-z0-9]{36,}")),
    Rule("slack", re.compile(r"xox[abeprs]-[A-Za-z0-9-]{10,}")),
    Rule("google", re.compile(r"AIza[A-Za-z0-9_-]{35}")),
    Rule("stripe", re.compile(r"[rs]k_live_[A-Za-z0-9]{16,}")),
    Rule("web_token", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
    Rule("url_login", re.compile(r"[a-z]{2,12}://[^\s/:@]{1,64}:[^\s/:@]{1,64}@")),
)

#: Literals kept apart while a pattern is read; beyond that, what is known so far becomes a condition of its own.
MOST_LITERALS = 32

#: Every match contains one literal of each set.
Conditions = list[frozenset[str]]


def _read(parts: Sequence) -> tuple[set[str] | None, Conditions]:
    """All texts that a parsed pattern matches, or None if they are many, and the conditions on longer ones."""
    whole, literals, conditions = True, {""}, []
    for kind, value in parts:
        exact, more = None, []
        if kind is op.LITERAL:
            exact = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            exact = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            exact, more = _read(value[-1])
        elif kind is op.BRANCH:
            branches = [_read(branch) for branch in value[1]]
            if all(found is not None for found, _ in branches):
                exact = set().union(*(found for found, _ in branches))
        elif kind is op.MAX_REPEAT:
            least, most, repeated = value
            found, inner = _read(repeated)
            if found is not None and most == 1:
                exact = found | {""} if least == 0 else found
            elif least:
                more = inner + ([frozenset(found)] if found else [])
        if exact is not None and len(exact) * len(literals) <= MOST_LITERALS:
            literals = {a + b for a in literals for b in exact}
            continue
        whole = False
        conditions += [frozenset(literals), *more]
        literals = exact if exact is not None else {""}
    return (literals, conditions) if whole else (None, [*conditions, frozenset(literals)])


#: All sets of trigrams of one alternative must be met by one of its members: and of or of and.
Query = list[list[frozenset[int]]]


def trigrams(literal: str) -> frozenset[int]:
    """The groups of three bytes of a text, with A-Z lower-cased, as numbers."""
    raw = literal.encode().lower()
    return frozenset(int.from_bytes(raw[i : i + 3]) for i in range(len(raw) - 2))


def trigram_query(pattern: re.Pattern) -> Query:
    """Which trigrams a text with a match contains: from each list, all of one set. An empty query rules nothing out."""
    exact, conditions = _read(parser.parse(pattern.pattern, pattern.flags))
    literals = [frozenset(exact)] if exact is not None else conditions
    return [[trigrams(x) for x in some] for some in literals if all(len(x.encode()) > 2 for x in some)]


class TrigramIndex:
    """For each wanted trigram, the numbers of the texts that contain it."""

    def __init__(self, texts: ta.Texts, wanted: np.ndarray, step: int = 4_000_000):
        """``wanted`` tells for every trigram whether any query has it; texts are read in steps, so long ones need no more memory."""
        found = []
        for at in range(0, len(texts.data), step):
            part = ta.LOWER[texts.data[at : at + step + 2]].astype(np.int32)
            code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
            place = np.flatnonzero(wanted[code])
            text = np.searchsorted(texts.bounds, place + at, "right") - 1
            inside = place + at + 3 <= texts.bounds[text + 1]
            found.append(np.unique(code[place[inside]].astype(np.int64) << 32 | text[inside]))
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        kinds, first = np.unique(pairs >> 32, return_index=True)
        self.lists = dict(zip(kinds.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:])))
        self.n_texts = len(texts)

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts that meet the query."""
        nothing = np.zeros(0, np.int64)
        both = lambda lists: reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), lists)
        either = [reduce(np.union1d, (both([self.lists.get(t, nothing) for t in needed]) for needed in some)) for some in query]
        return both(either) if either else np.arange(self.n_texts)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, secrets``, an array of ``kind, start, end`` by start, then in the order of ``rules``.

    Places are in code points, the end exclusive. Matches of one rule don't overlap, those of different rules may. Null, empty
    and clean texts have an empty array; other columns are ignored. Rules and functions in them are sent to the tasks.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, bool)
        wanted[[t for query in queries for some in query for needed in some for t in needed]] = True
        for batch in ta.slices(batches):
            column = batch.column("text")
            index = TrigramIndex(ta.read_texts(column), wanted)
            texts, found = column.to_pylist(), [[] for _ in range(batch.num_rows)]
            for order, (rule, query) in enumerate(zip(rules, queries)):
                for i in index.candidates(query).tolist():
                    found[i] += [(m.start(), order, m.end()) for m in rule.pattern.finditer(texts[i] or "") if rule.long_enough(m)]
            secrets = [[{"kind": rules[order].kind, "start": a, "end": b} for a, order, b in sorted(some)] for some in found]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "secrets": pa.array(secrets, pa.list_(span))})

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, secrets array<struct<kind: string, start: bigint, end: bigint>>")
