"""Finding and masking personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the regular forms. A character tagger (bidirectional LSTM with CRF transitions) adds forms that the
patterns miss, such as phone numbers without a country code. It learns from spans that the patterns mark in a bounded
sample of documents and from generated examples of the other forms. It reads overlapping windows; all spans of a text then
compete, and the best set without overlaps stays.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm import text_arrays as ta
from seglab.llm.char_tagger import CharTagger

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that begins inside a run of digits would have begun at its start, so only starts of runs are tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WINDOW, STEP = 96, 48
#: A span is added only if its characters carry its tag with this mean probability.
SURE = 0.9
#: Symbols the tagger reads: printable ASCII, then other letters, other digits, white space, anything else.
OTHER_LETTER, OTHER_DIGIT, BLANK, OTHER = 95, 96, 97, 98


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind and start; for each kind the leftmost matches that don't overlap."""
    found, last = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append(Span(0, start, m.end()))
            last = m.end()
    found += [Span(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(Span(2, *m.span()))
    found += [Span(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


def symbols(text: str) -> np.ndarray:
    """The tagger's view of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.where((codes >= 32) & (codes < 127), codes - 32, OTHER).astype(np.int64)
    seen[(codes >= 9) & (codes <= 13)] = BLANK
    seen[codes >= 0xAA] = OTHER_LETTER
    return seen


def tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside; 1 + 2 * kind at a span's first character, 2 + 2 * kind at its others."""
    marked = np.zeros(length, np.int64)
    for kind, start, end in spans:
        marked[start:end] = 2 + 2 * kind
        marked[start] = 1 + 2 * kind
    return marked


def _windows(seen: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold a digit or an @: every kind of span has one, so the others have no span."""
    clue = np.flatnonzero(((seen >= 16) & (seen <= 25)) | (seen == 32))
    last = max(0, -(-(len(seen) - WINDOW) // STEP))
    return np.unique(np.concatenate((np.minimum(clue // STEP, last), np.clip(clue // STEP - 1, 0, last)))) * STEP


def generated_examples(n: int, rng: np.random.Generator) -> list[tuple[str, list[Span]]]:
    """Made-up snippets with personal data in forms that the patterns miss, and with numbers that are no personal data."""
    number = lambda k: "".join(str(d) for d in rng.integers(0, 10, k))
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9)))
    forms = (
        (3, lambda: f"({number(3)}) {number(3)}-{number(4)}"), (3, lambda: f"{number(3)}-{number(3)}-{number(4)}"),
        (3, lambda: f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}"), (0, lambda: f"{word()}.{number(2)}@{word()}.{word()}.com"),
        (0, lambda: f"{word()} @ {word()}.com"), (1, lambda: ".".join(str(x) for x in rng.integers(1, 256, 4))),
        (None, lambda: f"{number(1)}.{number(1)}"), (None, lambda: number(int(rng.integers(1, 9)))), (None, lambda: f"20{number(2)}-0{number(1)}-1{number(1)}"),
        (None, lambda: f'"{hashlib.sha1(word().encode()).hexdigest()}"'), (None, lambda: number(16)), (None, lambda: f"{number(2)}:{number(2)}"),
    )
    found = []
    for _ in range(n):
        text, spans = " ".join(word() for _ in range(rng.integers(0, 8))), []
        for _ in range(rng.integers(1, 3)):
            kind, form = forms[rng.integers(len(forms))]
            text += " " if text else ""
            item = form()
            if kind is not None:
                spans.append(Span(kind, len(text), len(text) + len(item)))
            text += item + rng.choice(["", ".", ",", "!!", "$$$"]) + " " + " ".join(word() for _ in range(rng.integers(1, 5)))
        if len(text) <= WINDOW:
            found.append((text, spans))
    return found


def fit_tagger(docs: DataFrame, sample_docs: int = 2_000, sample_windows: int = 3_000) -> CharTagger:
    """Train on at most ``sample_windows`` windows of ``sample_docs`` documents (smallest hashes of their ids) and on
    generated examples; both bounds are there because training runs in one process."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs, ys = [], []
            for text in batch.column("text").to_pylist():
                seen = symbols(text or "")
                if len(seen) >= WINDOW and len(starts := _windows(seen)):
                    marked = tags(len(seen), pattern_spans(text))
                    for at in np.minimum(starts, len(seen) - WINDOW):
                        xs.append(seen[at : at + WINDOW].astype(np.uint8).tobytes())
                        ys.append(marked[at : at + WINDOW].astype(np.uint8).tobytes())
            yield pa.record_batch({"x": pa.array(xs, pa.binary()), "y": pa.array(ys, pa.binary())})

    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
        .mapInArrow(labelled, "x binary, y binary").orderBy(F.xxhash64("x"), "x").limit(sample_windows).collect()
    )
    made = generated_examples(3_000, np.random.default_rng(11))
    x = np.full((len(rows) + len(made), WINDOW), BLANK, np.int64)
    y = np.zeros_like(x)
    for i, r in enumerate(rows):
        x[i], y[i] = np.frombuffer(r["x"], np.uint8), np.frombuffer(r["y"], np.uint8)
    for i, (text, spans) in enumerate(made, len(rows)):
        x[i, : len(text)], y[i, : len(text)] = symbols(text), tags(len(text), spans)
    tagger = CharTagger(OTHER + 1, 1 + 2 * len(KINDS))
    tagger.fit(x, y)
    return tagger


def _best_apart(options: list[tuple[int, int, int, float]]) -> list[Span]:
    """Of ``(start, end, kind, weight)``, the spans without overlaps whose weights sum to the most."""
    options = sorted(set(options), key=lambda o: (o[1], o[0]))
    ends = [o[1] for o in options]
    best: list[tuple[float, int]] = [(0.0, -1)]
    for i, (start, _, _, weight) in enumerate(options):
        before = int(np.searchsorted(ends, start, "right"))
        before = min(before, i)
        taken = best[before][0] + weight
        best.append((taken, i) if taken > best[i][0] else (best[i][0], -1))
    found, i = [], len(options)
    while i > 0:
        if best[i][1] < 0:
            i -= 1
            continue
        start, end, kind, _ = options[i - 1]
        found.append(Span(kind, start, end))
        i = min(int(np.searchsorted(ends, start, "right")), i - 1)
    return found[::-1]


def tagger_spans(tagger: CharTagger, texts: list[np.ndarray]) -> list[list[Span]]:
    """Spans the tagger is sure of in each text (as symbols), reconciled between overlapping windows."""
    places = [(i, at) for i, seen in enumerate(texts) for at in _windows(seen).tolist()]
    options: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    for first in range(0, len(places), 1024):
        part = places[first : first + 1024]
        x = np.full((len(part), WINDOW), BLANK, np.int64)
        for row, (i, at) in enumerate(part):
            piece = texts[i][at : at + WINDOW]
            x[row, : len(piece)] = piece
        found, odds = tagger.decode(x)
        for row in np.flatnonzero(found.any(axis=1)):
            i, at = part[row]
            line, sure = found[row], odds[row]
            begins = np.flatnonzero((line > 0) & ((line % 2 == 1) | (np.concatenate(([0], line[:-1])) == 0)))
            for start in begins:
                end = start + 1
                while end < WINDOW and line[end] and line[end] % 2 == 0:
                    end += 1
                end = min(end, len(texts[i]) - at)
                cut = (start == 0 and at > 0) or (end == WINDOW and at + WINDOW < len(texts[i]))
                seen = texts[i][at + start : at + end]
                clue = ((seen >= 16) & (seen <= 25)) | (seen == 32)
                if not cut and clue.any() and sure[start:end].mean() >= SURE:
                    options[i].append((at + int(start), at + int(end), (int(line[start]) - 1) // 2, float(sure[start:end].sum())))
    return [_best_apart(o) if o else [] for o in options]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; spans that overlap are replaced together."""
    parts, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join(parts) + text[last:]


class Finder:
    """Finds personal data in the texts of a batch."""

    CLUE = np.isin(ta.BYTES, [*range(48, 58), 64])

    def __init__(self, params: dict[str, np.ndarray]):
        self.tagger = CharTagger(OTHER + 1, 1 + 2 * len(KINDS), params)

    def search(self, column: pa.Array) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
        """``(row, text, pattern spans, all spans)`` for texts that have a digit or an @; no other text has a span."""
        raw = ta.read_texts(column)
        rows = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(self.CLUE[raw.data])))[raw.bounds])).tolist()
        texts = [column[i].as_py() for i in rows]
        for i, text, more in zip(rows, texts, tagger_spans(self.tagger, [symbols(t) for t in texts])):
            strict = pattern_spans(text)
            taken = np.zeros(len(text) + 1, bool)
            for _, start, end in strict:
                taken[start:end] = True
            yield i, text, strict, strict + [s for s in more if not taken[s.start : s.end].any()]


def find_personal_data(docs: DataFrame, **bounds: int) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, pattern matches per kind, their digest, and all spans.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) of pattern and tagger spans by kind and start;
    ``base_sha256`` is the digest of the pattern spans alone, written likewise. The tagger never removes or overlaps a
    pattern span. Null and empty texts have no spans. Repeated rows get equal results; an empty table gives an empty
    result; other columns of ``docs`` are ignored.
    """
    params = docs.sparkSession.sparkContext.broadcast(fit_tagger(docs, **bounds).params)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(params.value)
        for batch in ta.slices(batches):
            counts = np.zeros((len(KINDS), batch.num_rows), np.int64)
            base, spans = [""] * batch.num_rows, [""] * batch.num_rows
            for i, _, strict, every in finder.search(batch.column("text")):
                for span in strict:
                    counts[span.kind, i] += 1
                base[i], spans[i] = _written(strict), _written(every)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), **{f"n_{k}": pa.array(c) for k, c in zip(KINDS, counts)},
                "base_sha256": pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base]), "spans": pa.array(spans),
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + "".join(f"n_{k} bigint, " for k in KINDS) + "base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def mask_personal_data(docs: DataFrame, **bounds: int) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; all other columns and rows stay as they are."""
    params = docs.sparkSession.sparkContext.broadcast(fit_tagger(docs, **bounds).params)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(params.value)
        for batch in ta.slices(batches):
            at = batch.schema.get_field_index("text")
            column = batch.column(at)
            changed = {i: masked(text, every) for i, text, _, every in finder.search(column) if every}
            if changed:
                texts = column.to_pylist()
                for i, text in changed.items():
                    texts[i] = text
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, column.type))
            yield batch

    return docs.mapInArrow(mask, docs.schema)
