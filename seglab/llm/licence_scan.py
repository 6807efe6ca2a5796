"""Finding licence notices by comparing passages with templates.

Passages and templates are reduced to their lower-case words; their likeness is the Dice coefficient of their sets of word
pairs. A passage is a line, a paragraph, or a window of as many words as a template has, wherever it begins. Bounds spare most
comparisons and lose nothing: a passage with too few of a template's word pairs can't reach the threshold, and neither can
one whose size is too far from the template's. Templates are notices and the whole texts in the folder ``licences``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seglab.llm import text_arrays as ta

#: Notices, file headers and the beginnings of whole texts, by SPDX-like name.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the'
        " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation the'
        " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later"
        " version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License v2.0.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later"
        " version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)"
        " any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "ISC": ("Released under the ISC License.", "Licensed under the ISC License."),
    "CC0-1.0": ("Licensed under CC0 1.0 Universal.", "This work is dedicated to the public domain under CC0 1.0."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.", "Released under the Unlicense."),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
}
IN_WORD = (ta.BYTES >= 128) | ((ta.BYTES >= 48) & (ta.BYTES < 58)) | ((ta.BYTES | 32 >= 97) & (ta.BYTES | 32 <= 122))


class Found(NamedTuple):
    """A passage of text number ``text`` that a template matches, in bytes of the batch."""

    text: int
    licence: str
    start: int
    end: int
    likeness: float
    whole: bool = False


def _pairs(texts: ta.Texts) -> tuple[ta.Spans, np.ndarray]:
    """Words and, for each word but the last, the key of it and the next."""
    spans = ta.cut(texts, IN_WORD[texts.data])
    key = ta.keys(texts, spans.start, spans.end)
    return spans, ta.mix(key[:-1] * ta.FACTOR + key[1:])


class Template(NamedTuple):
    """``pairs`` are the distinct word pairs, ``length`` counts all of them; ``whole`` marks whole licence texts."""

    licence: str
    pairs: np.ndarray
    length: int
    whole: bool


def _templates() -> list[Template]:
    texts = [(name, text, False) for name, notices in TEMPLATES.items() for text in notices]
    folder = files("seglab.llm") / "licences"
    texts += [(f.name.removesuffix(".txt"), f.read_text("utf-8"), True) for f in sorted(folder.iterdir(), key=lambda f: f.name)]
    found = []
    for name, text, whole in texts:
        pairs = _pairs(ta.read_texts(pa.array([text])))[1]
        found.append(Template(name, np.unique(pairs), len(pairs), whole))
    return found


def _distinct(pairs: np.ndarray, counted: np.ndarray, length: int) -> np.ndarray:
    """For each place, how many different ``counted`` pairs the next ``length`` pairs hold."""
    n = len(pairs)
    total = np.concatenate(([0], np.cumsum(counted)))
    # A repeat counts once less in every window that also holds the same pair's place before it.
    order = np.argsort(pairs, kind="stable")
    same = pairs[order[1:]] == pairs[order[:-1]]
    before, after = order[:-1][same], order[1:][same]
    near = (after - before < length) & counted[after]
    change = np.bincount(np.maximum(after[near] - length + 1, 0), minlength=n + 1) - np.bincount(before[near] + 1, minlength=n + 1)
    return total[np.minimum(np.arange(n) + length, n)] - total[:-1] - np.cumsum(change)[:n]


class LicenceFinder:
    def __init__(self, threshold: float):
        self.threshold = threshold
        self.every = _templates()
        self.templates = [(t.licence, t.pairs) for t in self.every if not t.whole]
        self.known = np.unique(np.concatenate([t.pairs for t in self.every]))
        self.member = np.stack([np.isin(self.known, t.pairs, assume_unique=True) for t in self.every])
        self.in_notice = self.member[[not t.whole for t in self.every]].any(axis=0)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known & np.uint64(0xFFFFF)] = True
        # A passage no smaller than threshold / (2 - threshold) of the template must hold that share of its pairs.
        self.share = threshold / (2 - threshold)
        self.least = min(len(pairs) for _, pairs in self.templates) * self.share

    def _windows(self, spans: ta.Spans, pairs: np.ndarray, at: np.ndarray, place: np.ndarray, text_of: np.ndarray) -> Iterator[Found]:
        """Windows of each template's length that reach the threshold, the best first where they overlap."""
        for template, member in zip(self.every, self.member):
            hits = at[member[place]]
            ends = np.minimum(hits + template.length, spans.first[text_of[hits] + 1] - 1)
            many = np.searchsorted(hits, ends) - np.arange(len(hits)) >= len(template.pairs) * self.share
            for text in np.unique(text_of[hits[many]]):
                first, last = spans.first[text], spans.first[text + 1] - 1
                own = pairs[first:last]
                shared = _distinct(own, np.isin(own, template.pairs), template.length)
                likeness = 2 * shared / (_distinct(own, np.ones(len(own), bool), template.length) + len(template.pairs))
                while likeness[i := int(np.argmax(likeness))] >= self.threshold:
                    end = min(i + template.length, len(own))
                    yield Found(
                        int(text), template.licence, int(spans.start[first + i]), int(spans.end[first + end]), float(likeness[i]), template.whole
                    )
                    likeness[max(0, i - template.length + 1) : end] = 0.0

    def _best(self, pairs: np.ndarray) -> tuple[float, str]:
        best = (0.0, "")
        for name, template in self.templates:
            small, large = sorted((len(pairs), len(template)))
            if 2 * small >= self.threshold * (small + large):
                shared = np.count_nonzero(np.isin(template, pairs, assume_unique=True))
                best = max(best, (2 * shared / (small + large), name))
        return best

    def find(self, texts: ta.Texts) -> list[Found]:
        spans, pairs = _pairs(texts)
        if not len(pairs):
            return []
        text_of = np.repeat(np.arange(len(texts)), np.diff(spans.first))
        at = np.flatnonzero(self.maybe[pairs & np.uint64(0xFFFFF)] & (text_of[1:] == text_of[:-1]))
        place = np.minimum(np.searchsorted(self.known, pairs[at]), len(self.known) - 1)
        real = self.known[place] == pairs[at]
        at, place = at[real], place[real]
        line = np.searchsorted(np.flatnonzero(texts.data == 10), spans.start) + text_of  # a new text is a new line, too
        gap = np.concatenate(([0], (np.diff(line) > 1) | (np.diff(text_of) > 0)))
        found = list(self._windows(spans, pairs, at, place, text_of))
        at = at[self.in_notice[place]]
        for part in (line, np.cumsum(gap)):
            inside = at[part[at] == part[at + 1]]
            number, hits = np.unique(part[inside], return_counts=True)
            for p in number[hits >= self.least]:
                a, b = np.searchsorted(part, (p, p + 1))
                likeness, name = self._best(np.unique(pairs[a : b - 1]))
                if likeness >= self.threshold:
                    found.append(Found(int(text_of[a]), name, int(spans.start[a]), int(spans.end[b - 1]), likeness))
        kept: list[Found] = []
        for f in sorted(found, key=lambda f: (f.text, not f.whole, -f.likeness, f.start - f.end, f.start)):
            same_text = itertools.takewhile(lambda k: k.text == f.text, reversed(kept))
            if all(f.end <= k.start or k.end <= f.start for k in same_text):  # a notice counts once, and so does a whole text with the notices in it
                kept.append(f)
        return kept


def scan_licences(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_notices, licences, likeness``.

    ``n_notices`` counts the passages that reach ``threshold`` with some template, ``licences`` names the templates' licences
    in order, once each and joined by commas, and ``likeness`` is the best coefficient, 0 if none is reached. Null and empty
    texts have no notices. Repeated rows get equal results; an empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenceFinder(threshold)
        for batch in ta.slices(batches):
            names: list[set[str]] = [set() for _ in range(batch.num_rows)]
            n, best = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for f in finder.find(ta.read_texts(batch.column("text"))):
                names[f.text].add(f.licence)
                n[f.text] += 1
                best[f.text] = max(best[f.text], f.likeness)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_notices": n, "licences": pa.array([",".join(sorted(x)) for x in names]), "likeness": best,
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_notices bigint, licences string, likeness double")
