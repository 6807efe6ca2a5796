import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest

from seglab.llm import maxent_lm
from seglab.llm.char_tagger import CharTagger
from seglab.llm.licence_scan import TEMPLATES, scan_licences
from seglab.llm.maxent_lm import score_texts
from seglab.llm.personal_data import (
    WINDOW, Span, find_personal_data, fit_tagger, mask_personal_data, masked, passes_luhn, pattern_spans, symbols,
)


def test_licences_are_found_in_lines_and_paragraphs(make_docs):
    mit = TEMPLATES["MIT"][2]
    wrapped = mit[:90] + "\n" + mit[90:200] + "\n" + mit[200:]
    rows = [
        (1, "some prose\nLicensed under CC BY-NC 4.0."), (2, f"Title\n\n{wrapped}\n\nmore words follow here"), (3, "LICENSED*** under$$$ the Apache license, version 2.0!!"),
        (4, "you may not use the version of this under the terms"), (5, None), (6, "Released under the MIT License.\nLicensed under CC BY 4.0."),
    ]
    found = {r.doc_id: (r.licences, r.n_notices) for r in scan_licences(make_docs(rows)).collect()}
    assert found == {1: ("CC-BY-NC-4.0", 1), 2: ("MIT", 1), 3: ("Apache-2.0", 1), 4: ("", 0), 5: ("", 0), 6: ("CC-BY-4.0,MIT", 2)}


def test_licences_are_found_inside_lines_and_as_whole_texts(make_docs):
    header = "// " + TEMPLATES["GPL-2.0"][2].replace(" modify", "\n// modify").replace(" either", "\n// either")
    whole = {f.name.removesuffix(".txt"): f.read_text() for f in (files("seglab.llm") / "licences").iterdir()}
    rows = [
        (1, "Copyright 2020 Acme Corp. Released under the MIT License. All rights reserved."),
        (2, "This work is licensed under the GNU General Public License, version 2."),
        (3, f"{header}\nint main(void) {{ return 0; }}\nint other(int a) {{ return a + 1; }}\n" + "int more;\n" * 50),
        (4, "Some words before. " * 9 + " ".join(whole["Apache-2.0"].split()) + " And some words after." * 9),
        (5, "Our text is Licensed under CC BY-NC-SA 4.0. as are its pictures, and Released under the ISC License. is the code"),
    ]
    rows += [(10 + i, f"Preface\n\n{text}") for i, text in enumerate(whole.values())]
    found = {r.doc_id: (r.licences, r.n_notices) for r in scan_licences(make_docs(rows)).collect()}
    expected = {1: ("MIT", 1), 2: ("GPL-2.0", 1), 3: ("GPL-2.0", 1), 4: ("Apache-2.0", 1), 5: ("CC-BY-NC-SA-4.0,ISC", 2)}
    assert found == expected | {10 + i: (name, 1) for i, name in enumerate(whole)}


def test_odd_rows_of_the_licence_scan(odd_docs):
    assert scan_licences(odd_docs).where("n_notices = 0").count() == odd_docs.count()
    assert scan_licences(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_language_model_scores(make_docs, frequent):
    rng = random.Random(8)
    tongues = [[a + b for a in ("ka", "ti", "ro", "me") for b in ("len", "sus", "dor")], [a + b for a in ("wu", "shi", "pe") for b in ("ong", "ang", "ik")]]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=30)).title() + (f" rare{i}" if i % 5 else "")) for i in range(300)] + [(300, None), (301, "")]
    words = {i: (t or "").lower().split() + [None] for i, t in rows}
    trains = {i: zlib.crc32(str(i).encode()) % 10 != 0 for i in words}
    count = Counter(w for i, ws in words.items() if trains[i] for w in ws)
    total, kinds = sum(count.values()), len(count)
    found = score_texts(make_docs(rows), frequent=frequent).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(expected)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not trains[r.doc_id], len(words[r.doc_id]), sum(count[w] > 0 for w in words[r.doc_id]), total)
    held = [r for r in found if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_learns_which_word_follows_which(make_docs):
    # Both endings are alike, so the words share a class; only their neighbours tell them apart.
    rng = random.Random(5)
    pairs = [("new", "cork"), ("old", "fork"), ("red", "pork"), ("big", "work")]
    rows = [(i, " ".join(" ".join(rng.choice(pairs)) for _ in range(20))) for i in range(200)]
    held = [i for i in range(1000, 1200) if zlib.crc32(str(i).encode()) % 10 == 0][:4]
    rows += [(held[0], "new cork"), (held[1], "old cork"), (held[2], "red work"), (held[3], "big work")]
    score = {r.doc_id: r.score for r in score_texts(make_docs(rows)).where("doc_id >= 1000").collect()}
    assert score[held[0]] > score[held[1]] + 0.7 and score[held[3]] > score[held[2]] + 0.7


def test_softmax_of_the_language_model_sums_to_one_and_follows_its_counts():
    # Outcome 3 follows context 8 nine times in ten, outcome 5 follows context 16 always.
    key, n = [k * maxent_lm.CLASSES + c for k, c in ((8, 3), (8, 4), (16, 5))], [900, 100, 1000]
    weights = maxent_lm.fit(lambda w: maxent_lm.feature_sums(w, np.array(key), np.array(n)), 60)
    chances = np.exp(maxent_lm.log_softmax(weights, np.array([8, 16, 24])))
    assert chances.sum(axis=1) == pytest.approx(1)
    assert chances[0, 3] == pytest.approx(0.9, abs=0.02) and chances[1, 5] > 0.97


def test_training_classes_over_many_partitions_takes_bounded_memory(spark, monkeypatch):
    counts = spark.range(20_000).selectExpr(f"id * 7919 % {maxent_lm.CLASSES * maxent_lm.CONTEXTS} * {maxent_lm.GROUPS} AS key", "id % 9 + 1 AS n")
    monkeypatch.setattr(maxent_lm, "staged", lambda df, purpose: df.repartition(40).cache())
    tracemalloc.start()
    weights = maxent_lm.train_classes(counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The same counts in one place.
    key, n = (np.array(c) for c in zip(*counts.collect()))
    key = key // maxent_lm.GROUPS % maxent_lm.CONTEXTS * maxent_lm.CLASSES + key // (maxent_lm.GROUPS * maxent_lm.CONTEXTS)
    assert weights == pytest.approx(maxent_lm.fit(lambda w: maxent_lm.feature_sums(w, key, n)), abs=1e-4)
    assert peak < 60_000_000, peak


def test_counting_many_different_words_takes_bounded_memory():
    # Made-up words, nearly all of them different, each in two of the texts.
    rng = random.Random(3)
    texts = [pa.record_batch({"text": [rng.randbytes(600_000).hex(" ", 6)]}) for _ in range(20)] * 2
    n_words = n_tokens = 0
    tracemalloc.start()
    for counts in maxent_lm._count(iter(texts)):
        n, of_word = counts.column("n").to_numpy(), counts.column("cell").to_numpy() >= 0
        n_words, n_tokens = n_words + n[of_word].sum(), n_tokens + n[~of_word].sum()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n_words, n_tokens) == (4_000_000, 4_000_040)
    assert peak < 250_000_000, peak


def test_counts_of_tokens_are_dealt_out_before_they_are_added_up(make_docs):
    counts = maxent_lm.token_counts(make_docs([(1, "a b a"), (2, "A b"), (3, None)]))
    n = {of_word: sorted(r.n for r in counts.where(f"(cell >= 0) = {of_word}").collect()) for of_word in (True, False)}
    assert n[True] == [2, 3] and sum(n[False]) == 8  # three ends besides the words
    # The tasks that read the texts keep no second table of counts.
    added, read = counts._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "HashAggregate" in added and "HashAggregate" not in read


def test_odd_rows_of_the_language_model(odd_docs):
    assert score_texts(odd_docs).where("score <= 0 AND base_score <= 0").count() == odd_docs.count()
    assert score_texts(odd_docs.limit(0)).count() == 0


def plain_spans(text):
    """The patterns as they are stated, without regard to speed."""
    found = [Span(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [Span(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    size = lambda m: len(re.findall("[0-9]", m[0]))
    found += [Span(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= size(m) <= 19 and passes_luhn(re.sub("[^0-9]", "", m[0]))]
    return found + [Span(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= size(m) <= 15]


def test_patterns_match_their_statement():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.1 2-0+(5", k=rng.randrange(45)))
        assert pattern_spans(text) == plain_spans(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_personal_data_is_found_and_masked(make_docs):
    # Made-up contact data for the test.
    rows = [(1, "mail jo.doe@mail.example.com or +1 (017) 555-7713 now"), (2, "card 4111 1111 1111 1111, host 10.0.0.255"), (3, "version 2.0 of 2024-05-06, page 12"), (4, None)]
    found = {r.doc_id: r for r in find_personal_data(make_docs(rows)).collect()}
    assert found[1].spans == "email:5:28,phone:32:49" and found[2].spans == "ip:31:41,card:5:24"
    assert found[3].spans == found[4].spans == ""
    docs = make_docs(rows)
    clean = mask_personal_data(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "mail [email] or [phone] now", 2: "card [card], host [ip]", 3: rows[2][1], 4: None}
    assert masked("abcdef", [Span(0, 1, 4), Span(3, 2, 5)]) == "a[email]f"


def test_the_tagger_learns_from_all_of_a_long_document(make_docs, monkeypatch):
    seen = []
    monkeypatch.setattr(CharTagger, "fit", lambda self, x, y: seen.append(x))
    text = "page 1 of many " * 1_000 + "~" * WINDOW + " 7"
    fit_tagger(make_docs([(1, text)]))
    end = symbols(text)[-WINDOW:]
    assert (seen[0] == end).all(axis=1).any()


def test_odd_rows_of_personal_data(odd_docs):
    assert find_personal_data(odd_docs).where("spans = ''").count() == odd_docs.count()
    assert find_personal_data(odd_docs.limit(0)).count() == 0
