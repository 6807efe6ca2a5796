import random

import numpy as np

from seglab.llm.quality_rules import score_quality, text_measures
from seglab.llm.toxicity import INSULTS, label_model, lexicon_votes, score_toxicity, without_toxic

WORDS = [a + b for a in ("the", "of", "in", "lo", "mar", "ten", "sil") for b in ("", "na", "der", "ket", "po", "vil")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


def test_text_measures_by_hand(make_docs):
    text = "one two three\none two three\n\n# four |\none two three"
    row = text_measures(make_docs([(1, text)])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (12, 39, 2, 2, 9)
    row = text_measures(make_docs([(1, "a a a a a")])).first()
    assert (row.n_repeat_words, row.n_kinds) == (5, 1)


def test_quality_separates_junk_from_prose(make_docs):
    rng = random.Random(3)
    rows = [(i, prose(rng, 200)) for i in range(150)]
    rows += [(i, " ".join(w + "$$$" for w in prose(rng, 150).split())) for i in range(150, 160)]
    rows += [(i, prose(rng, 150).upper().replace(" ", "!! ")) for i in range(160, 170)]
    rows += [(i, prose(rng, 20)) for i in range(170, 175)]
    found = {r.doc_id: r for r in score_quality(make_docs(rows)).collect()}
    assert all(found[i].kept for i in range(150))
    assert not any(found[i].kept for i in range(150, 175))
    assert [found[i].base_failed for i in (0, 155, 172)] == [False, False, True]


def test_one_objection_does_not_reject_clean_documents(make_docs):
    rng = random.Random(6)
    rows = [(i, prose(rng, 120)) for i in range(240)]
    rows += [(i, prose(rng, 120).upper()) for i in range(240, 256)]
    rows += [(i, prose(rng, 120) + "\n" + "*" * 80) for i in range(256, 264)]
    rows += [(i, " ".join(w + "###" for w in prose(rng, 120).split())) for i in range(264, 280)]
    found = {r.doc_id: r.kept for r in score_quality(make_docs(rows)).collect()}
    assert [i for i in found if not found[i]] == list(range(264, 280))


def test_odd_rows_of_quality(odd_docs):
    found = score_quality(odd_docs)
    assert found.count() == odd_docs.count() and found.where("kept").count() == 0
    assert score_quality(odd_docs.limit(0)).count() == 0


def test_label_model_recovers_classes_despite_copied_voters():
    rng = np.random.default_rng(2)
    true = rng.random(3_000) < 0.2
    good = [np.where(rng.random(3_000) < 0.9, true, ~true) for _ in range(4)]
    poor = rng.random(3_000) < 0.3
    posterior = label_model(np.stack(good + [poor] * 5, axis=1).astype(int))
    assert ((posterior > 0.5) == true).mean() > 0.95


def test_toxicity_on_held_out_rows(make_docs, spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        words = prose(rng, 60).split()
        if toxic:
            words[rng.randrange(60)] = rng.choice(("zorgle", "zorgling", INSULTS[i % 8].title() + "!"))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    found = score_toxicity(make_docs(rows), spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 600 and len(held) > 60
    assert sum(r.predicted == (r.doc_id % 6 == 0) for r in held) / len(held) > 0.97


def test_voters_correct_wrong_labels_and_spare_documents_with_chance_finds():
    rng = np.random.default_rng(8)
    toxic = rng.random(4_000) < 0.1
    telling = (rng.random((4_000, 60)) < np.where(toxic, 0.15, 0.001)[:, None])
    by_chance = (rng.random((4_000, 300)) < np.where(toxic, 0.02, 0.0015)[:, None])
    row, column = np.nonzero(np.hstack([telling, by_chance]))
    flipped = rng.random(4_000) < 0.1
    for wrong in (flipped, np.zeros(4_000, bool)):
        labels = toxic ^ wrong
        posterior = label_model(np.hstack([labels[:, None], lexicon_votes(row, column, labels, 360)]).astype(int), n_trusted=1) > 0.5
        assert (posterior == toxic).mean() > 0.98
    assert (posterior & ~toxic).sum() < 10


def test_odd_rows_and_missing_labels(odd_docs, spark):
    labels = spark.createDataFrame([(1, 1), (4, None), (None, 1)], "doc_id bigint, toxic int")
    found = score_toxicity(odd_docs, labels).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    none = labels.limit(0)
    assert score_toxicity(odd_docs.limit(0), none).count() == 0
    rude = odd_docs.limit(1).selectExpr("99L AS doc_id", "'You idiot' AS text", *(c for c in odd_docs.columns[2:]))
    kept = without_toxic(odd_docs.unionByName(rude), none)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
