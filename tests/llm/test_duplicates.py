import hashlib
import random

import pytest
from pyspark.sql import functions as F

from seglab.llm.components import connected_components
from seglab.llm.exact_dedup import exact_groups, rows_with_digests
from seglab.llm.minhash_dedup import near_duplicates
from seglab.llm.tables import keep_one_of_each


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_equal_texts_keep_the_largest_id(make_docs):
    found = rows_of(exact_groups(make_docs([(1, "Ab c"), (2, "aB C"), (3, "ab  c"), (4, None), (5, ""), (6, "É"), (7, "é")])))
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True), 7: (7, 1, True),
    }
    assert found[1].digest == hashlib.sha256(b"ab c").hexdigest()


def test_texts_that_share_a_digest_are_told_apart(make_docs):
    docs = make_docs([(1, "aa"), (2, "bb"), (3, "aa"), (4, "c"), (5, "bb"), (6, "dddd")])
    found = rows_of(exact_groups(docs, digest=lambda text: F.length(text).cast("string")))
    assert {i: (r.keep_id, r.group_size) for i, r in found.items()} == {1: (3, 2), 3: (3, 2), 2: (5, 2), 5: (5, 2), 4: (4, 1), 6: (6, 1)}


def test_small_batches_give_the_same_groups(make_docs, spark):
    docs = make_docs([(i, f"text {i % 7}") for i in range(60)]).repartition(5)
    one, many = (sorted(tuple(r) for r in exact_groups(docs, files_per_batch=n).select("doc_id", "keep_id", "group_size").collect()) for n in (None, 1))
    assert one == many and {r[1] for r in one} == {53, 54, 55, 56, 57, 58, 59}


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(text, 1, 1)])
def test_exact_groups_equal_brute_force_over_several_deliveries(make_docs, scratch, digest):
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices("aAbÉé ", k=rng.randrange(4))) or None) for i in rng.sample(range(400), 240)]
    seen = {}
    for at in range(0, 240, 80):
        part = rows[at : at + 80]
        for i, text in part:
            seen.setdefault((text or "").replace("A", "a"), []).append(i)
        found = exact_groups(make_docs(part), **({"digest": digest} if digest else {}), state_folder=f"{scratch}/seen").collect()
        groups = {i: seen[(text or "").replace("A", "a")] for i, text in part}
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {i: (max(g), len(g), i == max(g)) for i, g in groups.items()}


def test_a_row_delivered_again_is_a_copy(make_docs, scratch):
    kept = [[r.kept for r in exact_groups(make_docs([(1, "same")]), state_folder=scratch + "/seen").collect()] for _ in range(2)]
    assert kept == [[True], [False]]


def test_bitmaps_pass_all_repeated_digests_and_few_others(spark):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"), "id")
    passed = {r.id for r in rows_with_digests(rows, rows.where("id < 5000").select("digest")).collect()}
    assert set(range(5_000)) <= passed and len(passed) < 7_000
    assert rows_with_digests(rows, rows.limit(0).select("digest")).count() == 0


def test_odd_rows_of_exact_dedup(odd_docs):
    found = exact_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert sorted(r.keep_id for r in found if r.doc_id == 5) == [6, 6]
    assert all(sum(r.kept for r in found if r.digest == d) == 1 for d in {r.digest for r in found})
    assert exact_groups(odd_docs.limit(0)).count() == 0


def reference_components(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    return {i: (len(sets[i]), part[i]) for i in sets}


def test_near_duplicates_equal_brute_force(make_docs):
    random.seed(5)
    rows, words = [], [f"w{i}" for i in range(400)]
    for _ in range(12):
        base = random.choices(words, k=random.choice((4, 30, 90)))
        for _ in range(random.choice((1, 2, 9))):
            text = base[:]
            for _ in range(random.randrange(0, 8)):
                text[random.randrange(len(text))] = random.choice(words)
            rows.append((len(rows), " ".join(text)))
    found = near_duplicates(make_docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == reference_components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows_of_near_duplicates(odd_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    parts = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert parts[1] == (0, 1) and parts[3] == (0, 3) and parts[4] == (1, 4) and parts[6] == (2, 5) and parts[8] == (3, 8)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(20, 45)] + [(3, 3), (7, 5), (5, 7), (9, 7), (9, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 20 for i in range(20, 46)} | {1: 1, 5: 1, 7: 1, 9: 1}


@pytest.mark.parametrize("groups", [exact_groups, near_duplicates])
def test_one_row_of_each_text_stays_whatever_its_id(make_docs, groups):
    rows = [(None, "no id at all but words"), (7, "first text under seven"), (7, "second one shares its id"), (8, "a fourth text of words")]
    docs = make_docs([*rows, (9, "A fourth text of words"), (8, "a fourth text of words")]).withColumn("row_key", F.lit(1))
    kept = keep_one_of_each(docs, groups)
    assert kept.columns == docs.columns
    assert sorted(r.text.lower() for r in kept.collect()) == sorted(text for _, text in rows)
