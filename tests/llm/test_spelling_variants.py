import random
from collections import Counter

import pytest

from seglab.llm.fm_index import within_one_error
from seglab.llm.spelling_variants import near_words, spelling_variants, stretches


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    random.seed(4)
    return sorted({"".join(random.choices("abß", k=random.randint(3, 8))) for _ in range(300)} | {"aaa", "a" * 40, "a" * 41})


def test_index_finds_all_words_within_one_error(words):
    queries = [*words, "zzz", "abz", "a" * 39]
    found = {pair for forwards in (True, False) for pair in zip(*(x.tolist() for x in within_one_error(words, queries, forwards)))}
    assert found == {(i, j) for i, q in enumerate(queries) for j, w in enumerate(words) if one_apart(q, w)}


@pytest.mark.parametrize("shard_words", [7, 100_000])
def test_near_words_don_t_depend_on_the_shards(spark, words, shard_words):
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
    found = near_words(table, shard_words).collect()
    assert Counter((r.word, r.near) for r in found) == Counter((a, b) for a in words for b in words if one_apart(a, b))
    assert all(r.near_n == words.index(r.near) for r in found)


def test_forms_and_roots(make_docs, odd_docs):
    counts = {"gardener": 125, "gardner": 25, "gardnr": 5, "Gardnerr": 5, "häuser": 6, "hauser": 6, "banana": 4, "bananas": 30, "short": 50}
    text = " ".join(f"{word}1" * n for word, n in counts.items())
    found = {r.word: tuple(r)[1:] for r in spelling_variants(make_docs([(1, text), (2, None), (3, ""), (4, "42 !")])).collect()}
    assert found == {
        "gardener": (None, "gardener", 125, 1, None), "gardner": ("gardener", "gardener", 25, 3, 125),
        "gardnr": ("gardner", "gardener", 5, 1, 25), "gardnerr": ("gardner", "gardener", 5, 1, 25),
        "häuser": (None, "häuser", 6, 1, None), "hauser": (None, "hauser", 6, 1, None), "bananas": (None, "bananas", 30, 0, None),
    }
    assert spelling_variants(odd_docs).count() == 0 and spelling_variants(odd_docs.limit(0)).count() == 0


def test_stretches_never_cut_a_word():
    text = "ab, cdefgh ij" * 50
    parts = list(stretches(text, 7))
    assert "".join(parts) == text and all(not (a[-1].isalpha() and b[0].isalpha()) for a, b in zip(parts, parts[1:]))
