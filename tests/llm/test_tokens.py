import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from seglab.llm.packing import Bm25Index, fill_windows, pack
from seglab.llm.sentencepiece_codec import codec, decode_documents, encode_documents, model_bytes
from seglab.llm.token_counts import apply_edits, count_tokens
from seglab.llm.unit_tokens import encoder, tokenizer_json

ALPHABET = ["a", "b", "e", "th", "in", "Er", " ", "  ", "\n", "\t", "'", "'s", ".", ",", "!", "1", "20", "é", "́", "—", "<|endoftext|>", "|", "\r", "▁"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_json())


def random_texts(n, seed=1):
    rng = random.Random(seed)
    return [None, ""] + ["".join(rng.choices(ALPHABET, k=rng.randrange(1, 40))) for _ in range(n)]


def test_units_give_the_tokenizer_s_ids(tokenizer):
    texts = random_texts(3_000)
    found = encoder(tokenizer_json()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found.ids[found.bounds[i] : found.bounds[i + 1]].tolist() == expected, repr(text)


def test_words_of_every_latin_letter_give_the_tokenizer_s_ids(tokenizer):
    rng = random.Random(4)
    letters = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(0xC0, 0x100))]
    texts = letters + ["".join(rng.choices(letters, k=rng.randrange(2, 12))) for _ in range(3_000)]
    found = encoder(tokenizer_json()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert found.ids[found.bounds[i] : found.bounds[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_shared_prefixes_give_the_model_s_pieces():
    texts = random_texts(3_000, seed=2)
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    found = codec(model_bytes()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert found.ids[found.bounds[i] : found.bounds[i + 1]].tolist() == library.encode(text or ""), repr(text)


def test_decoding_restores_texts(odd_docs):
    back = decode_documents(encode_documents(odd_docs))
    assert sorted((r.doc_id or 0, r.text) for r in back.collect()) == sorted((r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    assert decode_documents(encode_documents(odd_docs.limit(0))).count() == 0


def check_packing(docs, tokenizer, **options):
    pieces = pack(docs, **options).collect()
    texts = {(r.doc_id, len(ids)): ids for r in docs.collect() for ids in [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]]}
    at = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == at.get(p.sequence_id, 0) and p.length > 0
        at[p.sequence_id] = p.offset + p.length
        ids = texts[p.doc_id, p.doc_tokens][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert max(at.values()) <= options.get("window", 4096)
    assert sum(p.length for p in pieces) == sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    return pieces, at


def test_packing_covers_every_token_once(odd_docs, tokenizer):
    _, filled = check_packing(odd_docs, tokenizer)
    assert sum(n < 4096 for n in filled.values()) <= 1
    check_packing(odd_docs, tokenizer, window=64, shard_bytes=30_000)
    assert pack(odd_docs.limit(0)).count() == 0


def test_windows_hold_lexical_neighbours(make_docs, tokenizer):
    rng = random.Random(6)
    topics = [[f"{t}{w}" for w in ("lor", "mip", "sna", "tok", "vel", "wun", "zib", "qua")] for t in ("ar", "be", "co", "du")]
    docs = make_docs((i, " ".join(rng.choices(topics[i % 4], k=20))) for i in range(80))
    pieces, _ = check_packing(docs, tokenizer, window=256)
    topics_in = {}
    for p in pieces:
        topics_in.setdefault(p.sequence_id, []).append(p.doc_id % 4)
    same = sum(max(map(x.count, set(x))) for x in topics_in.values()) / len(pieces)
    assert same > 0.75


def test_neighbours_are_found_across_the_whole_corpus(make_docs, tokenizer):
    """Sixty subjects in about sixty shards: by chance, a shard would hold one document of each."""
    rng = random.Random(9)
    common = [f"the{w}" for w in "abcdefgh"]
    subjects = [[f"{a}{b}{w}" for w in ("lor", "mip", "sna", "tok", "vel", "wun", "zib", "qua")] for a in "bcdfghjklm" for b in "aeiouy"]
    docs = make_docs((i, " ".join(rng.choices(subjects[i % 60], k=20) + rng.choices(common, k=20))) for i in range(3600)).repartition(6)
    pieces, _ = check_packing(docs, tokenizer, window=1024, shard_bytes=11_000)
    assert len({p.sequence_id >> 32 for p in pieces}) > 30
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append(p.doc_id % 60)
    shares = [max(map(w.count, set(w))) / len(w) for w in windows.values()]
    assert sum(shares) / len(shares) > 0.75


def test_many_short_documents_are_each_placed_once():
    terms = [np.array([i % 50], np.uint64) for i in range(20_000)]
    pieces = list(fill_windows(np.full(20_000, 3), terms, [np.ones(1, np.int64)] * 20_000, 4096))
    assert sum(p[2] for p in pieces) == 60_000 and len({p[0] for p in pieces}) == 20_000
    assert pieces[-1][3] == 14 and all(p[0] % 50 == 0 for p in pieces[:400])


def test_rankings_get_cheaper_as_documents_are_used_and_stay_the_same():
    rng = np.random.default_rng(7)
    terms = [np.unique(rng.integers(0, 300, 20)).astype(np.uint64) for _ in range(400)]
    counts = [rng.integers(1, 4, len(t)) for t in terms]
    whole, shrunk = Bm25Index(terms, counts), Bm25Index(terms, counts)
    expected, entries = list(whole.ranking(5, np.ones(400, bool))), len(shrunk.doc)
    unused = rng.random(400) < 0.5
    assert len(expected) > 64 and list(shrunk.ranking(5, unused)) == [d for d in expected if unused[d]]
    assert len(shrunk.doc) < 0.6 * entries


def test_counts_follow_edits(make_docs, spark, tokenizer):
    rng = random.Random(9)
    texts = {i: "".join(rng.choices(ALPHABET, k=rng.choice((0, 5, 900)))) for i in range(60)} | {60: None}
    edits, edited = [], {}
    for i, text in texts.items():
        new, limit = text or "", len(text or "")
        for start in sorted(rng.sample(range(0, 2_000), 4), reverse=True):
            end, put = start + rng.choice((0, 3, 700)), "".join(rng.choices(ALPHABET, k=rng.randrange(3)))
            edits.append((i, start, end, put))
            start = min(start, limit)
            new, limit = new[:start] + put + new[max(start, min(end, limit)) :], start
        edited[i] = new
    docs = make_docs(texts.items())
    found = apply_edits(docs, count_tokens(docs), spark.createDataFrame(edits, "doc_id bigint, start int, end int, new string")).collect()
    size = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    assert len(found) == 61
    for r in found:
        assert (r.tokens_before, r.n_tokens, r.n_bytes) == (size(texts[r.doc_id]), size(edited[r.doc_id]), len(edited[r.doc_id].encode()))


def test_odd_rows_of_counts(odd_docs, tokenizer):
    found = count_tokens(odd_docs).collect()
    assert sorted(r.n_tokens for r in found) == sorted(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect())
    assert count_tokens(odd_docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_edited_each_by_its_own_tree(make_docs, spark, tokenizer):
    texts = ["one text of some words", "another, much longer text " * 60, "one text of some words", None]
    docs = make_docs([(7, text) for text in texts] + [(None, "no id")])
    edits = spark.createDataFrame([(7, 0, 3, "Two new"), (None, 0, 1, "x")], "doc_id bigint, start int, end int, new string")
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    found = apply_edits(docs, count_tokens(docs), edits).collect()
    assert sorted((r.tokens_before, r.n_tokens) for r in found) == sorted((size(t or ""), size("Two new" + (t or "")[3:])) for t in texts)
