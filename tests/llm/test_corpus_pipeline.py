import corpus_pipeline
import pytest

#: Texts made up for the test: copies, a near copy, personal data, nothing, and ids that are missing or shared.
LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, LONG), (2, LONG.upper()), (3, LONG + " more"), (None, "a text without an id"), (4, "one text under four"), (4, "another text under four"),
    (5, None), (6, ""), (7, "write to someone@example.com or call"), (8, "write to someone@example.com or call"),
]


@pytest.fixture
def corpus(make_docs, spark, scratch):
    docs = make_docs(ROWS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_keep_every_distinct_text(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    texts = lambda df: sorted((r.text or "").lower() for r in df.collect())
    exact = stages["exact_dedup"](spark, docs, corpus)
    assert exact.columns == docs.columns and texts(exact) == sorted({(t or "").lower() for _, t in ROWS})
    near = stages["near_dedup"](spark, exact, corpus)
    assert near.columns == docs.columns and len(texts(near)) == len(texts(exact)) - 1


def test_all_stages_run_on_odd_and_on_empty_tables(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus).collect()
    assert sum(r.length for r in packed if r.start == 0) > 0
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0, name
