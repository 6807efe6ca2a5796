"""Book suggestions on small built rows."""

from seglab.plans.suggestions import book_suggestions, segment_books


def test_suggestions_skip_opened_books_and_keep_to_the_segment(spark):
    children = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", 2)], "child_id string, cluster_label int")
    reads = [("a", "x"), ("a", "x"), ("b", "x"), ("b", "y"), ("c", "z"), ("c", "unlisted"), ("d", "w"), ("stranger", "z")]
    reads = spark.createDataFrame(reads, "child_id string, book_code string")
    contents = spark.createDataFrame([(c, c.upper()) for c in "wxyz"], "book_code string, book_title string")
    # Child c opened y too, in a way that doesn't count as reading.
    opened = reads.union(spark.createDataFrame([("c", "y")], reads.schema))
    found = book_suggestions(children, opened, segment_books(children, reads, contents), 2).collect()
    assert sorted(tuple(r) for r in found) == [
        ("a", 1, 1, "y", "Y", 1), ("a", 2, 1, "z", "Z", 1), ("b", 1, 1, "z", "Z", 1), ("c", 1, 1, "x", "X", 2),
    ]


def test_a_child_that_opened_most_books_still_gets_the_rest(spark):
    children = spark.createDataFrame([("a", 1), ("b", 1)], "child_id string, cluster_label int")
    books = [f"{i:03}" for i in range(300)]
    reads = spark.createDataFrame([("b", c) for c in books], "child_id string, book_code string")
    opened = reads.where("child_id = 'none'").union(spark.createDataFrame([("a", c) for c in books[:295]], reads.schema))
    contents = spark.createDataFrame([(c, None) for c in books], "book_code string, book_title string")
    found = book_suggestions(children, opened, segment_books(children, reads, contents), 10).where("child_id = 'a'").collect()
    assert sorted((r["rank"], r["book_code"]) for r in found) == list(enumerate(books[295:], 1))


def test_opened_books_may_carry_the_segment(spark):
    children = spark.createDataFrame([("a", 1), ("b", 2)], "child_id string, cluster_label int")
    books = spark.createDataFrame([(1, "x", "X", 2, 1), (1, "y", "Y", 1, 2), (2, "x", "X", 1, 1)], "cluster_label int, book_code string, book_title string, readers bigint, place int")
    opened = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 2, "y")], "child_id string, cluster_label int, book_code string")
    found = book_suggestions(children, opened, books, 5).collect()
    assert sorted(tuple(r) for r in found) == [("a", 1, 1, "y", "Y", 1), ("b", 1, 2, "x", "X", 1)]
