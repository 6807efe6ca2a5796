"""Books to suggest to a child: what others of its segment read and it never opened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segment_books(children: DataFrame, reads: DataFrame, contents: DataFrame) -> DataFrame:
    """``cluster_label, book_code, book_title, readers, place``: every segment's books in the catalogue, most readers first."""
    readers = reads.select("child_id", "book_code").distinct().join(children, "child_id")
    counts = readers.groupBy("cluster_label", "book_code").agg(F.count(F.lit(1)).alias("readers"))
    titles = contents.groupBy("book_code").agg(F.max("book_title").alias("book_title"))
    order = Window.partitionBy("cluster_label").orderBy(F.desc("readers"), "book_code")
    return counts.join(titles, "book_code").withColumn("place", F.row_number().over(order))


def book_suggestions(children: DataFrame, opened: DataFrame, books: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` books per child, ranked: the first of its segment's ``books`` that it hasn't ``opened``.

    A child that opened k of these books finds its suggestions among the first k + n places, so no child meets the whole
    catalogue. ``children`` has distinct rows ``child_id, cluster_label``; ``opened`` has ``child_id, book_code``, with
    ``cluster_label`` if that is already known. Its repeats are dropped as places, which are smaller than the codes.
    """
    if "cluster_label" not in opened.columns:
        opened = opened.join(children, "child_id")
    places = (
        opened.join(books.select("cluster_label", "book_code", "place"), ["cluster_label", "book_code"])
        .groupBy("child_id").agg(F.collect_set("place").alias("taken"))
    )
    taken = F.coalesce("taken", F.array().cast("array<int>"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size(taken) + n), taken), 1, n)
    wanted = children.join(places, "child_id", "left").select("child_id", "cluster_label", F.posexplode(free).alias("rank", "place"))
    return wanted.join(books, ["cluster_label", "place"]).select(
        "child_id", (F.col("rank") + 1).alias("rank"), "cluster_label", "book_code", "book_title", "readers"
    )
