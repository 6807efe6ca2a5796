"""Distinct active children over any period, from one small summary per day.

A summary is a HyperLogLog sketch: it takes some kilobytes whatever the number of children, and two of them unite into that of
both days, counting a child once. Later events renew only the summaries of their own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seglab.operators.merge import read_table
from seglab.plans.reading import qualifying_events
from seglab.session import reliable_checkpoint

#: Log2 of a sketch's registers. The standard error is 1.04 / sqrt(2**14), or 0.8 %.
PRECISION = 14


def renew_daily_summaries(reading_events: DataFrame, members: DataFrame, path: str) -> None:
    """Unite the children of new events into the stored summaries of their days; other days stay as they are.

    An event that comes again changes nothing. A day on which no event has a known child gets a summary without children.
    """
    spark = reading_events.sparkSession
    events = qualifying_events(reading_events, None).select("member_code", "day").distinct()
    children = events.join(members.select("member_code", "child_id"), "member_code", "left").groupBy("day").agg(
        F.hll_sketch_agg("child_id", F.lit(PRECISION)).alias("children")
    )
    stored = read_table(spark, path)
    if stored is not None:
        touched = [r.day for r in children.select("day").distinct().collect()]  # one for each calendar day at most
        children = stored.where(F.col("day").isin(touched)).select("day", "children").unionByName(children)
        children = children.groupBy("day").agg(F.hll_union_agg("children").alias("children"))
    reliable_checkpoint(children).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def active_children(spark: SparkSession, path: str, periods: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """``day, last_<n>...``: estimates of the children active in the ``n`` days up to each stored day, from the summaries alone.

    Summaries of 1, 2, 4, 8 ... days are built from two of half the length. Any period is covered by two of them, which may
    overlap. There is one row for each calendar day, however many children there are, so the days can be put in one order.
    """
    stored = spark.read.parquet(path).select(F.col("day").cast("date").alias("day"), "children")
    span = stored.agg(F.min("day").alias("low"), F.max("day").alias("high"))
    calendar = span.where("low is not null").select(F.explode(F.sequence("low", "high")).alias("day"))
    in_order = Window.orderBy("day")
    both = lambda a, b: F.coalesce(F.hll_union(a, b), a, b)
    days = calendar.join(stored, "day", "left").withColumn("days_1", F.col("children"))
    length = 1
    while 2 * length <= max(periods):
        half = F.col(f"days_{length}")
        days = days.withColumn(f"days_{2 * length}", both(half, F.lag(half, length).over(in_order)))
        length *= 2
    for n in periods:
        part = 1 << (n.bit_length() - 1)
        cover = F.col(f"days_{part}")
        days = days.withColumn(f"last_{n}", F.hll_sketch_estimate(both(cover, F.lag(cover, n - part).over(in_order))))
    return days.where("children is not null").select("day", *[f"last_{n}" for n in periods])
