"""How far apart two samples lie, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seglab.session import reliable_checkpoint


def distribution_gaps(left: DataFrame, right: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, n_left, n_right, mean_left, mean_right, gap``, one row per feature.

    ``gap`` is the greatest difference, over all numbers x, between the shares of values up to x on both sides (the
    two-sample Kolmogorov-Smirnov distance): 0 for equal distributions, 1 for ranges that don't overlap, null if a side has
    no value. Null and NaN are no values.

    Equal values are counted together first. The distinct ones are then split into ranges, so that running totals need no
    task to see a whole feature: each range starts from the totals of the ranges before it.
    """
    number = lambda name: F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")).alias(name)
    long = lambda df, on_left, on_right: df.select(*map(number, features)).unpivot([], list(features), "feature", "value").select(
        "feature", "value", F.lit(on_left).alias("on_left"), F.lit(on_right).alias("on_right")
    )
    # One row without values gives every feature its row in the result.
    blank = left.sparkSession.range(1).select(*(F.lit(None).cast("double").alias(name) for name in features))
    times = lambda side: F.sum(F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0)).alias(side)
    counts = long(left, 1, 0).union(long(right, 0, 1)).union(long(blank, 0, 0)).groupBy("feature", "value").agg(times("on_left"), times("on_right"))
    counts = reliable_checkpoint(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()))

    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sides = ("on_left", "on_right")
    ranges = counts.groupBy("feature", "range").agg(*(F.sum(s).alias(s) for s in sides)).select(
        "feature", "range", *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides),
        *(F.sum(s).over(whole).alias(f"{s}_all") for s in sides),
    )
    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda s: F.try_divide(F.col(f"{s}_before") + F.sum(s).over(up_to), F.col(f"{s}_all"))
    mean = lambda s: F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s))
    return counts.join(ranges, ["feature", "range"]).withColumn("apart", F.abs(share("on_left") - share("on_right"))).groupBy("feature").agg(
        F.sum("on_left").alias("n_left"), F.sum("on_right").alias("n_right"),
        mean("on_left").alias("mean_left"), mean("on_right").alias("mean_right"), F.max("apart").alias("gap"),
    )
