"""Pairs of sets with many members in common, found without comparing all sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.session import reliable_checkpoint

PAIRS_PER_TASK = 1_000_000


def _meetings(rows: DataFrame) -> DataFrame:
    """``set_a, set_b, size_a, size_b`` for every two sets and each member they share, in both orders.

    Few rows can bring together very many pairs, so the rows are dealt by the pairs they give: each task gets about
    ``PAIRS_PER_TASK`` of them, and the sets of a member that gives more are dealt over several tasks.
    """
    in_sets = F.col("rank.in_sets")
    # Summed over the rows, in_sets gives every pair of sets twice for each member they share.
    n_tasks = (rows.agg(F.sum(in_sets)).first()[0] or 0) // (2 * PAIRS_PER_TASK) + 1
    n_tasks = max(n_tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = F.ceil(in_sets * in_sets / (2 * PAIRS_PER_TASK)).cast("int")
    part = {"a": F.pmod(F.hash("set_id"), parts), "b": F.explode(F.sequence(F.lit(0), parts - 1))}
    side = lambda name: rows.select(
        "rank.member", part[name].alias("part"), F.col("set_id").alias(f"set_{name}"), F.col("size").alias(f"size_{name}")
    ).repartition(n_tasks, "member", "part")
    return side("a").join(side("b"), ["member", "part"])


def similar_sets(members: DataFrame, min_share: float, min_common: int) -> DataFrame:
    """``set_a, set_b, size_a, size_b, common`` of all pairs of sets that share enough members.

    ``members`` has distinct rows ``set_id, member``. A pair qualifies with at least ``min_common`` shared members that make up
    at least ``min_share`` of the union.

    Sets meet in their members. Members of very many sets would bring together nearly all of them, so every set leaves out the
    ``min_common - 1`` members that are in most sets: of ``min_common`` shared members, the one in fewest sets is left out by
    neither. The few left-out members are counted afterwards, for the pairs that can still qualify.
    """
    sizes = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_common)
    spread = members.groupBy("member").agg(F.count(F.lit(1)).alias("in_sets"))
    rows = reliable_checkpoint(members.join(sizes, "set_id").join(spread, "member").select("set_id", "size", F.struct("in_sets", "member").alias("rank")))
    kept, busiest = rows, None
    for _ in range(min_common - 1):
        top = kept.groupBy("set_id").agg(F.max("rank").alias("top"))
        kept = reliable_checkpoint(kept.join(top, "set_id").where("rank < top").drop("top"))
        busiest = top if busiest is None else busiest.union(top)

    size_a, size_b = F.col("size_a"), F.col("size_b")
    # The union is at least the larger set, and what is shared at most the smaller.
    comparable = (F.least(size_a, size_b) / F.greatest(size_a, size_b) >= min_share) & (F.col("set_a") < F.col("set_b"))
    pairs = _meetings(kept).where(comparable).groupBy("set_a", "set_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("common"))
    enough = lambda common: (common >= min_common) & (common / (size_a + size_b - common) >= min_share)
    if busiest is None:
        return pairs.where(enough(F.col("common")))
    most = F.least(F.col("common") + 2 * (min_common - 1), size_a, size_b)
    pairs = reliable_checkpoint(pairs.where(enough(most)))
    left_out = busiest.select(F.col("set_id").alias("set"), F.col("top.member").alias("member"))
    asked = pairs.select("set_a", "set_b", F.explode(F.array("set_a", "set_b")).alias("set")).join(left_out, "set").drop("set").distinct()
    has = lambda name: rows.select(F.col("set_id").alias(name), "rank.member")
    more = asked.join(has("set_a"), ["set_a", "member"], "left_semi").join(has("set_b"), ["set_b", "member"], "left_semi")
    more = more.groupBy("set_a", "set_b").agg(F.count(F.lit(1)).alias("more"))
    found = pairs.join(more, ["set_a", "set_b"], "left").withColumn("common", F.col("common") + F.coalesce("more", F.lit(0))).drop("more")
    return found.where(enough(F.col("common")))
