"""Tracing where activity gets lost: coverage of the reading profile and codes without a look-up row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab import codes
from seglab.functions.params import leading_param_value
from seglab.operators.centroids import missing_as_null
from seglab.plans import reading as rd

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def child_feature_coverage(events: DataFrame, contents: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct children per stage, from membership to a complete profile, given the qualifying events.

    ``events`` is read twice, so pass rows that are already stored.
    """
    children = members.where(F.col("child_id").isNotNull()).select("member_code", "child_id")
    listed = events.join(contents.select("book_code"), "book_code", "left_semi").select("member_code").distinct()
    profiles = rd.profile_from_days(rd.child_day_totals(events, contents, members)).where(F.col("child_id").isNotNull())
    present = lambda columns: reduce(lambda a, b: a & b, [missing_as_null(F.col(c)).isNotNull() for c in columns])
    texts = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in profiles.columns])
    sums = profiles.agg(
        F.count(F.lit(1)).alias("events"), F.count_if(present(codes.CHILD_FEATURES)).alias("assignable"), F.count_if(texts).alias("complete")
    )
    stage = lambda name, df: df.agg(F.count_distinct("child_id").alias("children")).select(F.lit(name).alias("stage"), "children")
    rest = sums.select(F.explode(F.array(*[F.struct(F.lit(c).alias("stage"), F.col(c).alias("children")) for c in sums.columns])).alias("s"))
    return stage("members", children).union(stage("contents", children.join(listed, "member_code"))).union(rest.select("s.*"))


def _codes_of(rows: DataFrame, key: str, lookups: dict) -> DataFrame:
    """Rows per look-up and code, each row counted once by its key."""
    pairs = F.array(*[F.struct(F.lit(name).alias("lookup"), code.cast("string").alias("code")) for name, code in lookups.items()])
    return (
        rows.dropDuplicates([key]).select(F.explode(pairs).alias("p")).select("p.*").where("code IS NOT NULL")
        .groupBy("lookup", "code").agg(F.count(F.lit(1)).alias("affected"))
    )


def unresolved_codes(
    menu_log: DataFrame, menus: DataFrame, materials: DataFrame, memberships: DataFrame,
    reading_events: DataFrame, contents: DataFrame, members: DataFrame,
) -> DataFrame:
    """Every code of the logs that its look-up table lacks, the rows it affects, and a known code that differs from it only
    by outer spaces or by the case of A-Z."""
    used = _codes_of(menu_log.select("log_id", "menu_code", "menu_params", "user_seq"), "log_id", {
        "menu": F.col("menu_code"), "product": leading_param_value("menu_params"), "user": F.col("user_seq"),
    }).union(_codes_of(reading_events.select("event_id", "member_code", "book_code"), "event_id", {
        "member": F.col("member_code"), "book": F.col("book_code"),
    }))
    tables = {
        "menu": menus.select("menu_code"), "product": materials.select("material_id"), "user": memberships.select("user_seq"),
        "member": members.select("member_code"), "book": contents.select("book_code"),
    }
    known = reduce(DataFrame.union, [
        df.select(F.lit(name).alias("lookup"), df[df.columns[0]].cast("string").alias("code")) for name, df in tables.items()
    ]).where("code IS NOT NULL").distinct()
    plain = F.translate(F.trim("code"), UPPER, UPPER.lower())
    near = known.groupBy("lookup", plain.alias("plain")).agg(F.min("code").alias("near_code"))
    return (
        used.join(known, ["lookup", "code"], "left_anti").withColumn("plain", plain).join(near, ["lookup", "plain"], "left")
        .select("lookup", "code", "affected", "near_code")
    )
