"""How parents move through the app: sessions, and the ways that lead to a product.

A parent's visits are first put in order within each day and then joined across days, so that a busy account is spread over
as many tasks as it has days; only one row per session and day, or per day, meets the parent's others.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seglab.plans.parent_features import product_code_extract, qualifying_memberships, qualifying_visits


def parent_visits(menu_log: DataFrame, menus: DataFrame, materials: DataFrame, memberships: DataFrame, as_of: date) -> DataFrame:
    """Every qualifying visit once for each parent it counts for: ``log_id, parent_id, menu_name, visited_at, product_view``."""
    visits = qualifying_visits(menu_log, menus, as_of).dropDuplicates(["log_id"])
    # The parameters of a visit say which product it showed, if any.
    named = product_code_extract(visits, materials).where(F.col("material_name").isNotNull()).select("log_id", F.lit(True).alias("named"))
    visits = visits.select("log_id", "user_seq", "menu_name", "visited_at").join(named, "log_id", "left")
    owners = qualifying_memberships(memberships).select("parent_id", "user_seq").distinct()
    return owners.join(visits, "user_seq").select("log_id", "parent_id", "menu_name", "visited_at", F.col("named").isNotNull().alias("product_view"))


def _later_than(column: Column, earlier: Column, gap: timedelta) -> Column:
    """Whether ``column`` is more than ``gap`` after ``earlier``; true without an earlier time."""
    return F.coalesce(column > earlier + F.lit(gap), F.lit(True))


def app_sessions(visits: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """One row per parent and session; a visit at most ``gap`` after the one before it belongs to the same session."""
    day = F.to_date("visited_at")
    in_day = Window.partitionBy("parent_id", "day").orderBy("visited_at", "log_id")
    place = F.struct("visited_at", "log_id", "menu_name")
    of_day = (
        visits.withColumn("day", day)
        .withColumn("opens", _later_than(F.col("visited_at"), F.lag("visited_at").over(in_day), gap).cast("int"))
        .withColumn("part", F.sum("opens").over(in_day))
        .groupBy("parent_id", "day", "part").agg(
            F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("visits"),
            F.collect_set("menu_name").alias("menus"), F.count_if("product_view").alias("product_views"),
        )
    )
    # Parts of one session meet here: those before and after midnight, however many nights it lasts.
    of_parent = Window.partitionBy("parent_id").orderBy("first")
    opens = _later_than(F.col("first.visited_at"), F.lag("last.visited_at").over(of_parent), gap).cast("int")
    whole = of_day.withColumn("opens", opens).withColumn("session", F.sum("opens").over(of_parent)).groupBy("parent_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("visits").alias("visits"),
        F.array_distinct(F.flatten(F.collect_list("menus"))).alias("menus"), F.sum("product_views").alias("product_views"),
    )
    return whole.select(
        "parent_id", F.col("first.visited_at").alias("started"), F.col("last.visited_at").alias("ended"), "visits",
        F.size("menus").cast("bigint").alias("menus"), F.col("first.menu_name").alias("first_menu"), F.col("last.menu_name").alias("last_menu"), "product_views",
    )


def menu_changes(visits: DataFrame, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """``menu_name, next_menu, next_is_product, n``: what followed the visits that show no product.

    A visit is followed by the parent's next one if that comes at most ``gap`` later; otherwise both next columns are null.
    """
    seen = visits.select("parent_id", F.to_date("visited_at").alias("day"), F.struct("visited_at", "log_id", "menu_name", "product_view").alias("visit"))
    # The last visit of a day is followed by the first of the parent's next day with visits.
    firsts = seen.groupBy("parent_id", "day").agg(F.min("visit").alias("visit"))
    previous = F.lag("day").over(Window.partitionBy("parent_id").orderBy("day"))
    ahead = firsts.withColumn("day", previous).where("day is not null")
    both = seen.withColumn("own", F.lit(True)).unionByName(ahead.withColumn("own", F.lit(False)))
    following = F.lead("visit").over(Window.partitionBy("parent_id", "day").orderBy("visit"))
    steps = both.withColumn("next", following).where(F.col("own") & ~F.col("visit.product_view"))
    near = ~_later_than(F.col("next.visited_at"), F.col("visit.visited_at"), gap)
    return steps.groupBy(
        F.col("visit.menu_name").alias("menu_name"), F.when(near, F.col("next.menu_name")).alias("next_menu"),
        F.when(near, F.col("next.product_view")).alias("next_is_product"),
    ).agg(F.count(F.lit(1)).alias("n"))


def product_view_chances(changes: DataFrame) -> DataFrame:
    """Per menu: its visits without a product, the share directly followed by a product view, and the chance of one at last.

    The chances are those of a Markov chain that ends with a product view or when no visit follows. One row per pair of menus
    is collected; their number is that of the app's screens, not of its visits.
    """
    rows = changes.collect()
    names = sorted({r.menu_name for r in rows})
    place = {name: i for i, name in enumerate(names)}
    direct, onward = np.zeros(len(names)), np.zeros((len(names), len(names)))
    visits = np.zeros(len(names), np.int64)
    for r in rows:
        visits[place[r.menu_name]] += r.n
        if r.next_is_product:
            direct[place[r.menu_name]] += r.n
        elif r.next_menu is not None:
            onward[place[r.menu_name], place[r.next_menu]] += r.n
    direct, onward = direct / np.maximum(visits, 1), onward / np.maximum(visits, 1)[:, None]
    # Only menus from which a product can be reached have a chance; among these, the equations have one solution.
    reaching = direct > 0
    while (more := reaching | (onward[:, reaching] > 0).any(axis=1)).sum() > reaching.sum():
        reaching = more
    chance = np.zeros(len(names))
    chance[reaching] = np.linalg.solve(np.eye(reaching.sum()) - onward[np.ix_(reaching, reaching)], direct[reaching])
    found = [(name, int(visits[i]), float(direct[i]), float(min(max(chance[i], direct[i]), 1.0))) for name, i in place.items()]
    return changes.sparkSession.createDataFrame(found, "menu_name string, visits bigint, direct double, chance double")
