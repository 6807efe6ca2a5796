"""What parents search for in the app."""

from __future__ import annotations

import unicodedata
from datetime import date
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seglab.plans.parent_features import qualifying_memberships, qualifying_visits

#: The value of a visit's first ``keyword`` parameter.
KEYWORD = "(?:^|&)keyword=([^&]*)"


def search_term(value: str) -> str:
    """``value`` percent-decoded, in Unicode form NFKC and lower case, with single spaces and none at the ends.

    A value whose bytes aren't UTF-8 once decoded is taken as it stands; so are ``+`` and a ``%`` without two hex digits.
    """
    try:
        value = unquote_to_bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        pass
    return " ".join(unicodedata.normalize("NFKC", value).lower().split())


@F.pandas_udf(StringType())
def search_terms(values: pd.Series) -> pd.Series:
    return values.map(search_term)


def parent_searches(menu_log: DataFrame, menus: DataFrame, memberships: DataFrame, as_of: date) -> DataFrame:
    """``parent_id, term, searches`` over the qualifying visits; a visit counts once for each parent of its app user.

    Searches are counted per user and spelling before they are spelled alike and handed to the user's parents.
    """
    visits = qualifying_visits(menu_log, menus, as_of).select("log_id", "user_seq", F.regexp_extract("menu_params", KEYWORD, 1).alias("value"))
    per_user = visits.where("value <> ''").dropDuplicates(["log_id"]).groupBy("user_seq", "value").agg(F.count(F.lit(1)).alias("n"))
    terms = per_user.select("user_seq", search_terms("value").alias("term"), "n").where("term <> ''")
    owners = qualifying_memberships(memberships).select("parent_id", "user_seq").distinct()
    return owners.join(terms, "user_seq").groupBy("parent_id", "term").agg(F.sum("n").alias("searches"))


def search_terms_by_segment(searches: DataFrame, assigned: DataFrame) -> DataFrame:
    """Searches and parents per segment and term; parents without a segment have the label null."""
    labels = assigned.select(F.col("parent_id").alias("assigned_id"), "cluster_label")
    return (
        searches.join(labels, F.col("parent_id").eqNullSafe(F.col("assigned_id")), "left").groupBy("cluster_label", "term")
        .agg(F.sum("searches").alias("searches"), F.count("parent_id").alias("parents"))
    )
