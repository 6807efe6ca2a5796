"""Per-parent features: purchase RFM, latest points, app activity and age.

Each function takes DataFrames and returns a DataFrame with one row per parent.
Sources are reduced per key before they are joined, date windows are also
applied to the raw sortable text so they reach the Parquet scan, and copies of
a delivered row (same order, log or event number) are dropped once on that
number, which spreads evenly over tasks even when a few parents hold most rows.
"""

from __future__ import annotations

from datetime import date

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab import codes
from seglab.functions.dates import (
    as_date_lit,
    compact_text,
    elapsed_months,
    elapsed_years,
    midnight,
    parse_birth_date,
    parse_compact_date,
    parse_local_timestamp,
    recency_months,
)
from seglab.functions.params import leading_param_value
from seglab.operators.latest import latest_per_key

RFM_COLUMNS = (
    "recent_purchase_in_months",
    "total_purchase_count",
    "total_purchase_amount",
    "purchase_freque_last_6_months",
    "purchase_cost_last_6_months",
    "total_series_count",
)


def months_before(d: date, months: int) -> date:
    return d - relativedelta(months=months)


# ---------------------------------------------------------------- purchases

def purchase_rfm(
    purchases: DataFrame,
    as_of: date,
    window_months: int = codes.PURCHASE_WINDOW_MONTHS,
    recent_months: int = codes.RECENT_PURCHASE_MONTHS,
    until: date | None = None,
) -> DataFrame:
    """Recency, frequency and spend per parent over the trailing window.

    A purchase counts when its date is valid and on or after ``as_of`` minus
    ``window_months``; later dates count too unless ``until`` caps them (used
    by back-dated runs). A repeated order number counts once. The
    ``*_last_6_months`` columns cover ``recent_months`` (12 by default); the
    names are kept because labelled profile files carry them.
    """
    lo = months_before(as_of, window_months)
    recent_lo = months_before(as_of, recent_months)
    rows = purchases.select("order_no", "parent_id", "purchase_ymd", "amount", "series_count")
    # Valid yyyyMMdd text sorts like its date, so this bound is pushed to the scan.
    rows = rows.where(F.col("purchase_ymd") >= compact_text(lo))
    if until is not None:
        rows = rows.where(F.col("purchase_ymd") <= compact_text(until))
    rows = rows.withColumn("d", parse_compact_date("purchase_ymd")).where(F.col("d") >= as_date_lit(lo))
    if until is not None:
        rows = rows.where(F.col("d") <= as_date_lit(until))
    rows = rows.dropDuplicates(["order_no"]).withColumn("lines", F.lit(1))
    return rfm_from_rows(rows, [], as_of, as_date_lit(recent_lo))


def rfm_from_rows(rows: DataFrame, run_cols: list[str], as_of, recent_lo) -> DataFrame:
    """RFM aggregation of purchase rows, or of sums of them per day (columns ``d``, lines, amount, series_count).

    ``run_cols`` are extra grouping columns (a run date in back-fills); ``as_of``
    and ``recent_lo`` are dates or columns of those rows.
    """
    recent = F.col("d") >= recent_lo
    agg = rows.groupBy(*run_cols, "parent_id").agg(
        F.max("d").alias("last_d"),
        F.sum("lines").alias("total_purchase_count"),
        F.sum("amount").alias("total_purchase_amount"),
        F.sum(F.when(recent, F.col("lines")).otherwise(F.lit(0))).alias("purchase_freque_last_6_months"),
        F.sum(F.when(recent, F.col("amount")).otherwise(F.lit(0))).alias("purchase_cost_last_6_months"),
        F.max("series_count").alias("total_series_count"),
    )
    return agg.select(
        *run_cols,
        "parent_id",
        recency_months("last_d", as_of).alias("recent_purchase_in_months"),
        "total_purchase_count",
        F.col("total_purchase_amount").cast("decimal(28,2)").alias("total_purchase_amount"),
        "purchase_freque_last_6_months",
        F.col("purchase_cost_last_6_months").cast("decimal(28,2)").alias("purchase_cost_last_6_months"),
        F.col("total_series_count").cast("bigint").alias("total_series_count"),
    )


def monthly_run_dates(last: date, months: int = 12) -> list[date]:
    """``last`` and the same day of each of the ``months − 1`` months before it."""
    return [last - relativedelta(months=i) for i in range(months)]


def purchase_rfm_backfill(
    purchases: DataFrame,
    run_dates: list[date],
    window_months: int = codes.PURCHASE_WINDOW_MONTHS,
    recent_months: int = codes.RECENT_PURCHASE_MONTHS,
    point_in_time: bool = True,
) -> DataFrame:
    """Purchase RFM as of each run date.

    With ``point_in_time`` only purchases on or before a run date count for it;
    without, later purchases count too, exactly as :func:`purchase_rfm` does.
    One scan serves every run date: purchases are summed per parent and day, and
    these rows are repeated for each run date whose window holds their day, after
    a parent's rows were brought together, so that the repeats are not shuffled.
    """
    lo = min(months_before(r, window_months) for r in run_dates)
    hi = max(run_dates)
    rows = purchases.select("order_no", "parent_id", "purchase_ymd", "amount", "series_count")
    rows = rows.where(F.col("purchase_ymd") >= compact_text(lo))
    if point_in_time:
        rows = rows.where(F.col("purchase_ymd") <= compact_text(hi))
    rows = rows.withColumn("d", parse_compact_date("purchase_ymd")).where(F.col("d").isNotNull()).dropDuplicates(["order_no"])
    dates = F.array(*[F.lit(r) for r in sorted(run_dates)])
    if point_in_time:
        holding = F.filter(dates, lambda r: (F.col("d") >= F.add_months(r, -window_months)) & (F.col("d") <= r))
    else:
        holding = F.filter(dates, lambda r: F.col("d") >= F.add_months(r, -window_months))
    per_day = rows.groupBy("parent_id", "d").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"), F.max("series_count").alias("series_count")
    )
    exploded = per_day.repartition("parent_id").withColumn("run_date", F.explode(holding))
    return rfm_from_rows(exploded, ["run_date"], F.col("run_date"), F.add_months(F.col("run_date"), -recent_months))


def purchase_dates(purchases: DataFrame, as_of: date) -> DataFrame:
    """Calendar differences from every distinct valid purchase date to ``as_of``."""
    a = as_date_lit(as_of)
    days = purchases.select(parse_compact_date("purchase_ymd").alias("purchase_date")).where("purchase_date is not null").distinct()
    return days.select(
        "purchase_date",
        recency_months("purchase_date", as_of).alias("recency_months"),
        elapsed_months("purchase_date", a).alias("elapsed_months"),
        elapsed_years("purchase_date", a).alias("elapsed_years"),
    )


# ------------------------------------------------------------------- points

def latest_points(snapshots: DataFrame) -> DataFrame:
    """Each parent's balance from the newest monthly snapshot.

    The newest row has the greatest month text, a row without a month ranking
    above all dated rows; ties go to the greatest balance, null lowest.
    """
    order = [F.col("snapshot_month").isNull(), F.col("snapshot_month"), F.col("points")]
    return latest_per_key(snapshots, ["parent_id"], order, ["points"]).withColumnRenamed("points", "remain_point")


# ------------------------------------------------------------- app activity

def qualifying_memberships(memberships: DataFrame) -> DataFrame:
    """Membership rows the app serves: organisation ``M``, status 1 or 3."""
    return memberships.where(
        (F.col("subscriber_type") == codes.APP_SUBSCRIBER_TYPE)
        & F.col("member_status").isin(*codes.APP_MEMBER_STATUSES)
        & F.col("user_seq").isNotNull()
    ).select("contract_number", "parent_id", "user_seq")


def named_menus(menus: DataFrame) -> DataFrame:
    """Menus with a display name (neither null nor the text ``NULL``)."""
    return menus.where(F.col("menu_name").isNotNull() & (F.col("menu_name") != codes.NULL_MENU_NAME)).select("menu_code", "menu_name")


def qualifying_visits(menu_log: DataFrame, menus: DataFrame, as_of: date, window_months: int = codes.APP_WINDOW_MONTHS) -> DataFrame:
    """Distinct visits to a named menu between as_of − window and as_of, 00:00 both.

    Columns: log_id, user_seq, menu_name, menu_params, visited_at (timestamp).
    """
    lo = months_before(as_of, window_months)
    lo_text, hi_text = f"{lo.isoformat()} 00:00:00", f"{as_of.isoformat()} 00:00:00"
    log = menu_log.select("log_id", "user_seq", "menu_code", "menu_params", "visited_at")
    # The text bounds are implied by the parsed ones and reach the scan.
    log = log.where((F.col("visited_at") >= lo_text) & (F.col("visited_at") <= hi_text) & F.col("user_seq").isNotNull())
    log = log.withColumn("visited_at", parse_local_timestamp("visited_at")).where(
        F.col("visited_at").between(midnight(lo), midnight(as_of))
    )
    return log.join(named_menus(menus), "menu_code").drop("menu_code")


def _flagged_visits(menu_log: DataFrame, menus: DataFrame, materials: DataFrame, as_of: date, window_months: int = codes.APP_WINDOW_MONTHS) -> DataFrame:
    visits = qualifying_visits(menu_log, menus, as_of, window_months)
    named = materials.where(F.col("material_name").isNotNull()).select(F.col("material_id").alias("product_code"), F.lit(True).alias("resolved"))
    visits = visits.withColumn("product_code", leading_param_value("menu_params")).join(named, "product_code", "left")
    visits = visits.select(
        "log_id",
        "user_seq",
        "visited_at",
        (F.col("menu_name") == codes.MENU_LOUNGE_HOME).alias("is_home"),
        (F.col("menu_name") == codes.MENU_SEARCH_RESULTS).alias("is_search"),
        F.coalesce(F.col("resolved"), F.lit(False)).alias("is_material"),
        (F.col("menu_name") == codes.MENU_AI_READING_COACHING).alias("is_coaching"),
    )
    return visits.dropDuplicates(["log_id"])


def app_activity(
    menu_log: DataFrame,
    menus: DataFrame,
    materials: DataFrame,
    memberships: DataFrame,
    as_of: date,
    distinct_memberships: bool = False,
) -> DataFrame:
    """Per-parent app usage over the two years up to ``as_of``.

    Visits are first reduced to one row per app user, then spread over the
    user's qualifying memberships: a visit counts once per such row, so a
    parent with two qualifying contracts on one user counts it twice. With
    ``distinct_memberships`` a visit counts once per parent instead.
    """
    per_user = _flagged_visits(menu_log, menus, materials, as_of).groupBy("user_seq").agg(
        F.max("visited_at").alias("last_visit"),
        F.count_if("is_home").alias("home"),
        F.count_if("is_search").alias("search"),
        F.count_if("is_material").alias("material"),
        F.count_if("is_coaching").alias("coaching"),
    )
    owners = qualifying_memberships(memberships).select("parent_id", "user_seq")
    if distinct_memberships:
        owners = owners.distinct()
    joined = owners.join(per_user, "user_seq")
    per_parent = joined.groupBy("parent_id").agg(
        F.max("last_visit").alias("last_visit"),
        F.sum("home").alias("lounge_home_visit_count"),
        F.sum("search").alias("search_count_total"),
        F.sum("material").alias("mtrl_search_count"),
        F.sum("coaching").alias("ai_reading_coaching_total"),
    )
    return per_parent.select(
        "parent_id",
        elapsed_months("last_visit", midnight(as_of), timestamps=True).alias("months_since_last_visit"),
        "lounge_home_visit_count",
        "search_count_total",
        "mtrl_search_count",
        "ai_reading_coaching_total",
    )


def visit_attribution(menu_log: DataFrame, menus: DataFrame, memberships: DataFrame, as_of: date) -> DataFrame:
    """Every qualifying visit paired with each membership row it counts for."""
    visits = qualifying_visits(menu_log, menus, as_of).select("log_id", "user_seq", "menu_name", "visited_at").dropDuplicates(["log_id"])
    return qualifying_memberships(memberships).join(visits, "user_seq").select(
        "log_id", "contract_number", "parent_id", "menu_name", "visited_at"
    )


def menu_visit_counts(menu_log: DataFrame, menus: DataFrame, memberships: DataFrame, as_of: date) -> DataFrame:
    """Qualifying visits and the latest visit per parent and exact menu name."""
    visits = qualifying_visits(menu_log, menus, as_of).select("log_id", "user_seq", "menu_name", "visited_at").dropDuplicates(["log_id"])
    per_user = visits.groupBy("user_seq", "menu_name").agg(F.count(F.lit(1)).alias("n"), F.max("visited_at").alias("last_visit"))
    joined = qualifying_memberships(memberships).select("parent_id", "user_seq").join(per_user, "user_seq")
    return joined.groupBy("parent_id", "menu_name").agg(F.sum("n").alias("visits"), F.max("last_visit").alias("last_visit"))


def product_code_extract(menu_log: DataFrame, materials: DataFrame) -> DataFrame:
    """Product number of each distinct visit and the product's name, if listed."""
    visits = menu_log.select("log_id", "menu_params").dropDuplicates(["log_id"])
    visits = visits.select("log_id", leading_param_value("menu_params").alias("product_code"))
    names = materials.select(F.col("material_id").alias("product_code"), "material_name")
    return visits.join(names, "product_code", "left").select("log_id", "product_code", "material_name")


# ---------------------------------------------------------------- age

def eligible_contracts(contracts: DataFrame) -> DataFrame:
    """Contracts naming a child with status 1, 3, 4 or 6 in organisation 2000."""
    return contracts.where(
        F.col("child_id").isNotNull()
        & F.col("status").isin(*codes.ELIGIBLE_CONTRACT_STATUSES)
        & (F.col("org_code") == codes.ELIGIBLE_ORG_CODE)
    )


def record_ages(customer_records: DataFrame, as_of: date) -> DataFrame:
    """Each customer's age from the newest record version.

    Newest is the latest ``updated_at`` (null lowest), ties to the greater age
    (null lowest). Age is null for an invalid or placeholder birth date.
    """
    recs = customer_records.select(
        "customer_id",
        "updated_at",
        elapsed_years(parse_birth_date("birth_ymd"), as_date_lit(as_of)).cast("bigint").alias("age"),
    )
    recs = recs.withColumn("birth_valid", F.col("age").isNotNull())
    return latest_per_key(recs, ["customer_id"], [F.col("updated_at"), F.col("age")], ["age", "birth_valid"])


def customer_ages(customer_records: DataFrame, as_of: date) -> DataFrame:
    """Age at ``as_of`` of every customer, parent or child."""
    return record_ages(customer_records, as_of)


def parent_age(customer_records: DataFrame, contracts: DataFrame, as_of: date) -> DataFrame:
    """Age of each customer holding an eligible contract, from the newest record."""
    eligible = eligible_contracts(contracts).select(F.col("parent_id").alias("customer_id"))
    recs = customer_records.join(eligible, "customer_id", "left_semi")
    return record_ages(recs, as_of).select(F.col("customer_id").alias("parent_id"), "age")


def eligible_parents(contracts: DataFrame, customer_records: DataFrame) -> DataFrame:
    """Customers with records holding eligible contracts, with contract and child counts."""
    per_parent = eligible_contracts(contracts).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("eligible_contracts"), F.count_distinct("child_id").alias("children")
    )
    known = customer_records.select(F.col("customer_id").alias("parent_id"))
    return per_parent.join(known, "parent_id", "left_semi")


# ------------------------------------------------------------------- merge

def parent_features(rfm: DataFrame, points: DataFrame, age: DataFrame, activity: DataFrame) -> DataFrame:
    """Parents present in all four inputs with every feature value present.

    Each side drops its incomplete rows before the joins; a parent without app
    use is therefore dropped, not filled with zeros.
    """
    def complete(df: DataFrame, cols) -> DataFrame:
        cond = F.col("parent_id").isNotNull()
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return df.where(cond)

    merged = (
        complete(rfm, RFM_COLUMNS)
        .join(complete(points, ["remain_point"]), "parent_id")
        .join(complete(age, ["age"]), "parent_id")
        .join(complete(activity, codes.APP_FEATURES), "parent_id")
    )
    return merged.select("parent_id", *RFM_COLUMNS, "remain_point", "age", *codes.APP_FEATURES)


def feature_coverage(rfm: DataFrame, points: DataFrame, age: DataFrame, activity: DataFrame, features: DataFrame) -> DataFrame:
    """How many parents each source yields and how many reach the feature table."""
    def stage(name: str, df: DataFrame, cols) -> DataFrame:
        incomplete = F.lit(False)
        for c in cols:
            incomplete = incomplete | F.col(c).isNull()
        return df.where(F.col("parent_id").isNotNull()).agg(
            F.count(F.lit(1)).alias("parents"), F.count_if(incomplete).alias("with_nulls")
        ).select(F.lit(name).alias("stage"), "parents", "with_nulls")

    keys = [d.where(F.col("parent_id").isNotNull()).select("parent_id") for d in (rfm, points, age, activity)]
    all_four = keys[0].join(keys[1], "parent_id").join(keys[2], "parent_id").join(keys[3], "parent_id")
    parts = [
        stage("purchase_rfm", rfm, RFM_COLUMNS),
        stage("latest_points", points, ["remain_point"]),
        stage("parent_age", age, ["age"]),
        stage("app_activity", activity, codes.APP_FEATURES),
        all_four.agg(F.count(F.lit(1)).alias("parents")).select(F.lit("all_four").alias("stage"), "parents", F.lit(0).cast("bigint").alias("with_nulls")),
        features.agg(F.count(F.lit(1)).alias("parents")).select(F.lit("complete").alias("stage"), "parents", F.lit(0).cast("bigint").alias("with_nulls")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def app_activity_backfill(
    menu_log: DataFrame,
    menus: DataFrame,
    materials: DataFrame,
    memberships: DataFrame,
    run_dates: list[date],
    window_months: int = codes.APP_WINDOW_MONTHS,
) -> DataFrame:
    """App activity as of each run date from one scan of the visits.

    Visits are first reduced per app user and day, those exactly at midnight
    apart, as a window runs from 00:00 to 00:00 inclusive. A user's rows are brought
    together, repeated for the run dates whose window holds them, reduced per run date
    and user, then spread over the qualifying memberships as :func:`app_activity` does.
    """
    lo, hi = min(run_dates), max(run_dates)
    span = (hi.year - lo.year) * 12 + (hi.month - lo.month) + 1
    visits = _flagged_visits(menu_log, menus, materials, hi, window_months + span)
    dates = F.array(*[F.lit(r) for r in sorted(run_dates)])
    day = F.to_date("visited_at")
    per_day = visits.groupBy("user_seq", day.alias("day"), (F.col("visited_at") == day.cast("timestamp_ntz")).alias("at_midnight")).agg(
        F.max("visited_at").alias("last_visit"),
        F.count_if("is_home").alias("home"),
        F.count_if("is_search").alias("search"),
        F.count_if("is_material").alias("material"),
        F.count_if("is_coaching").alias("coaching"),
    )
    holding = F.filter(
        dates,
        lambda r: (F.col("day") >= F.add_months(r, -window_months)) & ((F.col("day") < r) | ((F.col("day") == r) & F.col("at_midnight"))),
    )
    per_user = per_day.repartition("user_seq").withColumn("run_date", F.explode(holding)).groupBy("run_date", "user_seq").agg(
        F.max("last_visit").alias("last_visit"), *[F.sum(c).alias(c) for c in ("home", "search", "material", "coaching")]
    )
    owners = qualifying_memberships(memberships).select("parent_id", "user_seq")
    per_parent = owners.join(per_user, "user_seq").groupBy("run_date", "parent_id").agg(
        F.max("last_visit").alias("last_visit"),
        F.sum("home").alias("lounge_home_visit_count"),
        F.sum("search").alias("search_count_total"),
        F.sum("material").alias("mtrl_search_count"),
        F.sum("coaching").alias("ai_reading_coaching_total"),
    )
    return per_parent.select(
        "run_date",
        "parent_id",
        elapsed_months("last_visit", F.col("run_date").cast("timestamp_ntz"), timestamps=True).alias("months_since_last_visit"),
        "lounge_home_visit_count",
        "search_count_total",
        "mtrl_search_count",
        "ai_reading_coaching_total",
    )


def parent_age_backfill(customer_records: DataFrame, contracts: DataFrame, run_dates: list[date]) -> DataFrame:
    """Eligible customers' ages as of each run date.

    The newest record is chosen once: latest ``updated_at``, then a valid
    birth date, then the earliest one. An earlier birth date never gives a
    smaller age, so this is the record of greatest age at every run date.
    """
    eligible = eligible_contracts(contracts).select(F.col("parent_id").alias("customer_id"))
    recs = customer_records.join(eligible, "customer_id", "left_semi").select(
        "customer_id", "updated_at", parse_birth_date("birth_ymd").alias("birth")
    )
    order = [F.col("updated_at"), F.col("birth").isNotNull(), F.datediff(F.lit(date(9999, 12, 31)), F.col("birth"))]
    newest = latest_per_key(recs, ["customer_id"], order, ["birth"])
    dates = F.array(*[F.lit(r) for r in sorted(run_dates)])
    per_date = newest.withColumn("run_date", F.explode(dates))
    return per_date.select(
        "run_date",
        F.col("customer_id").alias("parent_id"),
        elapsed_years("birth", F.col("run_date")).cast("bigint").alias("age"),
    )


def parent_features_backfill(
    purchases: DataFrame,
    snapshots: DataFrame,
    customer_records: DataFrame,
    contracts: DataFrame,
    menu_log: DataFrame,
    menus: DataFrame,
    materials: DataFrame,
    memberships: DataFrame,
    run_dates: list[date],
) -> DataFrame:
    """Complete parent feature rows as of each run date, as :func:`parent_features` per date."""
    def complete(df: DataFrame, cols) -> DataFrame:
        cond = F.col("parent_id").isNotNull()
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return df.where(cond)

    rfm = complete(purchase_rfm_backfill(purchases, run_dates, point_in_time=False), RFM_COLUMNS)
    points = complete(latest_points(snapshots), ["remain_point"])
    age = complete(parent_age_backfill(customer_records, contracts, run_dates), ["age"])
    activity = complete(app_activity_backfill(menu_log, menus, materials, memberships, run_dates), codes.APP_FEATURES)
    merged = rfm.join(points, "parent_id").join(age, ["run_date", "parent_id"]).join(activity, ["run_date", "parent_id"])
    return merged.select("run_date", "parent_id", *RFM_COLUMNS, "remain_point", "age", *codes.APP_FEATURES)
