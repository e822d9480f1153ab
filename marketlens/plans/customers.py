"""Customer reports: order value, lifetime value, RFM, retention and cohorts.

A *person* is ``customer_unique_id``; a customer record (``customer_id``)
belongs to one order.  People are reduced to small per-person or
per-(person, period) rows before any join, so a reseller with many orders
never multiplies rows, and windows only ever run over one person's few
periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.measures import (
    days_between, month_index, pct, quarter_index, quarter_label, ratio, round_half_up,
)
from marketlens.operators.tiles import TileSpec, add_tiles
from marketlens.operators.topk import top_k_per_group
from marketlens.plans.prepared import Prepared

CANCELED = "canceled"

ONE_TIME = "One-Time Buyer"
REPEAT = "Repeat Buyer"

#: RFM segment rules, first match wins: (label, condition on tiles r, f, m).
SEGMENT_RULES = (
    ("Champions", lambda r, f, m: (r == 5) & (f == 5) & (m == 5)),
    ("Loyal Customers", lambda r, f, m: (r == 5) & (f >= 4)),
    ("Potential Loyalist", lambda r, f, m: (r >= 4) & (f <= 3)),
    ("Need Attention", lambda r, f, m: (r >= 3) & (f >= 3) & (m >= 3)),
    ("Lost", lambda r, f, m: (r == 1) & (f == 1) & (m == 1)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f <= 2)),
)
OTHERS = "Others"


def active(status_col: str = "order_status"):
    """Orders that make a person active: status neither null nor canceled."""
    s = F.col(status_col)
    return s.isNotNull() & (s != CANCELED)


def order_people(t: Prepared) -> DataFrame:
    """Orders with their customer record's person and trimmed address; orders
    whose record is missing drop out."""
    return t.people_orders


def order_totals(t: Prepared) -> DataFrame:
    """Total paid per order (every payment row counts), with person and address,
    for orders of any status whose customer record exists and that have payments."""
    return t.paid_orders.select(
        "order_id", "customer_unique_id", F.col("customer_unique_id").alias("customer_name"),
        "customer_city", "customer_state", "order_purchase_timestamp", "order_total_value")


def lifetime_value(t: Prepared) -> DataFrame:
    """Lifetime revenue, paid orders, average order value and tenure in days per
    person and address."""
    keys = ["customer_unique_id", "customer_name", "customer_city", "customer_state"]
    agg = order_totals(t).groupBy(*keys).agg(
        F.sum("order_total_value").cast("decimal(38,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),  # order_totals has one row per order
        days_between(F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")).cast("long")
        .alias("total_stay_days"),
    )
    return agg.select(*keys, ratio("total_revenue", "total_orders").alias("avg_order_value"),
                      "total_revenue", "total_orders", "total_stay_days")


def rfm_measures(t: Prepared) -> DataFrame:
    """Per person over orders with items (any status): recency (really the days
    from first to last purchase), frequency (orders) and monetary (mean gross
    per item, 2 dp), with the buyer type.  Items are reduced to orders first."""
    agg = t.bought_orders.groupBy("customer_unique_id").agg(
        days_between(F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")).cast("long")
        .alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        ratio(F.sum("items_gross"), F.sum("n_gross")).alias("monetary"),
    )
    return agg.withColumn("buyer_type", F.when(F.col("frequency") == 1, ONE_TIME).otherwise(REPEAT))


def segment(r, f, m):
    """The RFM segment label of three tile columns."""
    expr = None
    for label, rule in SEGMENT_RULES:
        cond = rule(r, f, m)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHERS)


def rfm_segments(t: Prepared, measures: DataFrame | None = None) -> DataFrame:
    """Quintile tiles of recency ascending, frequency descending and monetary
    descending (nulls first, ties by person id), the 'r-f-m' string and segment.

    As in the original report, the most frequent and highest-spending people
    get tile 1 while the labels treat 5 as best; this is kept on purpose.
    """
    m = rfm_measures(t) if measures is None else measures
    tiled = add_tiles(m, [TileSpec("recency_tile", "recency"),
                          TileSpec("frequency_tile", "frequency", descending=True),
                          TileSpec("monetary_tile", "monetary", descending=True)],
                      id_col="customer_unique_id")
    r, f, mo = F.col("recency_tile"), F.col("frequency_tile"), F.col("monetary_tile")
    return tiled.select(
        "customer_unique_id", "recency", "frequency", "monetary", "buyer_type",
        "recency_tile", "frequency_tile", "monetary_tile",
        F.concat(r.cast("string"), F.lit("-"), f.cast("string"), F.lit("-"), mo.cast("string"))
        .alias("rfm_score_string"),
        segment(r, f, mo).alias("rfm_segment"),
    )


def customer_lifecycle(t: Prepared) -> DataFrame:
    """Lifetime value per person and address beside that person's RFM measures,
    score string, buyer type and segment; people in only one side drop out."""
    ltv = lifetime_value(t)
    rfm = rfm_segments(t)
    out = ltv.join(rfm, "customer_unique_id")
    return out.select(
        "customer_unique_id", "customer_name", "customer_city", "customer_state",
        F.col("avg_order_value").alias("AOV"), "total_revenue", "total_orders", "total_stay_days",
        "recency", "frequency", "monetary", "rfm_score_string", "buyer_type", "rfm_segment",
    ).orderBy(F.desc_nulls_last("total_revenue"), "customer_unique_id", "customer_city", "customer_state")


def active_quarters(t: Prepared) -> DataFrame:
    """Distinct (person, calendar quarter) pairs of non-canceled orders with a
    known status; a null purchase time gives a null quarter."""
    rows = order_people(t).where(active() & F.col("customer_unique_id").isNotNull())
    ts = F.col("order_purchase_timestamp")
    return rows.select("customer_unique_id", quarter_label(ts).alias("quarter"),
                       quarter_index(ts).cast("int").alias("quarter_index")).distinct()


def quarterly_retention(t: Prepared) -> DataFrame:
    """Per quarter: active people, those active again in the very next quarter
    (Q4 leads to Q1), the rest, and both rates.  The next active quarter of
    each person comes from ``lead`` over that person's few quarters."""
    aq = active_quarters(t)
    nxt = F.lead("quarter_index").over(Window.partitionBy("customer_unique_id")
                                       .orderBy(F.asc_nulls_first("quarter_index")))
    flagged = aq.withColumn("retained", F.coalesce(nxt == F.col("quarter_index") + 1, F.lit(False)))
    out = flagged.groupBy(F.col("quarter").alias("period_start")).agg(
        F.count(F.lit(1)).alias("customers_start"),
        F.count_if("retained").alias("customers_retained"),
    ).withColumn("customers_lost", F.col("customers_start") - F.col("customers_retained"))
    return out.select("period_start", "customers_start", "customers_retained", "customers_lost",
                      pct("customers_retained", "customers_start").alias("retention_rate_pct"),
                      pct("customers_lost", "customers_start").alias("churn_rate_pct")) \
        .orderBy(F.asc_nulls_first("period_start"))


def customer_cohorts(t: Prepared) -> DataFrame:
    """First purchase year per (person, state) over dated, non-canceled orders."""
    rows = order_people(t).where(active() & F.col("order_purchase_timestamp").isNotNull())
    return rows.groupBy("customer_unique_id", "customer_state").agg(
        F.min(F.year("order_purchase_timestamp")).cast("int").alias("cohort_year"))


def state_cohort_revenue(t: Prepared) -> DataFrame:
    """Yearly gross of each (state, first-year) cohort from the cohort year on,
    with its share of the cohort's year-0 revenue.  Revenue counts all of a
    person's orders, any state and status, so a person seen under two states
    adds to both cohorts.  Revenue is reduced to (person, year) first."""
    cohorts = customer_cohorts(t)
    person_year = (t.bought_orders.where(F.col("order_purchase_timestamp").isNotNull())
                   .groupBy("customer_unique_id", F.year("order_purchase_timestamp").cast("int").alias("order_year"))
                   .agg(F.sum("items_gross").alias("g")))
    joined = cohorts.join(person_year, "customer_unique_id").where(F.col("order_year") >= F.col("cohort_year"))
    totals = joined.groupBy("customer_state", "cohort_year", "order_year").agg(
        F.sum("g").cast("decimal(38,2)").alias("total_revenue"))
    totals = totals.withColumn("years_since_cohort", (F.col("order_year") - F.col("cohort_year")).cast("int"))
    base = F.max(F.when(F.col("years_since_cohort") == 0, F.col("total_revenue"))).over(
        Window.partitionBy("customer_state", "cohort_year"))
    return totals.select(
        "customer_state", "cohort_year", "order_year", "years_since_cohort",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        pct("total_revenue", base).alias("pct_of_initial_revenue"),
    ).orderBy(F.asc_nulls_first("customer_state"), "cohort_year", "years_since_cohort")


def buyer_mix(t: Prepared) -> DataFrame:
    """People, orders and share of people for one-time versus repeat buyers."""
    per_type = rfm_measures(t).groupBy("buyer_type").agg(
        F.count(F.lit(1)).alias("people"), F.sum("frequency").alias("orders"))
    everyone = F.sum("people").over(Window.partitionBy())  # at most two rows
    return per_type.select("buyer_type", "people", "orders",
                           pct("people", everyone).alias("share_of_people_pct"),
                           ratio("orders", "people").alias("orders_per_person")).orderBy("buyer_type")


def _order_value(t: Prepared, keys: list[str]) -> DataFrame:
    agg = order_totals(t).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.sum("order_total_value").cast("decimal(38,2)").alias("total_paid"))
    return agg.withColumn("avg_order_value", ratio("total_paid", "paid_orders"))


def state_order_value(t: Prepared) -> DataFrame:
    """Average paid order value per customer state."""
    return _order_value(t, ["customer_state"]).orderBy(F.desc_nulls_last("avg_order_value"), "customer_state")


def city_order_value(t: Prepared) -> DataFrame:
    """Average paid order value per customer state and city; spellings that
    differ in case or accents stay apart."""
    return _order_value(t, ["customer_state", "customer_city"]).orderBy(
        F.desc_nulls_last("avg_order_value"), "customer_state", "customer_city")


def top_customers_per_state(t: Prepared, n: int = 10) -> DataFrame:
    """The n highest-paying people of each customer state."""
    per_person = (order_totals(t).where(F.col("customer_unique_id").isNotNull())
                  .groupBy("customer_state", "customer_unique_id")
                  .agg(F.sum("order_total_value").cast("decimal(38,2)").alias("total_paid"),
                       F.count(F.lit(1)).alias("paid_orders")))
    ranked = top_k_per_group(per_person, ["customer_state"],
                             [F.desc_nulls_last("total_paid"), F.asc("customer_unique_id")], n,
                             spread_by=["customer_unique_id"])
    return ranked.select("customer_state", F.col("rank").cast("int"), "customer_unique_id", "total_paid",
                         "paid_orders").orderBy(F.asc_nulls_first("customer_state"), "rank")


def active_orders(t: Prepared) -> DataFrame:
    """Orders that count for purchase timing: known non-canceled status, a valid
    purchase time and an existing record with a person."""
    return order_people(t).where(active() & F.col("order_purchase_timestamp").isNotNull()
                                 & F.col("customer_unique_id").isNotNull())


def _person_months(t: Prepared) -> DataFrame:
    """Per (person, month index): orders, plus the person's first month."""
    per_month = active_orders(t).groupBy("customer_unique_id",
                                         month_index("order_purchase_timestamp").alias("mi")).agg(
        F.count(F.lit(1)).alias("orders"))
    first = F.min("mi").over(Window.partitionBy("customer_unique_id"))
    return per_month.withColumn("first_mi", first)


def _month_text(mi):
    return F.format_string("%04d-%02d", F.floor(mi / 12).cast("int"), (mi % 12 + 1).cast("int"))


def monthly_cohort_retention(t: Prepared) -> DataFrame:
    """Cohorts by month of first active order, and the share of each cohort
    active again 0, 1, 2, … months later."""
    pm = _person_months(t).withColumn("months_since", (F.col("mi") - F.col("first_mi")).cast("int"))
    counts = pm.groupBy("first_mi", "months_since").agg(F.count(F.lit(1)).alias("active_people"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_people"))).over(Window.partitionBy("first_mi"))
    out = counts.withColumn("cohort_size", size)
    return out.select(_month_text(F.col("first_mi")).alias("cohort_month"), "months_since", "cohort_size",
                      "active_people", pct("active_people", "cohort_size").alias("retention_pct")) \
        .orderBy("cohort_month", "months_since")


def new_vs_returning_monthly(t: Prepared) -> DataFrame:
    """Per month: people whose first active order falls in it versus returning
    people, with their orders."""
    pm = _person_months(t).withColumn("is_new", F.col("mi") == F.col("first_mi"))
    out = pm.groupBy("mi").agg(
        F.count_if("is_new").alias("new_people"),
        F.count_if(~F.col("is_new")).alias("returning_people"),
        F.sum(F.when(F.col("is_new"), F.col("orders")).otherwise(0)).alias("new_orders"),
        F.sum(F.when(~F.col("is_new"), F.col("orders")).otherwise(0)).alias("returning_orders"),
    )
    return out.select(_month_text(F.col("mi")).alias("month"), "new_people", "returning_people",
                      F.col("new_orders").cast("long"), F.col("returning_orders").cast("long"),
                      pct("new_people", F.col("new_people") + F.col("returning_people")).alias("new_share_pct")) \
        .orderBy("month")


def repeat_purchase_intervals(t: Prepared) -> DataFrame:
    """Per repeat buyer: gaps in days between consecutive active orders.

    Orders are reduced to (person, purchase date, orders that day) first.
    Consecutive gaps then come from ``lag`` over a person's distinct dates,
    which are bounded by the calendar however many orders the person has;
    same-day orders add gaps of 0, and the mean gap is the first-to-last span
    over the number of gaps.
    """
    days = active_orders(t).groupBy("customer_unique_id",
                                    F.to_date("order_purchase_timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("n"))
    prev = F.lag("d").over(Window.partitionBy("customer_unique_id").orderBy("d"))
    gaps = days.withColumn("gap", F.datediff("d", prev))
    per = gaps.groupBy("customer_unique_id").agg(
        F.sum("n").alias("n_orders"),
        F.min("gap").alias("min_distinct_gap"),
        F.max("gap").alias("max_gap"),
        F.max("n").alias("max_same_day"),
        F.datediff(F.max("d"), F.min("d")).alias("span"),
    ).where(F.col("n_orders") >= 2)
    min_gap = F.when(F.col("max_same_day") > 1, F.lit(0)).otherwise(F.col("min_distinct_gap"))
    return per.select(
        "customer_unique_id", F.col("n_orders").cast("long"), min_gap.cast("int").alias("min_gap_days"),
        F.coalesce(F.col("max_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
        ratio("span", F.col("n_orders") - 1).alias("mean_gap_days"),
        F.col("span").cast("int").alias("first_to_last_days"),
    ).orderBy("customer_unique_id")


def state_repeat_rate(t: Prepared) -> DataFrame:
    """Per customer state: people with an active order there, those with two or
    more, their orders and the repeat share.  Orders are first counted per
    (state, person), a partial aggregate, so a reseller with many orders or a
    state with a large share of people never sits whole in one task."""
    per_person = active_orders(t).groupBy("customer_state", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_person.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("n") >= 2).alias("repeat_people"),
        F.sum("n").alias("orders"),
    )
    return out.select("customer_state", "people", "repeat_people", F.col("orders").cast("long"),
                      pct("repeat_people", "people").alias("repeat_share_pct")) \
        .orderBy(F.asc_nulls_first("customer_state"))
