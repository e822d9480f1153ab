"""Operations reports: delivery delays, reviews, payments and order funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.cleaning import parse_count
from marketlens.functions.measures import (
    days_between, mean, mean_days, month_index, pct, ratio, round_half_up, seconds_between,
)
from marketlens.plans.customers import active
from marketlens.plans.prepared import Prepared
from marketlens.plans.sales import CANCELED, DELIVERED, delivered_orders

#: Delay bands of delivery against its estimate, in days: (label, low, high).
DELAY_BANDS = (
    ("early", None, -1),
    ("on_the_day", 0, 0),
    ("late_1_3", 1, 3),
    ("late_4_7", 4, 7),
    ("late_8_plus", 8, None),
)


def delay_vs_review(t: Prepared) -> DataFrame:
    """Calendar days between actual and estimated delivery beside each review
    score, for delivered orders with both times valid; an order repeats once
    per review."""
    rows = t.reviewed_orders.where((F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
                                   & F.col("order_estimated_delivery_date").isNotNull())
    return rows.select("order_id",
                       days_between("order_estimated_delivery_date", "order_delivered_customer_date")
                       .cast("int").alias("delivery_delay_days"),
                       "review_score")


def delay_band(days):
    expr = None
    for label, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def delay_impact(t: Prepared) -> DataFrame:
    """Review count, mean score and share of low scores per delivery-delay band."""
    rows = delay_vs_review(t).withColumn("band", delay_band(F.col("delivery_delay_days")))
    out = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored"),
        mean("review_score").alias("avg_score"),
        F.count_if(F.col("review_score") <= 2).alias("_low"),
    )
    order = F.when(F.col("band") == "early", 0)
    for i, (label, _, _) in enumerate(DELAY_BANDS[1:], start=1):
        order = order.when(F.col("band") == label, i)
    return out.select("band", "reviews", "scored", "avg_score",
                      pct("_low", "scored").alias("low_score_pct")).orderBy(order)


def delivery_performance_by_state(t: Prepared) -> DataFrame:
    """Delivery time and late-delivery rate per customer state, delivered orders."""
    rows = delivered_orders(t).join(t.customers.select("customer_id", "customer_state"), "customer_id")
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    judged = delivered.isNotNull() & estimated.isNotNull()
    out = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        mean_days(seconds_between("order_purchase_timestamp", delivered)).alias("avg_delivery_days"),
        F.count_if(judged).alias("judged_orders"),
        F.count_if(judged & (F.to_date(delivered) > F.to_date(estimated))).alias("late_orders"),
    )
    return out.withColumn("late_pct", pct("late_orders", "judged_orders")).orderBy(
        F.asc_nulls_first("customer_state"))


def approval_lag_by_payment_type(t: Prepared) -> DataFrame:
    """Hours from purchase to payment approval per payment type, each distinct
    (order, type) pair counted once."""
    pairs = t.payments.select("order_id", F.lower(F.trim("payment_type")).alias("payment_type")).distinct()
    orders = t.orders.where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_approved_at").isNotNull())
    rows = pairs.join(orders.select("order_id", seconds_between("order_purchase_timestamp", "order_approved_at")
                                    .alias("secs")), "order_id")
    out = rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        ratio(F.sum("secs"), F.count(F.lit(1)) * 3600).alias("avg_lag_hours"),
        ratio(F.max("secs"), F.lit(3600)).alias("max_lag_hours"),
        F.count_if(F.col("secs") > 24 * 3600).alias("over_24h"),
    )
    return out.orderBy(F.asc_nulls_first("payment_type"))


def review_response_time(t: Prepared) -> DataFrame:
    """Per review score: reviews, answered ones, mean hours to answer and the
    number carrying a comment with a non-blank character."""
    r = t.reviews_with_text.withColumn("secs", seconds_between("review_creation_date", "review_answer_timestamp"))
    out = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answer_timestamp").alias("answered"),
        ratio(F.sum("secs"), F.count("secs") * 3600).alias("avg_response_hours"),
        F.count_if(F.col("review_comment_message").rlike(r"(?U)\S")).alias("with_comment"),
    )
    return out.orderBy(F.asc_nulls_first("review_score"))


def order_categories(t: Prepared) -> DataFrame:
    """Distinct (order, English category) pairs of the orders' items; an
    unknown or untranslated product gives a null category.  The result is
    distinct, so repeated item rows cannot change it and the raw items are
    read without removing copies first."""
    return (t.raw.order_items.select("order_id", "product_id")
            .join(t.products.select("product_id", "product_category_name_english"), "product_id", "left")
            .select("order_id", F.col("product_category_name_english").alias("category")).distinct())


def review_score_distribution(t: Prepared) -> DataFrame:
    """Share of each review score within each English category; a review counts
    once for every category of its order's items."""
    scored = t.reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    rows = scored.join(order_categories(t), "order_id")
    counts = rows.groupBy("category", "review_score").agg(F.count(F.lit(1)).alias("reviews"))
    per_category = F.sum("reviews").over(Window.partitionBy("category"))  # at most five rows each
    return counts.select("category", "review_score", "reviews",
                         pct("reviews", per_category).alias("share_pct")) \
        .orderBy(F.asc_nulls_last("category"), "review_score")


def category_copurchase_pairs(t: Prepared, min_orders: int = 2) -> DataFrame:
    """Pairs of English categories bought together in at least ``min_orders``
    orders, with their share of multi-category orders and their lift.

    Each order is reduced to its sorted set of distinct non-null categories,
    which the category catalogue bounds, not the data volume, and orders with
    the same set are counted together.  Every distinct set then emits, in one
    pass, a row per category, a row per pair and two total rows, all weighted
    by its order count, and one aggregate sums them.  That result is bounded
    by the catalogue (categories plus pairs plus two), so windows over it
    attach each pair's category counts and the totals without joins or a
    round trip through the driver.
    """
    oc = order_categories(t).where(F.col("category").isNotNull())
    per_order = oc.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("cats"))
    baskets = per_order.groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    cats, size = F.col("cats"), F.size("cats")

    def entry(kind, a, b):
        return F.struct(F.lit(kind).alias("kind"), a.cast("string").alias("a"), b.cast("string").alias("b"))

    nothing = F.lit(None)
    singles = F.transform(cats, lambda c: entry("category", c, nothing))
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), size - 1),
        lambda i: F.transform(F.slice(cats, i + 1, size - i), lambda b: entry("pair", F.element_at(cats, i), b))))
    totals = F.when(size >= 2, F.array(entry("orders", nothing, nothing), entry("multi", nothing, nothing))) \
        .otherwise(F.array(entry("orders", nothing, nothing)))
    entries = F.when(size >= 2, F.concat(singles, pairs, totals)).otherwise(F.concat(singles, totals))
    sums = (baskets.select(F.explode(entries).alias("e"), "n").select("e.*", "n")
            .groupBy("kind", "a", "b").agg(F.sum("n").alias("v")))

    def value_of(kind):
        return F.max(F.when(F.col("kind") == kind, F.col("v")))

    is_pair = F.col("kind") == "pair"
    everything = Window.partitionBy()  # categories plus pairs plus two rows
    out = (sums.withColumn("ca", value_of("category").over(Window.partitionBy("a")))
           .withColumn("cb", value_of("category").over(
               Window.partitionBy(F.when(is_pair, F.col("b")).otherwise(F.col("a")))))
           .withColumn("n_orders", value_of("orders").over(everything))
           .withColumn("multi", value_of("multi").over(everything))
           .where(is_pair & (F.col("v") >= min_orders)))
    return out.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"),
                      F.col("v").cast("long").alias("orders"),
                      pct("v", "multi", 4).alias("share_pct"),
                      ratio(F.col("v") * F.col("n_orders"), F.col("ca") * F.col("cb"), 4).alias("lift")) \
        .orderBy(F.desc("orders"), "category_a", "category_b")


def weekday_hour_orders(t: Prepared) -> DataFrame:
    """Orders of any status by weekday (1 Monday … 7 Sunday) and hour of purchase."""
    ts = F.col("order_purchase_timestamp")
    counts = t.orders.where(ts.isNotNull()).groupBy(
        (F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"))
    everything = F.sum("orders").over(Window.partitionBy())  # at most 168 rows
    return counts.select("weekday", "hour", "orders", pct("orders", everything).alias("share_pct")) \
        .orderBy("weekday", "hour")


def order_status_funnel(t: Prepared) -> DataFrame:
    """Orders per status with how many have items, payments and reviews."""
    def has(df, name):
        return df.select("order_id").distinct().withColumn(name, F.lit(True))
    rows = (t.orders.select("order_id", "order_status")
            .join(has(t.raw.order_items, "_i"), "order_id", "left")
            .join(has(t.raw.order_payments, "_p"), "order_id", "left")
            .join(has(t.raw.order_reviews, "_r"), "order_id", "left"))
    counts = rows.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_i").alias("with_items"), F.count("_p").alias("with_payments"), F.count("_r").alias("with_reviews"))
    everything = F.sum("orders").over(Window.partitionBy())  # one row per status
    return counts.select("order_status", "orders", pct("orders", everything).alias("share_pct"),
                         "with_items", "with_payments", "with_reviews").orderBy(F.desc("orders"))


def payment_mix(t: Prepared) -> DataFrame:
    """Payments, orders, value and instalments per payment type."""
    counts = t.payments.groupBy(F.lower(F.trim("payment_type")).alias("payment_type")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(38,2)").alias("total_value"),
        mean("payment_installments").alias("avg_installments"),
    )
    everything = F.sum("total_value").over(Window.partitionBy())  # one row per type
    return counts.select("payment_type", "payments", "orders", "total_value", "avg_installments",
                         pct("total_value", everything).alias("share_of_value_pct")) \
        .orderBy(F.desc_nulls_last("total_value"))


def _order_scores(t: Prepared) -> DataFrame:
    return (t.reviews.where(F.col("review_score").isNotNull())
            .groupBy("order_id").agg(F.avg(F.col("review_score").cast("double")).alias("order_score")))


def seller_shipping_sla(t: Prepared) -> DataFrame:
    """Per seller, the share of items handed to the carrier after the shipping limit."""
    orders = t.orders.where(F.col("order_delivered_carrier_date").isNotNull()) \
        .select("order_id", "order_delivered_carrier_date")
    rows = t.items.where(F.col("shipping_limit_date").isNotNull()).join(orders, "order_id")
    out = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("late_items"))
    return out.withColumn("late_pct", pct("late_items", "items")).orderBy("seller_id")


def seller_scorecard(t: Prepared) -> DataFrame:
    """One row per seller: orders, delivered orders and sales, on-time share,
    review score and cancellation rate, each order counted once."""
    per_order = t.items.groupBy("seller_id", "order_id").agg(F.sum("price").alias("p"))
    rows = (per_order.join(t.orders.select("order_id", "order_status", "order_delivered_customer_date",
                                           "order_estimated_delivery_date"), "order_id", "left")
            .join(_order_scores(t), "order_id", "left"))
    is_delivered = F.col("order_status") == DELIVERED
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    judged = is_delivered & delivered.isNotNull() & estimated.isNotNull()
    out = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_delivered).alias("delivered_orders"),
        F.sum(F.when(is_delivered, F.col("p"))).cast("decimal(38,2)").alias("delivered_sales"),
        F.count_if(judged).alias("_judged"),
        F.count_if(judged & (F.to_date(delivered) <= F.to_date(estimated))).alias("_on_time"),
        round_half_up(F.avg("order_score")).alias("avg_review_score"),
        F.count_if(F.col("order_status") == CANCELED).alias("_canceled"),
    )
    return out.select("seller_id", "orders", "delivered_orders", "delivered_sales",
                      pct("_on_time", "_judged").alias("on_time_pct"), "avg_review_score",
                      pct("_canceled", "orders").alias("cancellation_rate_pct")).orderBy("seller_id")


def order_facts(t: Prepared) -> DataFrame:
    """One wide row per order: status, valid times, person and address, item,
    payment and review totals, and the delivery delay in days."""
    items = t.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").cast("decimal(38,2)").alias("items_price"),
        F.sum("freight_value").cast("decimal(38,2)").alias("items_freight"),
        F.sum("gross").cast("decimal(38,2)").alias("items_gross"))
    pays = t.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").cast("decimal(38,2)").alias("paid_value"))
    revs = t.reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"))
    rows = (t.orders.join(t.customers.select("customer_id", "customer_unique_id", "customer_city",
                                             "customer_state"), "customer_id", "left")
            .join(items, "order_id", "left").join(pays, "order_id", "left").join(revs, "order_id", "left"))
    return rows.select(
        "order_id", "customer_unique_id", "customer_city", "customer_state", "order_status",
        F.col("order_purchase_timestamp").alias("purchase_ts"), F.col("order_approved_at").alias("approved_ts"),
        F.col("order_delivered_carrier_date").alias("carrier_ts"),
        F.col("order_delivered_customer_date").alias("delivered_ts"),
        F.col("order_estimated_delivery_date").alias("estimated_ts"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"), "items_price", "items_freight", "items_gross",
        F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"), "paid_value",
        F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"), "avg_review_score",
        days_between("order_estimated_delivery_date", "order_delivered_customer_date").cast("int")
        .alias("delay_days"),
    )


def category_delivery_delay(t: Prepared) -> DataFrame:
    """Per English category: delivered orders holding it, the mean calendar days
    of delivery against the estimate (negative is early) and the late share,
    over orders with both dates valid.  An order counts once per category."""
    orders = delivered_orders(t).select(
        "order_id",
        days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay"))
    rows = order_categories(t).join(orders, "order_id")
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("delay").alias("judged_orders"),
        mean("delay").alias("avg_days_vs_estimate"),
        F.count_if(F.col("delay") > 0).alias("late_orders"),
    )
    return out.withColumn("late_pct", pct("late_orders", "judged_orders")).orderBy(
        F.asc_nulls_last("category"))


#: Instalment-count bands of a payment: (label, low, high), ends inclusive.
INSTALLMENT_BANDS = (
    ("0", 0, 0),
    ("1", 1, 1),
    ("2-3", 2, 3),
    ("4-6", 4, 6),
    ("7-10", 7, 10),
    ("11+", 11, None),
)


def installment_band(n):
    """Band label of an instalment count; null for a null or negative count."""
    expr = None
    for label, lo, hi in INSTALLMENT_BANDS:
        cond = n >= lo if hi is None else n.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def installment_value_bands(t: Prepared) -> DataFrame:
    """Per payment type and instalment band: payment rows, distinct orders,
    total and mean payment value, to see how credit terms follow order size.
    Every payment row counts, as the payments table has no key."""
    rows = t.payments.select(
        F.lower(F.trim("payment_type")).alias("payment_type"),
        installment_band(F.col("payment_installments")).alias("installment_band"),
        F.col("payment_installments").alias("_n"), "order_id", "payment_value")
    out = rows.groupBy("payment_type", "installment_band").agg(
        F.min("_n").alias("_lo"),
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(38,2)").alias("total_value"),
        mean("payment_value").alias("avg_payment_value"),
    )
    return out.orderBy(F.asc_nulls_last("payment_type"), F.asc_nulls_last("_lo")).drop("_lo")


def seller_state_reviews(t: Prepared) -> DataFrame:
    """Per seller state: delivered orders holding its sellers' items, how many
    were reviewed, the mean of the orders' review scores and the share of
    reviewed orders scoring 2 or less.  An order counts once per state, with
    the mean of its non-null review scores."""
    states = (t.items.select("order_id", "seller_id")
              .join(t.sellers.select("seller_id", F.trim("seller_state").alias("seller_state")), "seller_id")
              .select("seller_state", "order_id").distinct())
    rows = (states.join(delivered_orders(t).select("order_id"), "order_id")
            .join(_order_scores(t), "order_id", "left"))
    out = rows.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("order_score").alias("reviewed_orders"),
        round_half_up(F.avg("order_score")).alias("avg_review_score"),
        F.count_if(F.col("order_score") <= 2).alias("low_score_orders"),
    )
    return out.withColumn("low_score_pct", pct("low_score_orders", "reviewed_orders")).orderBy(
        F.asc_nulls_first("seller_state"))


def seller_response_by_category(t: Prepared) -> DataFrame:
    """Per English category: orders handed to the carrier, the mean days from
    approval to that handoff, and the share handed over after the latest
    shipping limit of the category's items in the order.

    An order counts once per category of its items; only orders with valid
    approval and carrier times count.  Each (order, category) is one small
    aggregate, so an order with many items of one category adds one row.
    Repeated item rows change neither the grouping nor the maximum, so the raw
    items are read without removing copies and the scan keeps three columns.
    """
    limits = (t.raw.order_items.select("order_id", "product_id", "shipping_limit_date")
              .join(t.products.select("product_id", "product_category_name_english"), "product_id", "left")
              .groupBy("order_id", F.col("product_category_name_english").alias("category"))
              .agg(F.max("shipping_limit_date").alias("shipping_limit")))
    handed = t.orders.where(F.col("order_approved_at").isNotNull() & F.col("order_delivered_carrier_date").isNotNull()) \
        .select("order_id", "order_delivered_carrier_date",
                seconds_between("order_approved_at", "order_delivered_carrier_date").alias("secs"))
    rows = limits.join(handed, "order_id")
    judged = F.col("shipping_limit").isNotNull()
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        mean_days("secs").alias("avg_handoff_days"),
        F.count_if(judged).alias("judged_orders"),
        F.count_if(judged & (F.col("order_delivered_carrier_date") > F.col("shipping_limit"))).alias("late_handoffs"),
    )
    return out.withColumn("late_handoff_pct", pct("late_handoffs", "judged_orders")).orderBy(
        F.asc_nulls_last("category"))


def monthly_delivery_promise(t: Prepared) -> DataFrame:
    """Per purchase month of delivered orders: the mean promised calendar days
    (purchase date to estimated date), the mean actual days to delivery, the
    mean calendar days the delivery beat the estimate by (negative is late)
    and the late share, over orders with all three times valid.  Shows whether
    promises kept pace with delivery."""
    purchase, delivered, estimated = (F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"),
                                      F.col("order_estimated_delivery_date"))
    rows = delivered_orders(t).where(purchase.isNotNull() & delivered.isNotNull() & estimated.isNotNull()).select(
        F.date_format(purchase, "yyyy-MM").alias("month"),
        days_between(purchase, estimated).alias("promised"),
        seconds_between(purchase, delivered).alias("secs"),
        days_between(delivered, estimated).alias("slack"))
    out = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        mean("promised").alias("avg_promised_days"),
        mean_days("secs").alias("avg_actual_days"),
        mean("slack").alias("avg_slack_days"),
        F.count_if(F.col("slack") < 0).alias("late_orders"),
    )
    return out.withColumn("late_pct", pct("late_orders", "orders")).orderBy("month")


def seller_cohort_retention(t: Prepared) -> DataFrame:
    """Sellers by the month of their first sale on a live order (status known
    and not canceled, valid purchase time), and how many of each cohort sell
    again 0, 1, 2, … months later.

    Items are first reduced to distinct (seller, month) pairs, so the window
    finding each seller's first month sorts at most one row per calendar month
    of that seller, however many items the seller has.
    """
    live = t.orders.where(active() & F.col("order_purchase_timestamp").isNotNull()) \
        .select("order_id", month_index("order_purchase_timestamp").alias("mi"))
    months = (t.raw.order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
              .join(live, "order_id").select("seller_id", "mi").distinct())
    first = F.min("mi").over(Window.partitionBy("seller_id"))
    since = months.withColumn("first_mi", first).withColumn("months_since", (F.col("mi") - F.col("first_mi")).cast("int"))
    counts = since.groupBy("first_mi", "months_since").agg(F.count(F.lit(1)).alias("active_sellers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_sellers"))).over(Window.partitionBy("first_mi"))
    return counts.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("first_mi") / 12).cast("int"),
                        (F.col("first_mi") % 12 + 1).cast("int")).alias("cohort_month"),
        "months_since", "cohort_size", "active_sellers",
        pct("active_sellers", "cohort_size").alias("retention_pct")).orderBy("cohort_month", "months_since")


#: Photo-count bands of a product listing: (label, low, high), ends inclusive.
PHOTO_BANDS = (
    ("0", 0, 0),
    ("1", 1, 1),
    ("2-3", 2, 3),
    ("4-6", 4, 6),
    ("7+", 7, None),
)


def listing_quality_reviews(t: Prepared) -> DataFrame:
    """Review scores of delivered orders by the photo count of the products
    bought: per photo band (null when the count is missing or unreadable),
    products, (order, product) pairs, those reviewed, their mean order score
    and the share scoring 2 or less.  An order counts once per distinct
    product, with the mean of its non-null review scores; a product listed
    twice takes its smallest readable count."""
    photos = F.col("_photos")
    band = None
    for label, lo, hi in PHOTO_BANDS:
        cond = photos >= lo if hi is None else photos.between(lo, hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    products = t.raw.products.groupBy("product_id").agg(F.min(parse_count("product_photos_qty")).alias("_photos")) \
        .withColumn("photo_band", band)
    pairs = (t.raw.order_items.select("order_id", "product_id").distinct()
             .join(delivered_orders(t).select("order_id"), "order_id")
             .join(products, "product_id")
             .join(_order_scores(t), "order_id", "left"))
    out = pairs.groupBy("photo_band").agg(
        F.min("_photos").alias("_lo"),
        F.countDistinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("order_products"),
        F.count("order_score").alias("reviewed"),
        round_half_up(F.avg("order_score")).alias("avg_review_score"),
        F.count_if(F.col("order_score") <= 2).alias("low_score"),
    )
    return out.withColumn("low_score_pct", pct("low_score", "reviewed")).orderBy(F.asc_nulls_first("_lo")) \
        .drop("_lo")
