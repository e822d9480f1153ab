"""Sales reports: categories, sellers, months, cities, seasons and freight.

Every function takes a :class:`~marketlens.plans.prepared.Prepared` bundle
and returns a lazy DataFrame.  Joins run order → item → dimension; the large
joins are on ``order_id`` and shuffle on it, dimensions that turn out small
at run time are broadcast by adaptive execution, and aggregates combine
map-side before their shuffle, so a seller or category holding a large share
of the items does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.measures import (
    equirectangular_km, mean, mean_days, month_index, month_label, pct, quarter_label, ratio, round_half_up,
    seconds_between, year_month,
)
from marketlens.operators.topk import top_k, top_k_per_group
from marketlens.plans.prepared import Prepared, order_gross

DELIVERED = "delivered"
CANCELED = "canceled"


def delivered_orders(t: Prepared) -> DataFrame:
    return t.orders.where(F.col("order_status") == DELIVERED)


def delivered_items(t: Prepared) -> DataFrame:
    """Items of delivered orders, with their order's times and customer."""
    return t.ordered_items.where(F.col("order_status") == DELIVERED)


def with_distance(located: DataFrame) -> DataFrame:
    """Add the seller-to-customer distance in km."""
    return located.withColumn(
        "distance_km", equirectangular_km("customer_lat", "customer_lng", "seller_lat", "seller_lng"))


def located_items(t: Prepared, items: DataFrame) -> DataFrame:
    """Items whose customer record and seller exist and whose two zip prefixes
    have a location, with the seller-to-customer distance in km."""
    return with_distance(t.locate(items))


def category_kpis(t: Prepared) -> DataFrame:
    """Sales, freight, delivery time and seller-to-customer distance per English
    category, over items of delivered orders whose product, customer, seller and
    both zip locations exist.  ``total_orders`` counts item rows."""
    rows = with_distance(t.located_items).where(F.col("order_status") == DELIVERED).withColumn(
        "delivery_seconds", seconds_between("order_purchase_timestamp", "order_delivered_customer_date"))
    out = rows.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        round_half_up(F.sum("price")).alias("total_sales"),
        round_half_up(F.sum("freight_value")).alias("total_freight"),
        mean_days("delivery_seconds").alias("avg_delivery_time_days"),
        round_half_up(F.avg("distance_km")).alias("avg_distance_km"),
        ratio(F.sum("freight_value"), F.countDistinct("order_id")).alias("avg_freight_per_order"),
    )
    return out.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("category"))


def seller_category_kpis(t: Prepared) -> DataFrame:
    """Sales, review and cancellation figures per seller and category.  Items of
    any status are paired with each review of their order, so an order with two
    reviews counts its items twice, as in the original report."""
    out = t.reviewed_items.groupBy(F.col("seller_id").alias("seller_name"),
                       F.col("product_category_name_english").alias("category")).agg(
        F.count(F.lit(1)).alias("total_sales_volume"),
        F.floor(F.sum("price")).cast("long").alias("total_sales"),
        mean("review_score").alias("avg_review_score"),
        F.count_if("reviewed").alias("total_reviews"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == CANCELED).alias("canceled_orders"),
    ).withColumn("cancellation_rate_pct", pct("canceled_orders", "total_orders"))
    return out.orderBy(F.desc_nulls_last("total_sales"), "seller_name", F.asc_nulls_last("category"))


def monthly_sales(t: Prepared) -> DataFrame:
    """Item count and floored gross revenue per purchase month of delivered
    orders; items of orders without a valid purchase time form a null month."""
    rows = t.priced_items.where(F.col("order_status") == DELIVERED).withColumn(
        "_m", F.date_trunc("month", "order_purchase_timestamp"))
    out = rows.groupBy("_m").agg(
        F.count(F.lit(1)).alias("No_of_orders"),
        F.floor(F.sum("gross")).cast("long").alias("Total_Revenue"),
    )
    return out.orderBy(F.asc_nulls_first("_m")).select(
        month_label("_m").alias("Month_Year"), "No_of_orders", "Total_Revenue")


def city_sales(t: Prepared) -> DataFrame:
    """People, orders and floored gross revenue per customer state and city for
    delivered orders.  Items are first reduced to one row per order, so the
    order count is a plain count and only people need a distinct count."""
    rows = t.bought_orders.where(F.col("order_status") == DELIVERED)
    out = rows.groupBy("customer_state", "customer_city").agg(
        F.countDistinct("customer_unique_id").alias("Total_Customers"),
        F.count(F.lit(1)).alias("Total_Orders"),
        F.floor(F.sum("items_gross")).cast("long").alias("Total_Revenue"),
    )
    return out.orderBy(F.desc_nulls_last("Total_Revenue"), "customer_state", "customer_city")


def top_categories(t: Prepared, n: int = 10) -> DataFrame:
    """The n English categories with the most delivered items (null counting as
    a category), with their exact price sums."""
    rows = delivered_items(t).join(t.products.select("product_id", "product_category_name_english"),
                                   "product_id")
    agg = rows.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(38,2)").alias("total_sales"))
    ranked = top_k(agg, [F.desc("items"), F.desc_nulls_last("total_sales"), F.asc_nulls_last("category")], n)
    return ranked.select(F.col("rank").cast("int"), "category", "items", "total_sales").orderBy("rank")


def top_sellers(t: Prepared, n: int = 10) -> DataFrame:
    """The n sellers with the most delivered items, with orders and exact sales."""
    rows = delivered_items(t).join(t.sellers.select("seller_id"), "seller_id")
    agg = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("distinct_orders"),
        F.sum("price").cast("decimal(38,2)").alias("total_sales"))
    ranked = top_k(agg, [F.desc("items"), F.desc_nulls_last("total_sales"), F.asc("seller_id")], n)
    return ranked.select(F.col("rank").cast("int"), "seller_id", "items", "distinct_orders",
                         "total_sales").orderBy("rank")


def seasonality(t: Prepared) -> DataFrame:
    """Mean delivered gross of each month of the year over the years observed,
    and its ratio to the mean of all month totals."""
    rows = delivered_items(t).where(F.col("order_purchase_timestamp").isNotNull())
    months = rows.groupBy(F.year("order_purchase_timestamp").alias("y"),
                          F.month("order_purchase_timestamp").alias("month")).agg(
        F.sum("gross").alias("total")).where(F.col("total").isNotNull())
    per_month = months.groupBy("month").agg(F.count(F.lit(1)).alias("years"), F.sum("total").alias("s"))
    everything = Window.partitionBy()  # at most twelve rows
    all_gross, all_years = F.sum("s").over(everything), F.sum("years").over(everything)
    return per_month.select(
        F.col("month").cast("int"), "years",
        ratio("s", "years").alias("mean_month_gross"),
        ratio(F.col("s") * all_years, F.col("years") * all_gross, 4).alias("seasonal_index"),
    ).orderBy("month")


def _order_scores(t: Prepared) -> DataFrame:
    """Per order: the mean of its non-null review scores."""
    return (t.reviews.where(F.col("review_score").isNotNull())
            .groupBy("order_id").agg(F.avg(F.col("review_score").cast("double")).alias("order_score")))


def _service_quality(t: Prepared, owner_orders: DataFrame, key: str) -> DataFrame:
    rows = (owner_orders.join(t.orders.select("order_id", "order_status"), "order_id", "left")
            .join(_order_scores(t), "order_id", "left"))
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == CANCELED).alias("canceled_orders"),
        F.count("order_score").alias("reviewed_orders"),
        round_half_up(F.avg("order_score")).alias("avg_review_score"),
    ).withColumn("cancellation_rate_pct", pct("canceled_orders", "orders")).select(
        key, "orders", "canceled_orders", "cancellation_rate_pct", "reviewed_orders", "avg_review_score")


def seller_service_quality(t: Prepared) -> DataFrame:
    """Review score and cancellation rate per seller, each order counted once per
    seller whatever its status and however many items or reviews it has.
    The pairs are distinct, so the raw items serve without removing copies."""
    owner = t.raw.order_items.select("seller_id", "order_id").distinct()
    return _service_quality(t, owner, "seller_id").orderBy("seller_id")


def category_service_quality(t: Prepared) -> DataFrame:
    """Review score and cancellation rate per English category, each order
    counted once per category.  The pairs are distinct, so the raw items serve
    without removing copies."""
    owner = (t.raw.order_items.select("order_id", "product_id")
             .join(t.products.select("product_id", "product_category_name_english"), "product_id", "left")
             .select(F.col("product_category_name_english").alias("category"), "order_id").distinct())
    return _service_quality(t, owner, "category").orderBy(F.asc_nulls_last("category"))


#: Edges of the bands for freight as a share of the price.
FREIGHT_EDGES = (0.10, 0.25, 0.50)


def freight_band(freight, price, edges: tuple[float, ...] = FREIGHT_EDGES) -> Column:
    """The band of freight ÷ price, [0, e1), [e1, e2), …, by its lower edge; the price must be above 0."""
    freight, price = (F.col(c) if isinstance(c, str) else c for c in (freight, price))
    labels = [f"{edge:g}" for edge in (0, *edges)]
    band = F.lit(labels[-1])
    for label, edge in reversed(list(zip(labels, edges))):
        band = F.when(freight < price * F.lit(str(edge)).cast("decimal(10,6)"), label).otherwise(band)
    return band


def freight_behaviour(t: Prepared, edges: tuple[float, ...] = FREIGHT_EDGES) -> DataFrame:
    """Orders, mean size, mean gross and cancellation rate by the share freight
    adds to an order's price (summed freight ÷ summed price over items having
    both), in bands [0, e1), [e1, e2), … labelled by their lower edge."""
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_order = t.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("gross").alias("order_gross"),
        F.sum(F.when(both, F.col("price"))).alias("p"),
        F.sum(F.when(both, F.col("freight_value"))).alias("f"),
    ).where(F.col("p").isNotNull() & (F.col("p") != 0))
    rows = per_order.withColumn("band", freight_band("f", "p", edges)).join(t.orders.select("order_id", "order_status"), "order_id",
                                                   "left")
    out = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("orders"),
        ratio(F.sum("n_items"), F.count(F.lit(1))).alias("avg_items"),
        mean("order_gross").alias("avg_order_gross"),
        pct(F.count_if(F.col("order_status") == CANCELED), F.count(F.lit(1))).alias("cancellation_rate_pct"),
    )
    return out.orderBy(F.col("band").cast("double"))


def order_distances(t: Prepared) -> DataFrame:
    """Unrounded seller-to-customer distance of every item of any status whose
    order, customer record, seller and both zip locations exist."""
    items = t.items.join(t.orders.select("order_id", "customer_id"), "order_id")
    return located_items(t, items).select(
        "order_id", "order_item_id", "seller_id", "customer_zip_code_prefix", "seller_zip_code_prefix",
        "distance_km")


def state_flow_matrix(t: Prepared) -> DataFrame:
    """Delivered items, orders, gross and delivery days per seller-state to
    customer-state flow.  Items are first reduced to (seller state, order)."""
    rows = (delivered_items(t)
            .join(t.customers.select("customer_id", "customer_state"), "customer_id")
            .join(t.sellers.select("seller_id", F.trim("seller_state").alias("seller_state")), "seller_id"))
    per_order = rows.groupBy("seller_state", "customer_state", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross").alias("g"),
        F.first(seconds_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("secs"))
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("n").alias("items"), F.count(F.lit(1)).alias("orders"),
        F.sum("g").cast("decimal(38,2)").alias("gross"), mean_days("secs").alias("avg_delivery_days"),
    ).orderBy("seller_state", "customer_state")


def seller_revenue_concentration(t: Prepared) -> DataFrame:
    """Sellers ranked by exact delivered sales, with the cumulative share of all
    sales held by the sellers ranked at or above each one."""
    from marketlens.operators.ranking import running_rank

    rows = delivered_items(t).where(F.col("price").isNotNull())
    per_seller = rows.groupBy("seller_id").agg(F.sum("price").cast("decimal(38,2)").alias("revenue"))
    ranked = running_rank(per_seller, measure="revenue", id_col="seller_id", rank_col="rank",
                          running_col="_cum", total_col="_total")
    return ranked.select(
        "seller_id", F.col("rank").cast("long"), "revenue",
        pct("_cum", "_total", 4).alias("cumulative_share_pct"),
    ).orderBy("rank")


def top_products_per_category(t: Prepared, n: int = 5) -> DataFrame:
    """The n best-selling products of each English category by delivered items,
    then exact sales, then product id."""
    rows = delivered_items(t).join(t.products.select("product_id", "product_category_name_english"),
                                   "product_id")
    agg = rows.groupBy(F.col("product_category_name_english").alias("category"), "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(38,2)").alias("sales"))
    ranked = top_k_per_group(agg, ["category"],
                             [F.desc("items"), F.desc_nulls_last("sales"), F.asc("product_id")], n,
                             spread_by=["product_id"])
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "items", "sales") \
        .orderBy(F.asc_nulls_last("category"), "rank")


def category_monthly_growth(t: Prepared) -> DataFrame:
    """Monthly delivered gross per English category with growth against the
    same month a year earlier."""
    rows = (delivered_items(t).where(F.col("order_purchase_timestamp").isNotNull())
            .join(t.products.select("product_id", "product_category_name_english"), "product_id", "left"))
    cur = rows.groupBy(F.col("product_category_name_english").alias("category"),
                       month_index("order_purchase_timestamp").alias("mi")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("gross").cast("decimal(38,2)").alias("gross"))
    prev = cur.select(F.col("category").alias("p_category"), (F.col("mi") + 12).alias("p_mi"),
                      F.col("gross").alias("prev_year_gross"))
    joined = cur.join(prev, cur["category"].eqNullSafe(prev["p_category"]) & (cur["mi"] == prev["p_mi"]), "left")
    growth = pct(F.col("gross") - F.col("prev_year_gross"), "prev_year_gross")
    month = F.format_string("%04d-%02d", F.floor(F.col("mi") / 12).cast("int"), (F.col("mi") % 12 + 1).cast("int"))
    return joined.select(
        "category", month.alias("month"), "items", "gross", "prev_year_gross",
        growth.alias("yoy_growth_pct"),
    ).orderBy(F.asc_nulls_last("category"), "month")


def freight_by_weight_band(t: Prepared) -> DataFrame:
    """Freight and price of items by product weight band (grams)."""
    prods = t.raw.products.select("product_id", "product_weight_g") \
        .where(F.col("product_weight_g").isNotNull())
    w = F.col("product_weight_g")
    band = (F.when(w < 250, "0-249").when(w < 1000, "250-999").when(w < 5000, "1000-4999")
            .otherwise("5000+"))
    rows = t.items.join(prods, "product_id").withColumn("band", band)
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    out = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("items"),
        mean("freight_value").alias("avg_freight"),
        mean("price").alias("avg_price"),
        pct(F.sum(F.when(both, F.col("freight_value"))), F.sum(F.when(both, F.col("price"))))
        .alias("freight_to_price_pct"),
    )
    order = F.when(F.col("band") == "0-249", 0).when(F.col("band") == "250-999", 1) \
        .when(F.col("band") == "1000-4999", 2).otherwise(3)
    return out.orderBy(order)


def quarterly_state_revenue(t: Prepared) -> DataFrame:
    """Delivered items and gross per calendar quarter of purchase and customer
    state, with the state's share of the quarter's gross.  Items of orders
    without a valid purchase time or customer record are left out; the share
    is a window over one quarter's states, a few dozen rows."""
    rows = (delivered_items(t).where(F.col("order_purchase_timestamp").isNotNull())
            .join(t.customers.select("customer_id", "customer_state"), "customer_id"))
    agg = rows.groupBy(quarter_label("order_purchase_timestamp").alias("quarter"), "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.sum("gross").alias("_g"))
    quarter_total = F.sum("_g").over(Window.partitionBy("quarter"))
    return agg.select("quarter", "customer_state", "items", round_half_up("_g").alias("gross"),
                      pct("_g", quarter_total).alias("share_pct")) \
        .orderBy("quarter", F.asc_nulls_first("customer_state"))


#: Upper ends, in km, of the distance bands of an order's farthest item; the
#: last band is open.
DISTANCE_BAND_EDGES = (50, 200, 500, 1000, 2000)


def distance_delivery_bands(t: Prepared, edges: tuple[int, ...] = DISTANCE_BAND_EDGES) -> DataFrame:
    """Delivered orders banded by the seller-to-customer distance of their
    farthest located item: orders, mean of that distance, mean days to
    delivery and the late share, to show how distance drives delivery.

    Items are reduced to one row per order before the order's times join in,
    so the join and the band aggregate see one row per order.  Repeated item
    rows cannot change a maximum, so the raw items are read as they are.
    """
    orders = delivered_orders(t)
    items = t.raw.order_items.select("order_id", "seller_id").join(orders.select("order_id", "customer_id"), "order_id")
    far = located_items(t, items).groupBy("order_id").agg(F.max("distance_km").alias("km"))
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    rows = far.join(orders.select(
        "order_id", seconds_between("order_purchase_timestamp", delivered).alias("secs"),
        (F.to_date(delivered) > F.to_date(estimated)).alias("late")), "order_id")
    lows = (0, *edges)
    band, low = None, None
    for lo, hi in zip(lows, (*edges, None)):
        label = f"{lo}+" if hi is None else f"{lo}-{hi}"
        cond = F.col("km") >= lo if hi is None else F.col("km") < hi
        band = F.when(cond, label) if band is None else band.when(cond, label)
        low = F.when(cond, lo) if low is None else low.when(cond, lo)
    out = rows.groupBy(band.alias("distance_band"), low.alias("_lo")).agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(F.avg("km")).alias("avg_distance_km"),
        mean_days("secs").alias("avg_delivery_days"),
        F.count("late").alias("judged_orders"),
        F.count_if("late").alias("late_orders"),
    )
    return out.withColumn("late_pct", pct("late_orders", "judged_orders")).orderBy("_lo").drop("_lo")
