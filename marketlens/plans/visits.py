"""Reports over page views: visits, and how many of them lead to an order.

A visitor's views belong to one session as long as each comes at most 30 minutes
after the one before. Views are first put in half-hour slots: those in one slot
always share a session, so only the first and last view of each slot decide where
sessions start. A crawler that reads pages all day has 48 slots a day, however many
views it makes, and its views stay spread over many tasks.

A view counts once per ``view_id``; one without visitor or time counts nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.measures import mean, pct
from marketlens.operators.dedup import epoch_micros
from marketlens.plans.prepared import Prepared
from marketlens.plans.sales import FREIGHT_EDGES, freight_band

#: Pages from the first to the last step of a purchase.
PAGES = ("home", "search", "product", "cart", "checkout", "confirmation")
SESSION = ("visitor_id", "session_start")


def page_step() -> Column:
    """How far a page is on the way to a purchase, from 1; null for other pages."""
    return F.nullif(F.array_position(F.lit(list(PAGES)), F.lower(F.trim("page"))), F.lit(0))


def page_name(step: str) -> Column:
    """The page of a step."""
    return F.get(F.lit(list(PAGES)), (F.col(step) - 1).cast("int"))


def slotted_views(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Every view that counts, with the ``slot`` of time it lies in."""
    slot = F.floor(epoch_micros("viewed_at") / (gap_minutes * 60_000_000))
    return visits.where("visitor_id IS NOT NULL AND viewed_at IS NOT NULL").withColumn("slot", slot)


def start_sessions(slots: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Add ``session_start`` to slots that hold the ``first`` and ``last`` time of their views."""
    earlier = Window.partitionBy("visitor_id").orderBy("slot")
    pause = epoch_micros("first") - epoch_micros(F.lag("last").over(earlier))
    starts = F.when(F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)), F.col("first"))
    return slots.withColumn("start", starts).withColumn("session_start", F.last("start", ignorenulls=True).over(earlier)).drop("start")


def session_views(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Every view that counts, with the ``session_start`` of its session."""
    views = slotted_views(visits, gap_minutes)
    slots = views.groupBy("visitor_id", "slot").agg(F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last"))
    starts = start_sessions(slots, gap_minutes).select("visitor_id", "slot", "session_start")
    return views.join(starts, ["visitor_id", "slot"]).dropDuplicates(["visitor_id", "slot", "view_id"]).drop("slot")


def visit_sessions(visits: DataFrame) -> DataFrame:
    """One row per session: its length, products, orders and the furthest page reached."""
    return (session_views(visits).groupBy(*SESSION)
            .agg(F.max("viewed_at").alias("session_end"), F.count(F.lit(1)).alias("views"),
                 F.count_distinct("product_id").alias("products"), F.max(page_step()).alias("step"),
                 F.count_distinct("order_id").alias("orders"))
            .select(*SESSION, "session_end", "views", "products", page_name("step").alias("furthest_page"), "orders"))


def bought_in_session(t: Prepared, views: DataFrame) -> DataFrame:
    """The products on each session's orders, whatever became of the orders."""
    orders = views.where("order_id IS NOT NULL").select(*SESSION, "order_id").distinct()
    return orders.join(t.raw.order_items.select("order_id", "product_id"), "order_id").select(*SESSION, "product_id")


def category_conversion(t: Prepared, visits: DataFrame) -> DataFrame:
    """Sessions that looked at each English category, and those of them that also bought from it."""
    views = session_views(visits)
    seen = views.where("product_id IS NOT NULL").select(*SESSION, "product_id", F.lit(1).alias("looked"), F.lit(0).alias("bought")).distinct()
    sold = bought_in_session(t, views).select("*", F.lit(0).alias("looked"), F.lit(1).alias("bought"))
    categories = t.products.select("product_id", F.col("product_category_name_english").alias("category"))
    return (seen.union(sold).join(categories, "product_id", "left")
            .groupBy(*SESSION, "category").agg(F.max("looked").alias("looked"), F.max("bought").alias("bought")).where("looked = 1")
            .groupBy("category").agg(F.count(F.lit(1)).alias("sessions"), F.sum("bought").alias("buying_sessions"))
            .withColumn("conversion_pct", pct("buying_sessions", "sessions")).orderBy(F.asc_nulls_last("category")))


def freight_conversion(t: Prepared, visits: DataFrame, edges: tuple[float, ...] = FREIGHT_EDGES) -> DataFrame:
    """How often a product was bought in the session that showed its shipping cost, by that cost's share of the price.

    The latest view with a shipping cost and a price above 0 is the offer.
    """
    views = session_views(visits)
    offer = F.struct("viewed_at", "view_id", "freight_quote", "shown_price")
    shown = (views.where("product_id IS NOT NULL AND freight_quote IS NOT NULL AND shown_price > 0")
             .select(*SESSION, "product_id", offer.alias("offer"), F.lit(0).alias("bought")))
    sold = bought_in_session(t, views).select("*", F.lit(None).cast(shown.schema["offer"].dataType).alias("offer"), F.lit(1).alias("bought"))
    offers = shown.union(sold).groupBy(*SESSION, "product_id").agg(F.max("offer").alias("offer"), F.max("bought").alias("bought"))
    return (offers.where("offer IS NOT NULL").select("offer.*", "bought")
            .groupBy(freight_band("freight_quote", "shown_price", edges).alias("band"))
            .agg(F.count(F.lit(1)).alias("offers"), F.sum("bought").alias("bought"), mean("freight_quote").alias("avg_freight_quote"))
            .select("band", "offers", "bought", pct("bought", "offers").alias("conversion_pct"), "avg_freight_quote")
            .orderBy(F.col("band").cast("double")))
