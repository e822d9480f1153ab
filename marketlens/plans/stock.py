"""Demand, paid revenue and sales totals at the grain that planners work with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.measures import quarter_label
from marketlens.plans.prepared import Prepared
from marketlens.plans.sales import delivered_items

CUBE = {"quarter": "all_quarters", "customer_state": "all_states", "category": "all_categories"}


def weekly_demand(t: Prepared) -> DataFrame:
    """Delivered items per product and week, with the weeks in which nothing sold.

    Weeks start on Monday and run from the product's first sale to the last week with
    any sale. Items are counted before weeks are filled in, so a best-seller has no
    more rows than there are weeks.
    """
    week = F.to_date(F.date_trunc("week", "order_purchase_timestamp"))
    sold = (delivered_items(t).where("product_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
            .groupBy("product_id", week.alias("sale_week")).agg(F.count(F.lit(1)).alias("sold")))
    last = sold.select(F.max("sale_week")).scalar()
    weeks = Window.partitionBy("product_id").orderBy("sale_week")
    until = F.coalesce(F.date_sub(F.lead("sale_week").over(weeks), 7), last)
    filled = (sold.withColumn("until", until)
              .withColumn("week", F.explode(F.sequence("sale_week", "until", F.expr("INTERVAL 7 DAYS"))))
              .withColumn("items", F.when(F.col("week") == F.col("sale_week"), F.col("sold")).otherwise(0)))
    by_week = Window.partitionBy("product_id").orderBy("week")
    recent = by_week.rowsBetween(-11, Window.currentRow)
    return filled.select("product_id", "week", "items", F.sum("items").over(recent).alias("items_12w"),
                         F.max("items").over(recent).alias("peak_12w"), F.lag("items", 52).over(by_week).alias("items_year_ago"))


def _cents(c: str) -> Column:
    return (F.coalesce(c, F.lit(0)) * 100).cast("decimal(18,0)")


def item_payments(t: Prepared) -> DataFrame:
    """What was paid for each item: its order's payments, split to the cent.

    Shares follow price plus freight. Each is rounded down, and the cents left over go
    to the items that lost most by it, then to the lowest item number. The items of an
    order without prices share alike. One order's items are split in one task.
    """
    paid = t.payments.groupBy("order_id").agg(F.sum(_cents("payment_value")).cast("decimal(20,0)").alias("cents"))
    weight = (F.greatest(_cents("price"), F.lit(0)) + F.greatest(_cents("freight_value"), F.lit(0))).cast("decimal(17,0)")
    order = Window.partitionBy("order_id")
    items = t.items.join(paid, "order_id").withColumn("weight", weight)
    items = items.withColumn("weight", F.when(F.max("weight").over(order) > 0, F.col("weight")).otherwise(1))
    items = items.withColumn("weights", F.sum("weight").over(order).cast("decimal(20,0)"))
    exact = (F.col("cents") * F.col("weight")).cast("decimal(38,0)")
    items = items.withColumn("lost", F.pmod(exact, F.col("weights").cast("decimal(38,0)")))
    items = items.withColumn("share", F.call_function("div", exact - F.col("lost"), F.col("weights")))
    left_over = F.col("cents") - F.sum("share").over(order)
    place = F.row_number().over(order.orderBy(F.desc("lost"), "order_item_id"))
    items = items.withColumn("share", F.col("share") + F.when(place <= left_over, 1).otherwise(0))
    return items.select("order_id", "order_item_id", "product_id", "seller_id",
                        (F.col("share").cast("decimal(34,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)").alias("paid"))


def sales_cube(t: Prepared) -> DataFrame:
    """Delivered sales by quarter, customer state and category, with all subtotals.

    What is missing is a value of its own, so no item drops out. Rows are first
    reduced to one per person and cell. An order counts in each of its categories but
    once over all of them, so one of its categories carries it; distinct orders then
    add up like items, and only people are counted apart for each subtotal.
    """
    items = (delivered_items(t).join(t.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
             .join(t.products.select("product_id", F.col("product_category_name_english").alias("category")), "product_id", "left")
             .withColumn("quarter", quarter_label("order_purchase_timestamp")))
    baskets = items.groupBy("order_id", "quarter", "customer_state", "category", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("gross").alias("gross"))
    carries = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    cells = baskets.withColumn("carries", carries.cast("long")).groupBy(*CUBE, "customer_unique_id").agg(
        F.sum("items").alias("items"), F.sum("gross").alias("gross"), F.count(F.lit(1)).alias("orders"), F.sum("carries").alias("carried"))
    totalled = {name: (F.grouping(c) == 1).alias(name) for c, name in CUBE.items()}
    totals = cells.cube(*CUBE).agg(*totalled.values(), F.sum("items").alias("items"), F.sum("orders").alias("orders"), F.sum("carried").alias("carried"),
                                   F.count_distinct("customer_unique_id").alias("people"), F.sum("gross").cast("decimal(38,2)").alias("gross"))
    return totals.select(*CUBE.values(), *CUBE, "items", F.when(F.col("all_categories"), F.col("carried")).otherwise(F.col("orders")).alias("orders"),
                         "people", "gross")
