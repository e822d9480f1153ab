"""Who the sellers and buyers are, what was paid back, and what sellers are owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.measures import pct
from marketlens.plans.prepared import Prepared
from marketlens.plans.sales import delivered_items

MONEY_SUM = "decimal(38,2)"


def display_names(t: Prepared, names: DataFrame) -> DataFrame:
    """The current name of every seller and person, or the id of those without one.

    Of an owner's recorded names that aren't blank, the latest counts (an unknown
    time being the earliest), then the highest name_id. White space is tidied.
    """
    tidy = F.trim(F.regexp_replace("display_name", r"(?U)\s+", " "))
    current = (names.select("owner_kind", "owner_id", "recorded_at", "name_id", tidy.alias("name")).where("name <> ''")
               .groupBy("owner_kind", "owner_id").agg(F.max_by("name", F.struct("recorded_at", "name_id")).alias("name")))
    sellers = t.sellers.select(F.lit("seller").alias("owner_kind"), F.col("seller_id").alias("owner_id"))
    people = t.customers.select(F.lit("customer").alias("owner_kind"), F.col("customer_unique_id").alias("owner_id"))
    owners = sellers.union(people.where("owner_id IS NOT NULL").distinct())
    return owners.join(current, ["owner_kind", "owner_id"], "left").select(
        "owner_kind", "owner_id", F.coalesce("name", "owner_id").alias("display_name"),
        F.col("name").isNotNull().alias("is_supplied"))


def refund_rates(t: Prepared, refunds: DataFrame) -> DataFrame:
    """Refunded items and money per English category and per seller.

    Refunds that name no existing item are left out. Each item counts at both
    levels, so their totals agree.
    """
    paid_back = (refunds.dropDuplicates(["refund_id"]).groupBy("order_id", "order_item_id")
                 .agg(F.count(F.lit(1)).alias("n_refunds"), F.sum("refund_value").alias("refund_value")))
    items = (t.items.join(paid_back, ["order_id", "order_item_id"], "left")
             .join(t.products.select("product_id", "product_category_name_english"), "product_id", "left"))
    levels = F.inline(F.array(
        F.struct(F.lit("category").alias("level"), F.col("product_category_name_english").alias("name")),
        F.struct(F.lit("seller").alias("level"), F.col("seller_id").alias("name"))))
    money = {"sales": "price", "refunded": "refund_value"}
    totals = items.select("n_refunds", *money.values(), levels).groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("items"), F.count("n_refunds").alias("refunded_items"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(name) for name, c in money.items()])
    return totals.select("level", "name", "items", "refunded_items", pct("refunded_items", "items").alias("refund_rate_pct"),
                         "sales", "refunded", pct("refunded", "sales").alias("refunded_value_pct"))


def seller_statements(t: Prepared, refunds: DataFrame, names: DataFrame) -> DataFrame:
    """What each seller sold, had refunded and is owed, month by month.

    An item counts in the month of its delivery, a refund in its own month.
    """
    month, none = "yyyy-MM", F.lit(0).cast("decimal(18,2)")
    sold = delivered_items(t).where("order_delivered_customer_date IS NOT NULL").select(
        "seller_id", F.date_format("order_delivered_customer_date", month).alias("month"), F.lit(1).alias("sold"),
        "price", "freight_value", none.alias("refund_value"))
    returned = (refunds.dropDuplicates(["refund_id"]).where("refunded_at IS NOT NULL")
                .join(t.items.select("order_id", "order_item_id", "seller_id"), ["order_id", "order_item_id"])
                .select("seller_id", F.date_format("refunded_at", month).alias("month"), F.lit(0).alias("sold"),
                        none.alias("price"), none.alias("freight_value"), "refund_value"))
    sums = {"sales": "price", "freight": "freight_value", "refunded": "refund_value"}
    months = sold.union(returned).where("seller_id IS NOT NULL").groupBy("seller_id", "month").agg(
        F.sum("sold").alias("items_sold"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(name) for name, c in sums.items()])
    called = display_names(t, names).where("owner_kind = 'seller'").select(
        F.col("owner_id").alias("seller_id"), F.col("display_name").alias("seller_name"))
    so_far = Window.partitionBy("seller_id").orderBy("month")
    return (months.withColumn("net", (F.col("sales") + F.col("freight") - F.col("refunded")).cast(MONEY_SUM))
            .withColumn("balance", F.sum("net").over(so_far).cast(MONEY_SUM))
            .join(called, "seller_id", "left")
            .select("seller_id", "month", F.coalesce("seller_name", "seller_id").alias("seller_name"), "items_sold",
                    "sales", "freight", "refunded", "net", "balance"))
