"""Orders joined once with all that belongs to them, for runs of several reports.

Reports that each join orders, items and customers by their text ids move the same
rows through the same shuffles again. Here one table is written with a row per
order: its customer's person and place, its payments' total, and its few items and
reviews as arrays. The reports then scan the columns they need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import gross
from marketlens.plans.prepared import Prepared, add_location, clean_orders, order_gross, order_payments
from marketlens.session import materialize

ORDER_COLUMNS = ("order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                 "order_estimated_delivery_date")


def joined_orders(t: Prepared) -> DataFrame:
    """One row per order with its customer, payments, items and reviews.

    Rows repeating a key are dropped once they meet their order, which saves a
    shuffle of their own. What an order or item refers to may be missing:
    ``has_customer``, ``has_product`` and ``has_seller`` are then null.
    """
    yes = F.lit(True)
    people = add_location(t.customers, t.zips, "customer", "left").drop("customer_zip_code_prefix")
    orders = (clean_orders(t.raw.shop_orders).select("customer_id", *ORDER_COLUMNS)
              .join(people.withColumn("has_customer", yes), "customer_id", "left").drop("customer_id")
              .repartition("order_id").dropDuplicates(["order_id"]))

    products = t.products.select("product_id", "product_category_name_english", yes.alias("has_product"))
    sellers = add_location(t.sellers.select("seller_id", "seller_zip_code_prefix"), t.zips, "seller", "left")
    items = (t.raw.order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
             .join(products, "product_id", "left").drop("product_id")
             .join(sellers.drop("seller_zip_code_prefix").withColumn("has_seller", yes), "seller_id", "left")
             .repartition("order_id").dropDuplicates(["order_id", "order_item_id"]).withColumn("gross", gross()))
    item = F.struct("price", "freight_value", "gross", "product_category_name_english", "has_product",
                    "seller_id", "has_seller", "seller_lat", "seller_lng")
    review = F.struct(F.col("review_id").isNotNull().alias("reviewed"), "review_score")
    reviews = t.reviews.select("order_id", review.alias("review")).groupBy("order_id").agg(F.collect_list("review").alias("reviews"))
    paid = order_payments(t.payments).withColumn("has_payments", yes)
    return (orders.join(order_gross(items, F.collect_list(item).alias("items")), "order_id", "left")
            .join(reviews, "order_id", "left").join(paid, "order_id", "left"))


class JoinedOnce(Prepared):
    """Prepared tables whose shared report rows come from one written table.

    Those rows carry the columns that the reports of :mod:`marketlens.plans.batch`
    read; the tables themselves are as in :class:`Prepared`.
    """

    @cached_property
    def joined(self) -> DataFrame:
        return materialize(joined_orders(self), "joined_orders")

    @cached_property
    def people_orders(self) -> DataFrame:
        return self.joined.where("has_customer")

    @cached_property
    def paid_orders(self) -> DataFrame:
        return self.people_orders.where("has_payments")

    @cached_property
    def bought_orders(self) -> DataFrame:
        return self.people_orders.where("n_items IS NOT NULL")

    @cached_property
    def reviewed_orders(self) -> DataFrame:
        return self.joined.select(*ORDER_COLUMNS, F.inline("reviews"))

    @cached_property
    def priced_items(self) -> DataFrame:
        return self.joined.select(*ORDER_COLUMNS, F.inline("items"))

    @cached_property
    def located_items(self) -> DataFrame:
        items = self.people_orders.select(*ORDER_COLUMNS, "customer_lat", "customer_lng", F.inline("items"))
        return items.where("has_product AND has_seller AND customer_lat IS NOT NULL AND seller_lat IS NOT NULL")

    @cached_property
    def reviewed_items(self) -> DataFrame:
        items = self.joined.select("order_id", "order_status", "reviews", F.inline("items")).where("has_product AND has_seller")
        return items.select("*", F.inline_outer("reviews")).drop("reviews")
