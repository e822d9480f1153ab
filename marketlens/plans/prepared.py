"""The prepared marketplace model every report reads.

Rules shared by all reports:

* an order counts once per ``order_id`` and an item once per
  ``(order_id, order_item_id)``; rows repeating a key are exact copies, so
  copies are dropped whole;
* products, customers and sellers carry each id once;
* status is trimmed and lower-cased;
* an order time is valid only as an exact, real 'YYYY-MM-DD HH:MM:SS',
  otherwise null;
* gross is price plus freight, null if either is null;
* a review counts once per ``review_id``: the latest answer (a null answer
  counting as earliest), then the lowest ``order_id``, then the highest score;
* customer city and state are trimmed of surrounding blanks, case and
  accents kept;
* a zip prefix's location is the mean of its samples having both coordinates.

Each table is a lazy DataFrame; Catalyst prunes the columns a report does
not use and pushes its filters to the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.cleaning import clean_status, strict_timestamp
from marketlens.functions.measures import gross
from marketlens.operators.dedup import highest_first, keep_first, latest_first, lowest_first
from marketlens.sources.raw import ORDER_TIME_COLUMNS, RawTables, read_raw_tables


def orders_table(shop_orders: DataFrame) -> DataFrame:
    """One row per order with clean status and valid-or-null times.

    Rows of an order are copies of each other, so any of them will do. Grouping by
    the key alone lets Catalyst leave out columns that a report does not use, and
    lays the orders out for joins on ``order_id``.
    """
    return clean_orders(shop_orders.dropDuplicates(["order_id"]))


def clean_orders(shop_orders: DataFrame) -> DataFrame:
    """Order rows with clean status and valid-or-null times."""
    return shop_orders.select(
        "order_id", "customer_id",
        clean_status("order_status").alias("order_status"),
        *[strict_timestamp(c).alias(c) for c in ORDER_TIME_COLUMNS],
    )


def items_table(order_items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id) with its gross."""
    return (order_items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
            .withColumn("gross", gross()))


def order_gross(items: DataFrame, *more: Column) -> DataFrame:
    """Per order: item rows, price, freight and gross sums, and items having a gross."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("items_price"),
        F.sum("freight_value").alias("items_freight"),
        F.sum("gross").alias("items_gross"),
        F.count("gross").alias("n_gross"),
        *more,
    )


def order_payments(payments: DataFrame) -> DataFrame:
    """Total paid per order; every payment row counts."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(38,2)").alias("order_total_value"))


def customers_table(customers: DataFrame) -> DataFrame:
    """Customer records with city and state trimmed."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        F.trim("customer_city").alias("customer_city"),
        F.trim("customer_state").alias("customer_state"),
    )


def review_order():
    """Which review row wins for a repeated review_id."""
    return [latest_first("review_answer_timestamp"), lowest_first("order_id"), highest_first("review_score")]


def reviews_table(order_reviews: DataFrame) -> DataFrame:
    """One row per review_id (see the module rules)."""
    return keep_first(order_reviews, ["review_id"], review_order())


def translation_table(category_translation: DataFrame) -> DataFrame:
    """Trimmed Portuguese name → English name; one row per name."""
    return (category_translation
            .select(F.nullif(F.trim("product_category_name"), F.lit("")).alias("product_category_name"),
                    F.col("product_category_name_english"))
            .where(F.col("product_category_name").isNotNull())
            .dropDuplicates(["product_category_name"]))


def products_translated(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products with their English category; untranslated products stay with null.

    The translation table is one row per category; no hint forces a
    broadcast, so Spark broadcasts it only while its measured size stays under
    ``spark.sql.autoBroadcastJoinThreshold`` and joins by shuffle beyond that.
    """
    prods = products.select(
        "product_id", F.nullif(F.trim("product_category_name"), F.lit("")).alias("product_category_name"))
    return prods.join(translation_table(category_translation), "product_category_name", "left") \
        .select("product_id", "product_category_name", "product_category_name_english")


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """One location per zip prefix: the mean of its samples having both
    coordinates, repeated samples counted as often as they occur."""
    return (geolocation
            .where(F.col("geolocation_zip_code_prefix").isNotNull()
                   & F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
                 F.count(F.lit(1)).alias("n_samples")))


def add_location(places: DataFrame, zips: DataFrame, who: str, how: str = "inner") -> DataFrame:
    """Add the location of ``<who>_zip_code_prefix`` as ``<who>_lat`` and ``<who>_lng``."""
    at = zips.select(F.col("zip_prefix").alias(f"{who}_zip_code_prefix"),
                     F.col("lat").alias(f"{who}_lat"), F.col("lng").alias(f"{who}_lng"))
    return places.join(at, f"{who}_zip_code_prefix", how)


class Prepared:
    """Lazily prepared tables of one snapshot."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def read(cls, spark, base_dir: str) -> "Prepared":
        return cls(read_raw_tables(spark, base_dir))

    @cached_property
    def orders(self) -> DataFrame:
        return orders_table(self.raw.shop_orders)

    @cached_property
    def items(self) -> DataFrame:
        return items_table(self.raw.order_items)

    @cached_property
    def customers(self) -> DataFrame:
        return customers_table(self.raw.customers)

    @cached_property
    def reviews(self) -> DataFrame:
        """Reviews without their texts, which would otherwise be sorted with every score."""
        return reviews_table(self.raw.order_reviews.drop("review_comment_title", "review_comment_message"))

    @cached_property
    def reviews_with_text(self) -> DataFrame:
        return reviews_table(self.raw.order_reviews)

    @property
    def payments(self) -> DataFrame:
        return self.raw.order_payments

    @cached_property
    def products(self) -> DataFrame:
        return products_translated(self.raw.products, self.raw.category_translation)

    @cached_property
    def sellers(self) -> DataFrame:
        return self.raw.sellers

    @cached_property
    def zips(self) -> DataFrame:
        return zip_locations(self.raw.geolocation)

    # Rows that several reports start from --------------------------------------

    @cached_property
    def people_orders(self) -> DataFrame:
        """Orders with their customer record's person and trimmed address; orders
        whose record is missing drop out."""
        return self._with_people(self.orders)

    @cached_property
    def paid_orders(self) -> DataFrame:
        """``people_orders`` that have payments, with their total."""
        return self._with_people(order_payments(self.payments).join(self.orders, "order_id"))

    @cached_property
    def bought_orders(self) -> DataFrame:
        """``people_orders`` that have items, with their :func:`order_gross`."""
        return self._with_people(order_gross(self.items).join(self.orders, "order_id"))

    @cached_property
    def reviewed_orders(self) -> DataFrame:
        """Orders beside the score of each of their reviews."""
        return self.orders.join(self.reviews.select("order_id", "review_score"), "order_id")

    @cached_property
    def ordered_items(self) -> DataFrame:
        """Items with their order's status, times and customer."""
        return self.items.join(self.orders, "order_id")

    @property
    def priced_items(self) -> DataFrame:
        """Items' prices with their order's status and times."""
        return self.ordered_items

    @cached_property
    def located_items(self) -> DataFrame:
        """``ordered_items`` with their English category, whose product exists,
        at their places (see :meth:`locate`)."""
        return self.locate(self.ordered_items.join(self.products.select("product_id", "product_category_name_english"), "product_id"))

    def locate(self, items: DataFrame) -> DataFrame:
        """Items whose customer record and seller exist and whose two zip prefixes have
        a location, with both locations.

        Customers and sellers get their location first, so items are never shuffled by
        zip prefix, where large cities would gather in few tasks."""
        cust = add_location(self.customers.select("customer_id", "customer_zip_code_prefix"), self.zips, "customer")
        sell = add_location(self.sellers.select("seller_id", "seller_zip_code_prefix"), self.zips, "seller")
        return items.join(cust, "customer_id").join(sell, "seller_id")

    @cached_property
    def reviewed_items(self) -> DataFrame:
        """Items whose seller, product and order exist, once per review of their
        order or once if it has none; ``reviewed`` is true beside a review."""
        reviews = self.reviews.select("order_id", F.col("review_id").isNotNull().alias("reviewed"), "review_score")
        return (self.items.join(self.sellers.select("seller_id"), "seller_id")
                .join(self.products.select("product_id", "product_category_name_english"), "product_id")
                .join(self.orders.select("order_id", "order_status"), "order_id")
                .join(reviews, "order_id", "left"))

    def _with_people(self, orders: DataFrame) -> DataFrame:
        return orders.join(self.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state"),
                           "customer_id")
