"""Declared schemas of the nine raw tables and readers for them.

Raw tables arrive as their loads receive them: order times and product
counts are still text, labels carry stray blanks and case, and keys can
repeat.  Reading always uses a declared schema; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.records import csv_records

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PRODUCT_COUNT_COLUMNS = ("product_name_length", "product_description_length", "product_photos_qty")

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(("order_id", S), ("customer_id", S), ("order_status", S),
                           *[(c, S) for c in ORDER_TIME_COLUMNS]),
    "customers": _schema(("customer_id", S), ("customer_unique_id", S),
                         ("customer_zip_code_prefix", I), ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
                           ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(("order_id", S), ("payment_sequential", I), ("payment_type", S),
                              ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _schema(("review_id", S), ("order_id", S), ("review_score", I),
                             ("review_comment_title", S), ("review_comment_message", S),
                             ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "products": _schema(("product_id", S), ("product_category_name", S),
                        *[(c, S) for c in PRODUCT_COUNT_COLUMNS],
                        ("product_weight_g", D), ("product_length_cm", D),
                        ("product_height_cm", D), ("product_width_cm", D)),
    "category_translation": _schema(("product_category_name", S), ("product_category_name_english", S)),
    "sellers": _schema(("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
                       ("seller_state", S)),
    "geolocation": _schema(("geolocation_zip_code_prefix", I), ("geolocation_lat", D),
                           ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
}

#: Page views, which come from another system.
VISITS_SCHEMA = _schema(("view_id", T.LongType()), ("visitor_id", T.LongType()), ("viewed_at", TS), ("page", S), ("product_id", S),
                        ("shown_price", MONEY), ("freight_quote", MONEY), ("order_id", S))

#: Declared primary keys of the source tables (payments and geolocation have none).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "customers": ("customer_id",),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "sellers": ("seller_id",),
}

TABLE_NAMES = tuple(RAW_SCHEMAS)


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


#: In tables read from CSV, what is wrong with a row: null, or its reason, column and text.
CSV_FAULT = "csv_fault"


def read_csv(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<name>.csv``: a header line, then fields by position.

    Fields are read as text, then converted to the declared types. Empty fields and
    ``\\N`` are null. A row with too many or too few fields, or with a value that its type
    cannot hold, says so in ``csv_fault``. Quoted fields may hold line breaks.
    """
    schema = RAW_SCHEMAS[name]
    texts = T.StructType([T.StructField(c, S) for c in schema.names] + [T.StructField("_line", S)])
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_line", "multiLine": "true", "maxCharsPerColumn": "-1"}
    rows = csv_records(spark, table_path(base_dir, name, "csv")).select(F.from_csv("record", texts.simpleString()[7:-1].replace(":", " "), options).alias("row")).select("row.*")

    def fault(reason: str, column: Column, record: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), column.alias("column_name"), record.alias("record"))

    record = F.to_json(F.struct(*schema.names))
    faults = [F.when(F.col("_line").isNotNull(), fault("wrong_field_count", F.lit(None).cast("string"), F.col("_line")))]
    values = []
    for field in schema:
        text = F.when(~F.trim(field.name).isin("", "\\N"), F.col(field.name))
        value = text if field.dataType == S else F.trim(text).try_cast(field.dataType)
        values.append(value.alias(field.name))
        if field.dataType != S:
            faults.append(F.when(text.isNotNull() & value.isNull(), fault("unreadable_value", F.lit(field.name), record)))
    return rows.select(*values, F.coalesce(*faults).alias(CSV_FAULT))


def read_raw(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema from ``parquet`` or ``csv`` files."""
    if fmt == "csv":
        return read_csv(spark, base_dir, name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name, fmt))


@dataclass(frozen=True)
class RawTables:
    """The nine raw tables of one marketplace snapshot."""

    shop_orders: DataFrame
    customers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    category_translation: DataFrame
    sellers: DataFrame
    geolocation: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def read_raw_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """Read all nine raw tables of a snapshot folder."""
    return RawTables(**{name: read_raw(spark, base_dir, name) for name in TABLE_NAMES})
