"""Data-quality reports over the raw tables: key violations, broken links,
time anomalies, coordinate outliers, column profiles and catalogue gaps.

They read the raw tables as stored (ids untrimmed unless a rule says
otherwise), so they describe what the loads will have to deal with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.cleaning import (
    clean_status, count_text_missing, count_text_readable, strict_timestamp, time_is_unreadable,
)
from marketlens.operators.dedup import drop_copies
from marketlens.sources.raw import PRIMARY_KEYS, PRODUCT_COUNT_COLUMNS, RawTables

#: Country bounding box used to flag coordinate samples (degrees, edges inside).
DEFAULT_BOX = (-36.0, 6.0, -76.0, -32.0)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(raw: RawTables) -> DataFrame:
    """Every declared key value that is null or appears on more than one row.

    Rows are reduced to keys map-side, so a key repeated on a large share of the table
    is still spread over many tasks. Whether the rows of a key are identical shows in
    the smallest and largest hash of a row, so no other column is ever shuffled.
    """
    frames = []
    for table, keys in PRIMARY_KEYS.items():
        df = raw.get(table)
        has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        key_value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        # a hash passes over nulls, so it also takes which columns are null
        row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        keyed = df.select(F.when(has_null, F.lit(None).cast("string")).otherwise(key_value).alias("key_value"), row.alias("_row"))
        per_key = keyed.groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows"), F.min("_row").alias("_least"), F.max("_row").alias("_most"))
        frames.append(per_key.where(F.col("key_value").isNull() | (F.col("n_rows") > 1)).select(
            F.lit(table).alias("table_name"), "key_value", F.col("n_rows").cast("long"),
            (F.col("_least") == F.col("_most")).alias("identical_rows")))
    return _union(frames).orderBy("table_name", F.asc_nulls_first("key_value"))


#: Links between tables: (link name, child table, child column, parent table, parent column).
LINKS = (
    ("shop_orders.customer_id", "shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items.order_id", "order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments.order_id", "order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews.order_id", "order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items.product_id", "order_items", "product_id", "products", "product_id"),
    ("order_items.seller_id", "order_items", "seller_id", "sellers", "seller_id"),
    ("products.product_category_name", "products", "product_category_name", "category_translation",
     "product_category_name"),
    ("customers.customer_zip_code_prefix", "customers", "customer_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix"),
    ("sellers.seller_zip_code_prefix", "sellers", "seller_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix"),
)


def _ref(df: DataFrame, col: str):
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.StringType):
        return F.nullif(F.trim(c), F.lit(""))
    return c


def referential_orphans(raw: RawTables) -> DataFrame:
    """Per link: child rows, null references, rows pointing at no parent and
    the distinct unmatched references.  Children are reduced to distinct
    references with counts before the join to the parents' distinct keys."""
    frames = []
    for link, child, ccol, parent, pcol in LINKS:
        cdf, pdf = raw.get(child), raw.get(parent)
        refs = cdf.groupBy(_ref(cdf, ccol).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        parents = pdf.select(_ref(pdf, pcol).alias("ref")).where(F.col("ref").isNotNull()) \
            .distinct().withColumn("_hit", F.lit(True))
        joined = refs.join(parents, "ref", "left")
        orphan = F.col("ref").isNotNull() & F.col("_hit").isNull()
        frames.append(joined.agg(
            F.sum("n").alias("child_rows"),
            F.sum(F.when(F.col("ref").isNull(), F.col("n")).otherwise(0)).alias("null_refs"),
            F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"),
        ).select(F.lit(link).alias("link"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("child_rows", "null_refs", "orphan_rows", "orphan_values")]))
    return _union(frames)


def order_timeline_anomalies(raw: RawTables) -> DataFrame:
    """Orders whose times are unreadable or out of sequence, one row per
    (order, problem)."""
    rows = drop_copies(raw.shop_orders)
    purchase, approved, carrier, delivered = (strict_timestamp(c) for c in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date"))
    unreadable = reduce(lambda a, b: a | b, [time_is_unreadable(c) for c in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")])
    checks = [
        ("unreadable_time", unreadable),
        ("approved_before_purchase", approved < purchase),
        ("carrier_before_approval", carrier < approved),
        ("delivered_before_carrier", delivered < carrier),
        ("delivered_before_purchase", delivered < purchase),
        ("delivered_without_time", (clean_status("order_status") == "delivered") & delivered.isNull()),
    ]
    found = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                     lambda x: x.isNotNull())
    return rows.select("order_id", F.explode(found).alias("anomaly")).distinct() \
        .orderBy("order_id", "anomaly")


def inside_country(box: tuple[float, float, float, float] = DEFAULT_BOX) -> Column:
    """Whether a coordinate sample is complete and lies in the box."""
    lat_lo, lat_hi, lng_lo, lng_hi = box
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return F.coalesce(lat.between(lat_lo, lat_hi) & lng.between(lng_lo, lng_hi), F.lit(False))


def geolocation_outliers(raw: RawTables, box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """Coordinate samples with a null coordinate or outside the box, repeats kept."""
    return raw.geolocation.where(~inside_country(box))


def _profile_one(name: str, df: DataFrame, exact: bool) -> DataFrame:
    """Profile all columns of one table.

    Counts and extremes come from one pass with one aggregate per column.
    Distinct counts come from a (column, value) unpivot grouped by column, so
    they combine map-side instead of planning one distinct aggregate per
    column: exactly through a distinct, or approximately with one HyperLogLog
    per column (relative standard error 1%).
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.min(c).cast("string").alias(f"_min{i}"),
                 F.max(c).cast("string").alias(f"_max{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("n_nonnull"),
                              F.col(f"_min{i}").alias("min_value"), F.col(f"_max{i}").alias("max_value"))
                     for i, c in enumerate(cols)])
    long = one.select(F.col("_rows").alias("n_rows"), F.inline(rows))
    long = long.withColumn("table_name", F.lit(name)) \
        .withColumn("n_null", F.col("n_rows") - F.col("n_nonnull"))
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                    F.col(c).cast("string").alias("v"))
                                           for c in cols])).alias("cv")).select("cv.*") \
        .where(F.col("v").isNotNull())
    if exact:
        distinct = values.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    else:
        distinct = values.groupBy("column_name").agg(F.approx_count_distinct("v", 0.01).alias("n_distinct"))
    return long.join(distinct, "column_name", "left") \
        .withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)).cast("long"))


def column_profile(raw: RawTables) -> DataFrame:
    """Rows, nulls, exact distinct values and extremes of every column of every
    raw table; ``droppable`` flags empty or constant columns."""
    frames = [_profile_one(name, df, exact=True) for name, df in raw.items()]
    return _union(frames).select(
        "table_name", "column_name", F.col("n_rows").cast("long"), F.col("n_null").cast("long"), "n_distinct",
        "min_value", "max_value", (F.col("n_distinct") <= 1).alias("droppable"),
    ).orderBy("table_name", "column_name")


def approx_column_profile(raw: RawTables) -> DataFrame:
    """As :func:`column_profile` with approximate distinct counts (HyperLogLog,
    one pass per table).  A column is droppable when all values are null or its
    smallest and largest values are equal, which is exact."""
    frames = [_profile_one(name, df, exact=False) for name, df in raw.items()]
    constant = (F.col("n_null") == F.col("n_rows")) | (F.col("min_value") == F.col("max_value"))
    return _union(frames).select(
        "table_name", "column_name", F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
        F.col("n_distinct").alias("est_distinct"), F.coalesce(constant, F.lit(False)).alias("droppable"),
    ).orderBy("table_name", "column_name")


def shared_review_ids(raw: RawTables) -> DataFrame:
    """Review ids filed against two or more distinct orders."""
    out = raw.order_reviews.groupBy("review_id").agg(
        F.countDistinct("order_id").alias("n_orders"), F.count(F.lit(1)).alias("n_rows"),
        (F.countDistinct("review_score") <= 1).alias("same_score"))
    return out.where(F.col("n_orders") >= 2).orderBy("review_id")


def payment_reconciliation(raw: RawTables) -> DataFrame:
    """Orders whose payments differ from the price plus freight of their items."""
    items = drop_copies(raw.order_items).groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("items_gross"))
    pays = raw.order_payments.groupBy("order_id").agg(
        F.sum(F.coalesce("payment_value", F.lit(0))).alias("paid_value"))
    joined = items.withColumn("has_items", F.lit(True)).join(
        pays.withColumn("has_payments", F.lit(True)), "order_id", "full")
    out = joined.select(
        "order_id",
        F.coalesce("items_gross", F.lit(0)).cast("decimal(38,2)").alias("items_gross"),
        F.coalesce("paid_value", F.lit(0)).cast("decimal(38,2)").alias("paid_value"),
        F.coalesce("has_items", F.lit(False)).alias("has_items"),
        F.coalesce("has_payments", F.lit(False)).alias("has_payments"))
    out = out.withColumn("difference", (F.col("paid_value") - F.col("items_gross")).cast("decimal(38,2)"))
    return out.where(F.col("difference") != 0).select(
        "order_id", "items_gross", "paid_value", "difference", "has_items", "has_payments").orderBy("order_id")


def product_catalog_gaps(raw: RawTables) -> DataFrame:
    """Products with missing or unreadable catalogue attributes, one row per
    (product, gap)."""
    prods = raw.products
    names = (raw.category_translation
             .select(F.trim("product_category_name").alias("_cat")).where(F.col("_cat").isNotNull())
             .distinct().withColumn("_translated", F.lit(True)))
    cat = F.nullif(F.trim("product_category_name"), F.lit(""))
    rows = prods.withColumn("_cat", cat).join(names, "_cat", "left")
    unreadable = reduce(lambda a, b: a | b, [~count_text_missing(c) & ~count_text_readable(c)
                                             for c in PRODUCT_COUNT_COLUMNS])
    missing = reduce(lambda a, b: a | b, [count_text_missing(c) for c in PRODUCT_COUNT_COLUMNS])
    dims = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")])
    checks = [
        ("no_category", F.col("_cat").isNull()),
        ("untranslated", F.col("_cat").isNotNull() & F.col("_translated").isNull()),
        ("unreadable_count", unreadable),
        ("missing_count", missing),
        ("missing_dimensions", dims),
        ("zero_weight", F.col("product_weight_g") == 0),
    ]
    found = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                     lambda x: x.isNotNull())
    return rows.select("product_id", F.explode(found).alias("gap")).orderBy("product_id", "gap")
