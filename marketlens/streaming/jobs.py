"""Structured Streaming jobs over raw rows arriving in any order and late.

No row is ever dropped for lateness, so the jobs keep their state without a
watermark; the state lives in Spark's checkpointed state store, keyed by
order, review or visitor.  Outputs are written from ``foreachBatch`` through
:mod:`marketlens.sources.publish` with the micro-batch id as the run id, so a
batch replayed after a restart finds its output committed and writes nothing
twice.

After each batch, the job's result is a table that others can read while the
stream goes on: ``read_current(spark, root, RESULT)``.  It is written anew and
switched at once, so the time between batches should suit its size.  Alerts only
ever grow, so each batch just adds its own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.cleaning import clean_status, strict_timestamp
from marketlens.functions.measures import days_between, month_label
from marketlens.plans.visits import page_name, page_step, slotted_views, start_sessions
from marketlens.sources.current import current_paths, switch_to
from marketlens.sources.loading import review_order, table_rules
from marketlens.sources.publish import publish
from marketlens.sources.raw import RAW_SCHEMAS, VISITS_SCHEMA

#: The name of each job's readable result table.
RESULT = "result"

#: Where streams keep their state: on disk, with a bound on memory for all stores of an executor together.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of ``table`` appended to ``folder`` as ``<table>*.parquet`` files or
    as files of any name inside ``<table>*.parquet`` folders, with the declared raw
    schema. ``files_per_batch`` bounds a micro-batch; without it, each takes
    everything that has arrived."""
    stream = spark.readStream.schema(VISITS_SCHEMA if table == "visits" else RAW_SCHEMAS[table])
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(f"{folder}/{table}*.parquet")


def _committed_batches(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Union of every committed batch output of ``name`` under ``root``."""
    markers = f"{root.rstrip('/')}/{name}/run=*/_COMMITTED"
    try:
        paths = [r["path"] for r in spark.read.parquet(markers).select("path").collect()]
    except AnalysisException:
        return None
    return spark.read.parquet(*paths) if paths else None


def _run(query_builder, checkpoint: str) -> None:
    """Process what has arrived, with the state in RocksDB: it only grows, so it mustn't have to fit in memory."""
    conf = query_builder._spark.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    q.awaitTermination()


def _replace_result(rows: DataFrame, root: str, batch_id: int) -> None:
    """Make ``rows`` the readable result under ``root``."""
    switch_to(rows.sparkSession, root, {RESULT: publish(rows, root, RESULT, f"{batch_id:010d}").path})


def _result(spark: SparkSession, root: str, schema) -> DataFrame:
    """The readable result, or no rows before the first batch."""
    paths = current_paths(spark, root)
    return spark.read.parquet(paths[RESULT]) if paths else spark.createDataFrame([], schema)


# Late-delivery alerts ------------------------------------------------------------

def late_delivery_alerts(orders: DataFrame) -> DataFrame:
    """Late delivered orders among a stream of raw order rows, each order once:
    the stream is first reduced to one row per order_id across all batches."""
    once = orders.dropDuplicates(["order_id"])
    delivered = strict_timestamp("order_delivered_customer_date")
    estimated = strict_timestamp("order_estimated_delivery_date")
    late = (clean_status("order_status") == "delivered") & (F.to_date(delivered) > F.to_date(estimated))
    return once.where(late).select("order_id", days_between(estimated, delivered).cast("int").alias("delay_days"))


def stream_late_deliveries(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Run the alert stream over what has arrived in ``folder``; return all alerts."""
    alerts = late_delivery_alerts(read_stream(spark, folder, "shop_orders"))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, root, "alerts", f"{batch_id:010d}")

    _run(alerts.writeStream.outputMode("append").foreachBatch(write), f"{root}/_checkpoint")
    out = _committed_batches(spark, root, "alerts")
    return out if out is not None else spark.createDataFrame([], "order_id string, delay_days int")


# Current review per id -------------------------------------------------------------

def stream_review_dedup(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Keep one current row per review_id as reviews stream in: the state store
    holds the best row per id (a ``min`` over the ranking struct), so a later row
    replaces it only if it ranks higher."""
    rules = table_rules("order_reviews")
    raw = read_stream(spark, folder, "order_reviews")
    reasons = [cond for _, _, cond in rules.checks]
    ok = ~F.coalesce(reasons[0], F.lit(False))
    for cond in reasons[1:]:
        ok = ok & ~F.coalesce(cond, F.lit(False))
    clean = raw.where(ok).select(*[e.alias(n) for n, e in rules.clean.items()])
    cols = list(rules.clean)
    order = review_order()
    ranked = clean.select("review_id", F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                                *[F.col(c) for c in cols if c != "review_id"]).alias("_r"))
    best = ranked.groupBy("review_id").agg(F.min("_r").alias("_best"))

    current = [F.col(c) if c == "review_id" else F.col(f"_best.{c}").alias(c) for c in cols]
    _run(best.select(*current).writeStream.outputMode("complete")
         .foreachBatch(lambda batch, batch_id: _replace_result(batch, root, batch_id)), f"{root}/_checkpoint")
    return _result(spark, root, RAW_SCHEMAS["order_reviews"]).select(*cols)


# Abandoned carts -------------------------------------------------------------------

def abandoned_carts(slots: DataFrame) -> DataFrame:
    """Sessions that reached the cart or checkout without an order, from what is known of each slot."""
    sessions = start_sessions(slots).groupBy("visitor_id", "session_start").agg(
        F.max("last").alias("session_end"), F.max("step").alias("step"), F.max("ordered").alias("ordered"), F.max("seen").alias("seen"))
    carts = sessions.withColumn("furthest_page", page_name("step")).where("furthest_page IN ('cart', 'checkout') AND NOT ordered")
    return carts.select("visitor_id", "session_start", "session_end", "furthest_page", "seen.product_id", "seen.shown_price")


def stream_abandoned_carts(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the carts left without an order, with the product last looked at, as page views stream in.

    The state holds one row per visitor and half hour, made of minima and maxima only,
    so repeated and late views need no care. Each batch derives the sessions anew: a
    late view can join two of them, and a cart goes once its order has arrived.
    """
    views = slotted_views(read_stream(spark, folder, "visits", files_per_batch))
    seen = F.when(F.col("product_id").isNotNull(), F.struct("viewed_at", "view_id", "product_id", "shown_price"))
    slots = views.groupBy("visitor_id", "slot").agg(
        F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last"), F.max(page_step()).alias("step"),
        F.max(F.col("order_id").isNotNull()).alias("ordered"), F.max(seen).alias("seen"))
    _run(slots.writeStream.outputMode("complete")
         .foreachBatch(lambda batch, batch_id: _replace_result(abandoned_carts(batch), root, batch_id)), f"{root}/_checkpoint")
    return _result(spark, root, "visitor_id long, session_start timestamp_ntz, session_end timestamp_ntz, furthest_page string, "
                                "product_id string, shown_price decimal(18,2)")


# Items matched to their order --------------------------------------------------------

def matched_items(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of unique items joined to their order, each emitted once, when both have arrived."""
    orders = read_stream(spark, folder, "shop_orders", files_per_batch).dropDuplicates(["order_id"]).select(
        "order_id", clean_status("order_status").alias("order_status"), strict_timestamp("order_purchase_timestamp").alias("purchase_ts"))
    items = read_stream(spark, folder, "order_items", files_per_batch).dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", "order_item_id", "seller_id", (F.col("price") + F.col("freight_value")).alias("gross"))
    return items.join(orders, "order_id")


def _keep_sums(spark: SparkSession, folder: str, root: str, keys: dict, where, report, files_per_batch: int | None) -> None:
    """Run the matcher; after each batch, add its items to the sums per ``keys`` and renew the result that ``report`` makes of them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        session, run = batch.sparkSession, f"{batch_id:010d}"
        sums = batch.groupBy(*[e.alias(k) for k, e in keys.items()]).agg(
            F.count(F.lit(1)).alias("n"), F.sum("gross").cast("decimal(38,2)").alias("g"))
        earlier = current_paths(session, root)
        if earlier:
            sums = session.read.parquet(earlier["sums"]).unionByName(sums).groupBy(*keys).agg(
                F.sum("n").alias("n"), F.sum("g").cast("decimal(38,2)").alias("g"))
        kept = publish(sums, root, "sums", run).path
        switch_to(session, root, {"sums": kept, RESULT: publish(report(session.read.parquet(kept)), root, RESULT, run).path})

    _run(matched_items(spark, folder, files_per_batch).where(where).writeStream.outputMode("append").foreachBatch(write), f"{root}/_checkpoint")


def stream_monthly_sales(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Monthly delivered item counts and floored gross, kept up to date as
    orders and items stream in; repeated rows count once."""
    def report(sums: DataFrame) -> DataFrame:
        return sums.select("month", month_label("month").alias("Month_Year"), F.col("n").alias("No_of_orders"), F.floor("g").cast("long").alias("Total_Revenue"))

    _keep_sums(spark, folder, root, {"month": F.date_trunc("month", "purchase_ts")}, F.col("order_status") == "delivered", report, files_per_batch)
    months = _result(spark, root, "month timestamp_ntz, Month_Year string, No_of_orders long, Total_Revenue long")
    return months.orderBy(F.asc_nulls_first("month")).drop("month")


def stream_seller_daily_sales(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Items and exact gross per seller and purchase day, maintained from the
    item and order streams."""
    def report(sums: DataFrame) -> DataFrame:
        return sums.select("seller_id", "purchase_date", F.col("n").alias("items"), F.col("g").alias("gross"))

    keys = {"seller_id": F.col("seller_id"), "purchase_date": F.to_date("purchase_ts")}
    _keep_sums(spark, folder, root, keys, F.col("purchase_ts").isNotNull(), report, files_per_batch)
    return _result(spark, root, "seller_id string, purchase_date date, items long, gross decimal(38,2)").orderBy("seller_id", "purchase_date")
