"""Forgetting people who stopped buying long ago.

What names a person or their place is removed from customers, names and reviews. Their
records get a new id, so orders, repeat purchases and state figures still add up.

New ids are keyed hashes of the old ones. The key is drawn for each run and kept only in
the memory of its processes: it reaches the tasks inside a function, not as a value in the
query, so no plan or event log shows it. Without it nobody can compute a new id from an
old one, and no table that links them is ever written.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.plans.prepared import Prepared
from marketlens.sources.current import read_current, switch_to
from marketlens.sources.publish import publish


def inactive_people(t: Prepared, keep_days: int) -> DataFrame:
    """People whose dated orders, of any status, all lie over ``keep_days`` before the latest order."""
    orders = t.orders.where("order_purchase_timestamp IS NOT NULL").select("customer_id", F.to_date("order_purchase_timestamp").alias("day"))
    last = orders.select(F.max("day")).scalar()
    people = t.raw.customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    return (orders.join(people, "customer_id").groupBy("customer_unique_id").agg(F.max("day").alias("day"))
            .where(F.col("day") < F.date_sub(last, keep_days)).select("customer_unique_id", F.lit(True).alias("forgotten")))


def _new_id(old: str) -> Column:
    key = secrets.token_bytes(32)

    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if i is None else hmac.new(key, i.encode(), hashlib.sha256).hexdigest())

    return keyed(old)


def forget_inactive_people(t: Prepared, names: DataFrame, root: str, keep_days: int = 365) -> DataFrame:
    """Write customers, names and reviews without what identifies inactive people, and switch to them at once.

    The new tables are the current ones of ``root`` (see :mod:`marketlens.sources.current`).
    Returns the customers with ``forgotten``, which tells whose records were changed.
    """
    spark, run = names.sparkSession, uuid.uuid4().hex
    gone = inactive_people(t, keep_days)
    marked = t.raw.customers.join(gone, "customer_unique_id", "left").withColumn("forgotten", F.coalesce("forgotten", F.lit(False)))
    # only forgotten people's ids go through the keyed hash
    kept = marked.where("NOT forgotten").select(*t.raw.customers.columns, "forgotten")
    hidden = marked.where("forgotten").withColumns({
        "customer_unique_id": _new_id("customer_unique_id"),
        "customer_zip_code_prefix": F.lit(None).cast("int"), "customer_city": F.lit(None).cast("string")})
    customers = kept.unionByName(hidden)

    owners = gone.select(F.lit("customer").alias("owner_kind"), F.col("customer_unique_id").alias("owner_id"))
    known = names.join(owners, ["owner_kind", "owner_id"], "left_anti").select(*names.columns)

    theirs = (t.orders.select("order_id", "customer_id").join(t.raw.customers.select("customer_id", "customer_unique_id"), "customer_id")
              .join(gone, "customer_unique_id").select("order_id", "forgotten"))
    texts = {c: F.when(F.col("forgotten").isNull(), F.col(c)) for c in ("review_comment_title", "review_comment_message")}
    reviews = t.raw.order_reviews.join(theirs, "order_id", "left").withColumns(texts).select(*t.raw.order_reviews.columns)

    tables = {"customers": customers, "names": known, "order_reviews": reviews}
    switch_to(spark, root, {name: publish(rows, root, name, run).path for name, rows in tables.items()})
    return read_current(spark, root, "customers")
