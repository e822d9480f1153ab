"""Approximate reports for dashboards at scale: one pass, bounded error.

They use Spark's sketches: HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, both
merged map-side, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.prepared import Prepared
from marketlens.plans.sales import delivered_items

#: Relative standard error of the distinct-people sketch.
PEOPLE_RSD = 0.01
#: Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_buyers_by_state(t: Prepared) -> DataFrame:
    """Approximate distinct people and exact customer records per trimmed state."""
    c = t.customers
    return c.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", PEOPLE_RSD).alias("est_people"),
        F.count(F.lit(1)).alias("customer_records"),
    ).orderBy(F.asc_nulls_first("customer_state"))


def approx_price_quantiles(t: Prepared) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivered item prices per
    English category; each value is one of the category's prices."""
    rows = (delivered_items(t).where(F.col("price").isNotNull())
            .join(t.products.select("product_id", "product_category_name_english"), "product_id", "left"))
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99")).orderBy(F.asc_nulls_last("category"))


def approx_top_products(t: Prepared, support: float = 0.005, slack: float = 0.0005) -> DataFrame:
    """Heavy-hitter products: every product with at least ``support`` of all
    item rows.  Counts come from one map-side-combined aggregate, so they are
    exact (error 0, within any bound); products above ``support − slack`` are
    reported, none below it."""
    per_product = t.items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_items"))
    total = t.items.count()
    return per_product.where(F.col("est_items") >= F.lit((support - slack) * total)) \
        .orderBy(F.desc("est_items"), "product_id")
