"""Where people live, how their cities are spelt, and where warehouses should stand."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.measures import KM_PER_DEGREE
from marketlens.operators.runs import number_runs
from marketlens.plans.prepared import Prepared, zip_locations
from marketlens.plans.quality import inside_country
from marketlens.plans.sales import DELIVERED
from marketlens.session import materialize


def address_history(t: Prepared, ranges: int | None = None) -> DataFrame:
    """Periods in which a person's orders went to one zip prefix, one after another.

    A period lasts from its first order to that of the next period; the last one is
    open. Going back to an earlier prefix starts a new period.
    """
    person = "customer_unique_id"
    orders = (t.orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
              .join(t.customers, "customer_id").where(f"{person} IS NOT NULL AND customer_zip_code_prefix IS NOT NULL")
              .select(person, "at", "order_id", "customer_zip_code_prefix", "customer_city", "customer_state"))
    numbered = number_runs(orders, [person], ["at", "order_id"], ["customer_zip_code_prefix"], ranges=ranges)
    latest = F.max_by(F.struct("customer_city", "customer_state"), F.struct("at", "order_id"))
    periods = materialize(numbered.groupBy(person, "run", "customer_zip_code_prefix").agg(
        latest.alias("place"), F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("orders")), "periods")
    first = periods.groupBy(person).agg(F.min("run").alias("first"))
    following = periods.select(person, (F.col("run") - 1).alias("run"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, [person, "run"], "left").join(first, person).select(
        person, (F.col("run") - F.col("first") + 1).cast("int").alias("period"), "customer_zip_code_prefix",
        "place.customer_city", "place.customer_state", "valid_from", "valid_to", "orders")


@F.arrow_udf(StringType())
def plain_letters(names: pa.Array) -> pa.Array:
    """Names in lower case with single blanks and without accents.

    An accent is a combining mark of the canonical decomposition, so letters that only look alike stay apart.
    """
    def plain(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", " ".join(name.split()).lower())
        return unicodedata.normalize("NFC", "".join(c for c in decomposed if not unicodedata.category(c).startswith("M")))

    return pa.array([None if name is None else plain(name) for name in names.to_pylist()], pa.string())


def city_directory(t: Prepared) -> DataFrame:
    """Every spelling of a city with its uses and the spelling that most rows agree on.

    Cities of a state are the same if they differ only in case, accents and white space.
    Ties between spellings go to the first in byte order.
    """
    places = [df.select(F.col(f"{name}_state").alias("state"), F.col(f"{name}_city").alias("spelling"))
              for df, name in ((t.raw.customers, "customer"), (t.raw.sellers, "seller"), (t.raw.geolocation, "geolocation"))]
    tidy = F.regexp_replace("spelling", r"(?U)^\s+|\s+$", "")
    uses = (places[0].union(places[1]).union(places[2]).withColumn("state", F.upper(F.trim("state")))
            .where((F.col("state") != "") & (tidy != "")).groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("uses")))
    named = materialize(uses.withColumn("tidy", tidy).withColumn("same", plain_letters("spelling")), "city_spellings")
    votes = named.groupBy("state", "same", "tidy").agg(F.sum("uses").alias("votes"))
    agreed = votes.groupBy("state", "same").agg(F.min(F.struct(-F.col("votes"), F.col("tidy").alias("city"))).alias("best"))
    return named.join(agreed, ["state", "same"]).select("state", "spelling", "uses", F.col("best.city").alias("city")).orderBy("state", "spelling")


def _improve(demand: DataFrame, layouts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move the sites of every layout to the mean position of the orders they serve; also the layouts' costs.

    The cost is the summed squared distance of all orders to their nearest site, before the move.
    A layout with a site that serves nothing costs infinitely much.
    """
    starts, sites, _ = layouts.shape
    near = nearest_site(layouts.reshape(-1, 2), F.col("start") * sites, sites)
    sums = (demand.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1)))).withColumn("near", near)
            .groupBy("start", "near.site").agg(F.sum("orders"), F.sum(F.col("orders") * F.col("x")), F.sum(F.col("orders") * F.col("y")),
                                               F.sum(F.col("orders") * F.col("near.squared"))).collect())
    moved, costs, served = layouts.copy(), np.zeros(starts), np.zeros(starts)
    for start, site, orders, x, y, squared in sums:
        moved[start, site] = x / orders, y / orders
        costs[start] += squared
        served[start] += 1
    return moved, np.where(served == sites, costs, np.inf)


def nearest_site(sites: np.ndarray, first: Column, count: int) -> Column:
    """The nearest of ``count`` sites from number ``first`` on, with the squared distance, for rows with ``x`` and ``y``."""
    xs, ys = (F.lit(np.ascontiguousarray(sites[:, axis])) for axis in (0, 1))
    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda site: F.struct(
        ((F.get(xs, first + site) - F.col("x")) ** 2 + (F.get(ys, first + site) - F.col("y")) ** 2).alias("squared"), site.alias("site"))))


def warehouse_sites(t: Prepared, sites: int = 5, starts: int = 64) -> DataFrame:
    """Sites near delivered orders, and the zip prefixes that each would serve.

    The sites keep the summed squared distance to all orders low. They start from
    many random choices of places, busy ones more often, and move to the middle of the
    orders they serve. Every five steps the worse half of the layouts is dropped; the
    last one goes on until nothing moves. Orders are first counted per zip prefix, so
    a step reads one row per prefix.
    """
    inside = t.raw.geolocation.where(inside_country())
    located = (t.orders.where(F.col("order_status") == DELIVERED).select("customer_id")
               .join(t.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_prefix")), "customer_id")
               .groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("orders")).join(zip_locations(inside), "zip_prefix"))
    located = materialize(located.select("zip_prefix", "orders", "lat", "lng"), "demand")
    middle = located.agg(F.sum(F.col("orders") * F.col("lat")) / F.sum("orders")).first()[0]
    km_per_lng = KM_PER_DEGREE * math.cos(math.radians(middle or 0))
    demand = located.withColumns({"x": F.col("lng") * km_per_lng, "y": F.col("lat") * KM_PER_DEGREE})
    places = demand.groupBy("x", "y").agg(F.sum("orders").alias("orders"))
    chance = (F.pmod(F.xxhash64("x", "y", "start"), F.lit(2**40)) + 1) / float(2**40 + 1)
    order = Window.partitionBy("start").orderBy(-F.log(chance) / F.sqrt("orders"), "x", "y")
    picked = (places.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sites).orderBy("start", "place").collect())
    if not picked:
        return located.select(F.col("zip_prefix").alias("zip_code_prefix"), "orders", F.lit(0).alias("site"),
                              *[F.lit(0.0).alias(name) for name in ("site_lat", "site_lng", "distance_km")])
    layouts = np.array([(row["x"], row["y"]) for row in picked]).reshape(starts, -1, 2)
    step = 0
    while True:
        moved, costs = _improve(demand, layouts)
        step += 1
        if len(layouts) == 1 and np.abs(moved - layouts).max() < 1e-9:
            break
        layouts = moved[np.argsort(costs, kind="stable")[: (len(layouts) + 1) // 2]] if step % 5 == 0 else moved
    best = layouts[0][np.lexsort((layouts[0][:, 0], -layouts[0][:, 1]))]
    near = nearest_site(best, F.lit(0), len(best))
    served = demand.withColumn("near", near).withColumn("site", F.col("near.site"))
    return served.select(F.col("zip_prefix").alias("zip_code_prefix"), "orders", (F.col("site") + 1).alias("site"),
                         F.get(F.lit(best[:, 1] / KM_PER_DEGREE), "site").alias("site_lat"), F.get(F.lit(best[:, 0] / km_per_lng), "site").alias("site_lng"),
                         F.sqrt("near.squared").alias("distance_km")).orderBy("zip_code_prefix")
