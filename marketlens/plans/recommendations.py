"""Products to recommend to each person, from what people bought after what.

The chance that a buyer of one product buys another next is learnt from purchases
that follow each other. There are as many of these as purchases, so a reseller with
thousands of them never makes all pairs of what they bought. A product with few
buyers borrows from its category, and a category from overall sales; where the
purchases hold no pattern, people are shown what sells best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import add_next
from marketlens.operators.topk import top_k, top_k_per_group
from marketlens.plans.prepared import Prepared
from marketlens.session import materialize


def purchases(t: Prepared) -> DataFrame:
    """Who bought which product when, each product once per order; canceled orders are left out."""
    orders = t.orders.where("order_purchase_timestamp IS NOT NULL AND order_status IS DISTINCT FROM 'canceled'")
    people = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    return (t.raw.order_items.where("product_id IS NOT NULL").select("order_id", "product_id").repartition("order_id").distinct()
            .join(orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at")), "order_id")
            .join(people, "customer_id").join(t.products.select("product_id", F.col("product_category_name").alias("category")), "product_id", "left")
            .select("customer_unique_id", "at", "order_id", "product_id", F.coalesce("category", F.lit("")).alias("category")))


def share(n: Column, of: Column, prior: Column, weight: float) -> Column:
    """n ÷ of, drawn towards ``prior`` as if by ``weight`` more cases."""
    return (n + weight * prior) / (of + weight)


def by_chance(chance: Column, product: Column) -> Column:
    """An entry of a list of products. Sorting a list puts the likeliest first, then the smallest id."""
    return F.struct((-chance).alias("minus_chance"), product.alias("next"))


def following_products(placed: DataFrame, length: int, category_weight: float, product_weight: float) -> tuple[DataFrame, DataFrame]:
    """What is bought after each product, as far as its own buyers show it, and after each category.

    ``placed`` has each purchase with the person's next one. The first table has a row for
    each product: its ``category``, the number ``of`` purchases after it and ``own``, the
    ``length`` likeliest of the products bought after it. The second has ``likely``, the
    ``length`` likeliest products for each category. :func:`merged` makes one list of both.
    """
    steps = placed.where("next IS NOT NULL AND product_id <> next").groupBy("product_id", "category", "next").agg(F.count(F.lit(1)).alias("n"))
    steps = materialize(steps, "purchase_steps")
    sold = placed.groupBy("product_id").agg(F.any_value("category").alias("category"), (F.count(F.lit(1)) / F.lit(placed.count())).alias("chance"))
    sold = materialize(sold, "product_chances")
    best = [(row["product_id"], row["chance"]) for row in top_k(sold, [F.desc("chance"), F.asc("product_id")], length).collect()]
    best = sold.sparkSession.createDataFrame(best, "next string, chance double")
    chances = sold.select(F.col("product_id").alias("next"), "chance")
    from_category = steps.groupBy("category", "next").agg(F.sum("n").alias("n")).join(chances, "next")
    sellers = sold.select("category").distinct().crossJoin(F.broadcast(best)).withColumn("n", F.lit(0).cast("long"))
    totals = steps.groupBy("category").agg(F.sum("n").alias("of"))
    by_category = (from_category.unionByName(sellers).groupBy("category", "next").agg(F.max("n").alias("n"), F.max("chance").alias("chance"))
                   .join(totals, "category", "left")
                   .select("category", "next", share(F.col("n"), F.coalesce("of", F.lit(0)), F.col("chance"), category_weight).alias("chance")))
    by_category = materialize(by_category, "category_steps")
    likely = (top_k_per_group(by_category, ["category"], [F.desc("chance"), F.asc("next")], length, spread_by=["next"])
              .groupBy("category").agg(F.collect_list(F.struct("next", "chance")).alias("likely")))
    counts = steps.groupBy("product_id").agg(F.sum("n").alias("of"))
    own = (steps.join(by_category, ["category", "next"]).join(counts, "product_id")
           .select("product_id", "next", "of", share(F.col("n"), F.col("of"), F.col("chance"), product_weight).alias("chance")))
    own = (top_k_per_group(own, ["product_id"], [F.desc("chance"), F.asc("next")], length, spread_by=["next"])
           .groupBy("product_id").agg(F.any_value("of").alias("of"), F.collect_list(by_chance(F.col("chance"), F.col("next"))).alias("own")))
    products = sold.select("product_id", "category").join(own, "product_id", "left")
    return materialize(products, "following_products"), materialize(likely, "following_categories")


def merged(length: int, product_weight: float) -> Column:
    """The ``length`` products likeliest after ``product_id``: its ``own``, and those ``likely`` for its category.

    A product's own list may be cut to ``length`` before: what it lost ranks below all
    that it kept, and lower still when borrowed from the category.
    """
    own, of = F.coalesce("own", F.array().cast("array<struct<minus_chance:double,next:string>>")), F.coalesce("of", F.lit(0))
    others = F.filter("likely", lambda x: (x["next"] != F.col("product_id")) & ~F.array_contains(own["next"], x["next"]))
    borrowed = F.transform(others, lambda x: by_chance(share(F.lit(0), of, x["chance"], product_weight), x["next"]))
    return F.slice(F.sort_array(F.concat(own, borrowed)), 1, length)


def recommend(bought: DataFrame, k: int = 10, recent: int = 5, length: int = 30, category_weight: float = 200.0,
              product_weight: float = 20.0) -> DataFrame:
    """Up to ``k`` products for each person in ``bought`` that they don't have yet, best first.

    The score is the mean chance of a product after each of the person's ``recent``
    latest products. ``length`` products are considered after each of these.

    Lists of products are long beside the purchases they belong to. They are spelled out
    only where a person's latest purchases are together, and ranked there. Of people who
    have n products, the first k + n candidates are enough to leave out what they have.
    """
    person = "customer_unique_id"
    order = [person, "at", "order_id", "product_id"]
    same_person = F.when(F.col("next")[person] == F.col(person), F.col("next")["product_id"])
    placed = add_next(bought.select(*order, "category"), order).select(person, "at", "product_id", "category", same_person.alias("next"))
    placed = materialize(placed, "purchases")
    products, likely = following_products(placed, length, category_weight, product_weight)

    # a person with very many products is dealt out over slices, of which each keeps its latest
    in_slice, latest = Window.partitionBy(person, "slice"), [F.desc("at"), F.asc("product_id")]
    owned = (placed.select(person, "product_id", "at", F.pmod(F.xxhash64("product_id"), F.lit(8)).alias("slice")).repartition(person, "slice")
             .groupBy(person, "slice", "product_id").agg(F.max("at").alias("at"))
             .withColumn("place", F.row_number().over(in_slice.orderBy(*latest)))
             .withColumn("n_owned", F.when(F.col("place") == 1, F.count(F.lit(1)).over(in_slice)).otherwise(0))
             .where(F.col("place") <= recent).drop("slice", "place"))
    together = (owned.join(products, "product_id").repartition(person)
                .withColumn("n_owned", F.sum("n_owned").over(Window.partitionBy(person)))
                .withColumn("place", F.row_number().over(Window.partitionBy(person).orderBy(*latest))).where(F.col("place") <= recent))
    best_first = Window.partitionBy(person).orderBy(F.desc("score"), F.asc("product_id"))
    scored = (together.join(likely, "category").select(person, "n_owned", F.explode(merged(length, product_weight)).alias("to"))
              .groupBy(person, F.col("to.next").alias("product_id"))
              .agg((F.sum(-F.col("to.minus_chance")) / recent).alias("score"), F.any_value("n_owned").alias("n_owned"))
              .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k + F.when(F.col("n_owned") > 1, F.col("n_owned")).otherwise(0)))
    scored = materialize(scored, "scored_products")
    one = scored.where("n_owned = 1")  # a product's list never holds the product itself
    more = (scored.where("n_owned > 1").join(placed.select(person, "product_id"), [person, "product_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))
    return one.unionByName(more).select(person, F.col("rank").cast("int").alias("rank"), "product_id", "score")


def product_recommendations(t: Prepared) -> DataFrame:
    """Ten products for every person with a dated order that wasn't canceled."""
    return recommend(purchases(t))
