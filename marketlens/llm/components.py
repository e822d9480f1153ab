"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """Each linked node `a` other than the smallest of its component, with that smallest one as `b`.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then its smaller ones. Links only
    ever move towards smaller nodes, so their number does not grow, and a long
    chain needs about as many rounds as its length has digits in base two. Each
    round is written to the shared folder.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "components")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (both.join(_lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = _lowest(large)
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct())
        links = materialize(small, "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links
        before = now
