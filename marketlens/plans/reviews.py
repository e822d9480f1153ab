"""What buyers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import pct, ratio
from marketlens.plans.prepared import Prepared
from marketlens.sources.loading import load


def review_words(t: Prepared, low_score: int = 2, least_letters: int = 3) -> DataFrame:
    """Words of reviews with the share of low scores among the reviews that have them.

    A word is an unbroken run of letters and counts once per review. ``lift`` is that
    share divided by the share among all reviews with a score and a text.
    """
    reviews = load("order_reviews", t.raw.order_reviews).typed
    texts = reviews.where("review_score IS NOT NULL AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)").select(
        (F.col("review_score") <= low_score).cast("int").alias("low"), F.concat_ws("\n", "review_comment_title", "review_comment_message").alias("text"))
    everything = texts.agg(F.struct(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low"))).scalar()
    found = F.filter(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), lambda word: F.length(word) >= least_letters)
    words = (texts.select("low", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews")).withColumn("all", everything))
    lift = ratio(F.col("low_reviews").cast("decimal(15,0)") * F.col("all.reviews"), F.col("reviews").cast("decimal(15,0)") * F.col("all.low"), 4)
    return words.select("word", "reviews", "low_reviews", pct("low_reviews", "reviews").alias("low_pct"), lift.alias("lift")).orderBy("word")
