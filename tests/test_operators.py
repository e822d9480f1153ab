"""Distributed operators against brute-force single-window versions, on small
tables with ties, nulls and repeated keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.dedup import highest_first, keep_first, latest_first, lowest_first
from marketlens.operators.ranking import add_next, running_rank
from marketlens.operators.tiles import TileSpec, add_tiles
from marketlens.operators.topk import top_k, top_k_per_group


def people(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        pid = None if i == 0 else f"p{rnd.randrange(10**6):06d}-{i}"
        rows.append((pid, rnd.choice([None, 0, 1, 1, 2, 5, 9]), rnd.choice([1, 1, 1, 2, 3]),
                     rnd.choice([None, 1.5, 2.25, 10.0, 99.99])))
    return spark.createDataFrame(rows, "id string, recency long, frequency long, monetary double")


@pytest.mark.parametrize("n,ranges", [(1, None), (3, 5), (7, None), (60, 9), (257, 13), (257, None)])
def test_tiles_equal_ntile(spark, n, ranges):
    df = people(spark, n, seed=n)
    specs = [TileSpec("r", "recency"), TileSpec("f", "frequency", True), TileSpec("m", "monetary", True)]
    got = {r["id"]: (r["r"], r["f"], r["m"]) for r in add_tiles(df, specs, "id", ranges=ranges).collect()}
    def brute(col, desc):
        order = F.col(col).desc_nulls_first() if desc else F.col(col).asc_nulls_first()
        return F.ntile(5).over(Window.orderBy(order, F.col("id").asc_nulls_first()))
    want = {r["id"]: (r["r"], r["f"], r["m"]) for r in df.select(
        "id", brute("recency", False).alias("r"), brute("frequency", True).alias("f"),
        brute("monetary", True).alias("m")).collect()}
    assert got == want


@pytest.mark.parametrize("ranges", [1, 13, None])
def test_running_rank_matches_window(spark, ranges):
    rnd = random.Random(5)
    rows = [(f"s{i:03d}", rnd.choice([None, 1, 5, 5, 7, 100])) for i in range(40)]
    df = spark.createDataFrame(rows, "seller_id string, revenue long")
    got = {r["seller_id"]: (r["rank"], r["running"], r["total"]) for r in
           running_rank(df, "revenue", "seller_id", ranges=ranges).collect()}
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), "seller_id")
    want = {r["seller_id"]: (r["rank"], r["running"], r["total"]) for r in df.select(
        "seller_id", F.row_number().over(w).alias("rank"),
        F.coalesce(F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("running"),
        F.sum("revenue").over(Window.partitionBy()).alias("total")).collect()}
    assert got == want


def test_top_k_per_group_with_one_hot_group(spark):
    rnd = random.Random(9)
    rows = [("hot" if i % 3 else f"g{i % 7}", f"p{i}", rnd.randrange(20)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, p string, v long")
    order = [F.desc("v"), F.asc("p")]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 4, spread_by=["p"], fan_out=8)
                 .select("g", "rank", "p").collect())
    w = Window.partitionBy("g").orderBy(*order)
    want = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(w)).where("rank <= 4")
                  .select("g", "rank", "p").collect())
    assert got == want


def test_top_k_ranks_whole_table(spark):
    df = spark.createDataFrame([(f"c{i}", i % 4) for i in range(20)], "c string, n long")
    got = [tuple(r) for r in top_k(df, [F.desc("n"), F.asc("c")], 3).select("rank", "c").collect()]
    assert got == [(1, "c11"), (2, "c15"), (3, "c19")]


def test_keep_first_picks_latest_answer_then_lowest_order(spark):
    from datetime import datetime as dt
    rows = [("r1", "o2", 3, dt(2018, 1, 2)), ("r1", "o1", 4, dt(2018, 1, 2)), ("r1", "o0", 5, None),
            ("r2", "o9", None, None), ("r2", "o8", 2, None), ("r3", None, 1, dt(2017, 5, 5))]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, review_answer_timestamp timestamp_ntz")
    got = {r["review_id"]: (r["order_id"], r["review_score"]) for r in keep_first(
        df, ["review_id"], [latest_first("review_answer_timestamp"), lowest_first("order_id"),
                            highest_first("review_score")]).collect()}
    assert got == {"r1": ("o1", 4), "r2": ("o8", 2), "r3": (None, 1)}


def test_next_rows_are_found_across_ranges(spark):
    rows = [(i * 37 % 500, f"v{i % 7}") for i in range(500)]
    found = add_next(spark.createDataFrame(rows, "id long, v string").repartition(5), ["v", "id"]).collect()
    rows.sort(key=lambda row: (row[1], row[0]))
    expected = dict(zip(rows, rows[1:] + [None], strict=True))
    assert {(r["id"], r["v"]): r["next"] and (r["next"]["id"], r["next"]["v"]) for r in found} == expected
