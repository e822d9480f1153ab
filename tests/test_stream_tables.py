"""Streams whose files arrive one by one: the readable results after each run equal those of the whole input."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.visits import session_views
from marketlens.sources.raw import RAW_SCHEMAS
from marketlens.streaming import jobs as streams


@pytest.fixture
def parts(spark, data_dir, tmp_path):
    """Adds one part after another of a snapshot's tables to a folder, in a random order with some rows twice."""
    def add(tables, part, of=3):
        for name in tables:
            rows = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
            mixed = F.pmod(F.xxhash64(*rows.columns), F.lit(of))
            (rows.where((mixed == part) | (mixed == 0)).orderBy(F.rand(part)).coalesce(1)
             .write.mode("append").parquet(f"{tmp_path}/data/{name}.parquet"))
        return f"{tmp_path}/data"
    return add


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_carts_are_withdrawn_once_their_order_arrives(spark, parts):
    """Built from views: those with an order arrive last."""
    for part in range(3):
        folder = parts(["visits"], part)
        got = _rows(jobs.stream_abandoned_carts(spark, folder))
        views = session_views(spark.read.parquet(f"{folder}/visits.parquet"))
        per_session = {}
        for v in sorted(views.collect(), key=lambda v: (v.viewed_at, v.view_id)):
            per_session.setdefault((v.visitor_id, v.session_start), []).append(v)
        want = []
        for key, found in per_session.items():
            pages = {(v.page or "").strip().lower() for v in found}
            if pages & {"cart", "checkout"} and "confirmation" not in pages and not any(v.order_id for v in found):
                looked = [v for v in found if v.product_id is not None][-1:]
                want.append((*key, found[-1].viewed_at, "checkout" if "checkout" in pages else "cart",
                             *((looked[0].product_id, looked[0].shown_price) if looked else (None, None))))
        assert got == sorted(want, key=str) and got


@pytest.mark.parametrize("job, whole, tables", [
    (jobs.stream_monthly_sales, jobs.monthly_sales, ["shop_orders", "order_items"]),
    (jobs.stream_review_dedup, jobs.load_order_reviews, ["order_reviews"]),
])
def test_results_after_each_new_file_equal_those_of_the_whole_input(spark, parts, data_dir, tmp_path, job, whole, tables):
    for name in {"customers", "order_items", "products", "category_translation", "order_reviews", "order_payments", "sellers", "geolocation", "shop_orders"} - set(tables):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/data/{name}.parquet")
    for part in range(3):
        folder = parts(tables, part)
        assert _rows(job(spark, folder)) == _rows(whole(spark, folder))


@pytest.mark.parametrize("job", [streams.stream_monthly_sales, streams.stream_seller_daily_sales])
def test_items_wait_for_their_order_and_count_once(spark, tmp_path, job):
    # rows made up for the test; an order and an item come twice, in other files
    def arrive(order_ids, item_ids):
        orders = [(o, "c", " Delivered ", "2018-03-04 05:06:07", None, None, None, None) for o in order_ids]
        items = [(o, n, "p", "s", None, Decimal("1.10"), Decimal("0.20")) for o, n in item_ids]
        for name, rows in (("shop_orders", orders), ("order_items", items)):
            spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/data/{name}.parquet")
        return [row.asDict() for row in job(spark, f"{tmp_path}/data", f"{tmp_path}/state").collect()]

    def figures(rows):
        return [(row.get("No_of_orders", row.get("items")), int(row.get("Total_Revenue", row.get("gross")))) for row in rows]

    assert arrive([], [("a", 1), ("a", 2), ("b", 1)]) == []
    assert figures(arrive(["a"], [("a", 1)])) == [(2, 2)]
    assert figures(arrive(["a", "b"], [("a", 3), ("b", 1)])) == [(4, 5)]


def test_matching_items_runs_no_python_for_each_order(spark, data_dir, capsys):
    streams.matched_items(spark, f"{data_dir}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "StreamingSymmetricHashJoin" in plan and "Pandas" not in plan
