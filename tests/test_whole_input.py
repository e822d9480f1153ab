"""Nothing is lost or counted wrong: whole folders in streams, late orders,
stopped writes, single rounding and pruned scans."""

import os
import tempfile

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.measures import pct, ratio
from marketlens.sources.publish import committed, publish
from marketlens.sources.raw import RAW_SCHEMAS
from marketlens.streaming import jobs as streams


def folder(prefix):
    return tempfile.mkdtemp(prefix=f"marketlens-{prefix}-")


def order(order_id, bought, status="delivered"):
    return (order_id, f"c-{order_id}", status, bought, None, None, None, None)


def test_streams_read_tables_that_are_folders_of_part_files(spark, data_dir):
    source, parts = os.path.join(data_dir, "sf0.001"), folder("parts")
    for table in ("shop_orders", "order_items", "order_reviews"):
        spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{parts}/{table}.parquet")
    for job in (streams.stream_late_deliveries, streams.stream_monthly_sales, streams.stream_review_dedup, streams.stream_seller_daily_sales):
        whole, split = (sorted(map(str, job(spark, base, folder("stream")).collect())) for base in (source, parts))
        assert whole and whole == split, job.__name__


def test_streamed_monthly_sales_equal_the_report(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    assert (sorted(map(tuple, streams.stream_monthly_sales(spark, base, folder("stream")).collect()), key=str)
            == sorted(map(tuple, jobs.monthly_sales(spark, base).collect()), key=str))


def test_a_write_stopped_at_its_marker_can_be_repeated(spark):
    root = folder("publish")
    os.makedirs(f"{root}/rows/run=1/_COMMITTED/_temporary")
    assert committed(spark, root, "rows", "1") is None
    assert publish(spark.range(3).toDF("n"), root, "rows", "1").n_rows == 3
    assert publish(spark.range(5).toDF("n"), root, "rows", "1").n_rows == 3


def test_quotients_are_rounded_once(spark):
    row = spark.range(1).select(
        pct(F.lit(1), F.lit(20001)).alias("below"), pct(F.lit(1), F.lit(20000)).alias("half"), pct(F.lit(-1), F.lit(20000)).alias("negative"),
        pct(F.lit(1), F.lit(0)).alias("none"), ratio(F.lit(2), F.lit(3), 4).alias("long")).first()
    assert (row["below"], row["half"], row["negative"], row["none"], row["long"]) == (0.0, 0.01, -0.01, None, 0.6667)


def test_reports_read_only_the_columns_they_use(spark, data_dir):
    def scans(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return " ".join(line for line in plan.splitlines() if "ReadSchema" in line)

    base = os.path.join(data_dir, "sf0.001")
    sales, delays = scans(jobs.monthly_sales(spark, base)), scans(jobs.delay_vs_review(spark, base))
    assert "price" in sales and not any(c in sales for c in ("product_id", "seller_id", "customer_id", "order_approved_at"))
    assert "review_score" in delays and "review_comment" not in delays


def test_report_views_outlive_a_rewrite_of_the_raw_tables(spark, data_dir):
    source, copy = os.path.join(data_dir, "sf0.001"), folder("raw")
    for table, kinds in RAW_SCHEMAS.items():
        spark.read.schema(kinds).parquet(f"{source}/{table}.parquet").write.parquet(f"{copy}/{table}.parquet")
    counts = {r["view_name"]: r["n_rows"] for r in jobs.publish_report_views(spark, copy).collect()}
    before = {view: sorted(map(str, spark.table(view).collect())) for view in counts}
    for table, kinds in RAW_SCHEMAS.items():
        spark.createDataFrame([], kinds).write.mode("overwrite").parquet(f"{copy}/{table}.parquet")
    assert len(counts) == 8 and {view: len(rows) for view, rows in before.items()} == counts
    assert {view: sorted(map(str, spark.table(view).collect())) for view in counts} == before


def test_coordinates_outside_the_country_are_quarantined(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = jobs.geolocation_outliers(spark, base)
    raw = spark.read.parquet(f"{base}/geolocation.parquet")
    inside = "geolocation_lat BETWEEN -36 AND 6 AND geolocation_lng BETWEEN -76 AND -32"
    assert found.inputFiles() and "quarantine" in found.inputFiles()[0]
    assert found.count() == raw.count() - raw.where(inside).count() > 0
