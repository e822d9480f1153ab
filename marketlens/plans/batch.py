"""The whole batch job: load and quarantine the raw tables, then compute and
write every report, each to its own folder.

Outputs go through :mod:`marketlens.sources.publish`: every report is written
to a fresh attempt folder and committed by a marker, so a run stopped part way
and started again leaves the same folders and counts as one clean run. When all
are written, the run becomes the current one at once: ``read_current(spark,
f"{out_root}/reports", "monthly_sales")`` reads a report of the last finished run,
never a mix of two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import customers, operations, sales
from marketlens.plans.catalog import REPORT_VIEWS
from marketlens.plans.joined import JoinedOnce
from marketlens.sources.current import switch_to
from marketlens.sources.loading import default_run_id, ingest_all
from marketlens.sources.publish import publish

#: Analyses written beside the eight original reports.
ANALYSES = {
    "top_categories": sales.top_categories,
    "top_sellers": sales.top_sellers,
    "seasonality": sales.seasonality,
    "seller_service_quality": sales.seller_service_quality,
    "category_service_quality": sales.category_service_quality,
    "buyer_mix": customers.buyer_mix,
    "delay_impact": operations.delay_impact,
    "freight_behaviour": sales.freight_behaviour,
    "state_order_value": customers.state_order_value,
    "city_order_value": customers.city_order_value,
}


def refresh_reports(spark: SparkSession, base_dir: str, out_root: str, run_id: str | None = None) -> DataFrame:
    """Run the loads, then every report over the raw tables; return
    (report, n_rows) of the written reports."""
    run_id = run_id or default_run_id(spark, base_dir)
    ingest_all(spark, base_dir, f"{out_root}/tables", run_id)
    t = JoinedOnce.read(spark, base_dir)
    reports = {report: fn for report, fn in REPORT_VIEWS.values()}
    reports.update(ANALYSES)
    written = [publish(fn(t), f"{out_root}/reports", name, run_id) for name, fn in reports.items()]
    switch_to(spark, f"{out_root}/reports", {report.name: report.path for report in written})
    return spark.createDataFrame([(report.name, report.n_rows) for report in written], "report string, n_rows long")
