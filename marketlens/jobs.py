"""Job entry points: each takes a session and a snapshot folder holding the
nine raw tables (``<name>.parquet``) and returns the job's lazy DataFrame.

These are what schedulers and notebooks call; the report logic lives in
:mod:`marketlens.plans` and works on DataFrames from any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    accounts, customers, journeys, operations, places, prepared, quality, recommendations, reviews, sales, stock, visits,
)
from marketlens.plans.prepared import Prepared
from marketlens.sources.raw import read_raw_tables, table_path


def _t(spark: SparkSession, base_dir: str) -> Prepared:
    return Prepared.read(spark, base_dir)


# Preparation ---------------------------------------------------------------

def zip_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean coordinate per zip prefix."""
    return _t(spark, base_dir).zips.orderBy("zip_prefix")


def products_translated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with their English category name."""
    raw = read_raw_tables(spark, base_dir)
    return prepared.products_translated(raw.products, raw.category_translation).orderBy("product_id")


def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per order."""
    return operations.order_facts(_t(spark, base_dir))


def order_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller-to-customer distance per located item."""
    return sales.order_distances(_t(spark, base_dir))


# The eight original reports and their stages -------------------------------

def category_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.category_kpis(_t(spark, base_dir))


def seller_category_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.seller_category_kpis(_t(spark, base_dir))


def customer_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_lifecycle(_t(spark, base_dir))


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.monthly_sales(_t(spark, base_dir))


def city_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.city_sales(_t(spark, base_dir))


def delay_vs_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.delay_vs_review(_t(spark, base_dir))


def quarterly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.quarterly_retention(_t(spark, base_dir))


def state_cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.state_cohort_revenue(_t(spark, base_dir))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.order_totals(_t(spark, base_dir))


def lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.lifetime_value(_t(spark, base_dir))


def rfm_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.rfm_measures(_t(spark, base_dir))


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.rfm_segments(_t(spark, base_dir))


def active_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.active_quarters(_t(spark, base_dir))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_cohorts(_t(spark, base_dir))


# Analyses answering the remaining business questions ------------------------

def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.top_categories(_t(spark, base_dir))


def top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.top_sellers(_t(spark, base_dir))


def seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.seasonality(_t(spark, base_dir))


def seller_service_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.seller_service_quality(_t(spark, base_dir))


def category_service_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.category_service_quality(_t(spark, base_dir))


def buyer_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.buyer_mix(_t(spark, base_dir))


def delay_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.delay_impact(_t(spark, base_dir))


def freight_behaviour(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.freight_behaviour(_t(spark, base_dir))


def state_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.state_order_value(_t(spark, base_dir))


def city_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.city_order_value(_t(spark, base_dir))


def top_customers_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.top_customers_per_state(_t(spark, base_dir))


def weekday_hour_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.weekday_hour_orders(_t(spark, base_dir))


def order_status_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.order_status_funnel(_t(spark, base_dir))


def delivery_performance_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.delivery_performance_by_state(_t(spark, base_dir))


def approval_lag_by_payment_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.approval_lag_by_payment_type(_t(spark, base_dir))


def review_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.review_response_time(_t(spark, base_dir))


def freight_by_weight_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.freight_by_weight_band(_t(spark, base_dir))


def review_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.review_score_distribution(_t(spark, base_dir))


def category_copurchase_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.category_copurchase_pairs(_t(spark, base_dir))


def payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.payment_mix(_t(spark, base_dir))


def state_flow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.state_flow_matrix(_t(spark, base_dir))


def seller_shipping_sla(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.seller_shipping_sla(_t(spark, base_dir))


def seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.seller_scorecard(_t(spark, base_dir))


def monthly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.monthly_cohort_retention(_t(spark, base_dir))


def new_vs_returning_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.new_vs_returning_monthly(_t(spark, base_dir))


def repeat_purchase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.repeat_purchase_intervals(_t(spark, base_dir))


def category_monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.category_monthly_growth(_t(spark, base_dir))


def seller_revenue_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.seller_revenue_concentration(_t(spark, base_dir))


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.top_products_per_category(_t(spark, base_dir))


def state_repeat_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of people buying more than once, per customer state."""
    return customers.state_repeat_rate(_t(spark, base_dir))


def category_delivery_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery against its estimate per English category."""
    return operations.category_delivery_delay(_t(spark, base_dir))


def quarterly_state_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered gross per quarter and customer state with its share of the quarter."""
    return sales.quarterly_state_revenue(_t(spark, base_dir))


def installment_value_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and value per payment type and instalment band."""
    return operations.installment_value_bands(_t(spark, base_dir))


def seller_state_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review scores of delivered orders per seller state."""
    return operations.seller_state_reviews(_t(spark, base_dir))


def seller_response_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from approval to carrier handoff, and late handoffs, per English category."""
    return operations.seller_response_by_category(_t(spark, base_dir))


def monthly_delivery_promise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promised against actual delivery days per purchase month."""
    return operations.monthly_delivery_promise(_t(spark, base_dir))


def seller_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller cohorts by first month of sales and their later activity."""
    return operations.seller_cohort_retention(_t(spark, base_dir))


def distance_delivery_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery days and late share of delivered orders per distance band."""
    return sales.distance_delivery_bands(_t(spark, base_dir))


def listing_quality_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review scores of delivered orders by the photo count of the products bought."""
    return operations.listing_quality_reviews(_t(spark, base_dir))


# Data quality ----------------------------------------------------------------

def primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.primary_key_violations(read_raw_tables(spark, base_dir))


def referential_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.referential_orphans(read_raw_tables(spark, base_dir))


def order_timeline_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.order_timeline_anomalies(read_raw_tables(spark, base_dir))


def geolocation_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the samples outside the country to a quarantine folder and return them."""
    from marketlens.session import work_dir
    from marketlens.sources.loading import default_run_id
    from marketlens.sources.publish import publish, read_published

    outliers = quality.geolocation_outliers(read_raw_tables(spark, base_dir))
    run_id = default_run_id(spark, base_dir, ("geolocation",))
    return read_published(spark, publish(outliers, work_dir(spark, "quarantine"), "geolocation", run_id))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_profile(read_raw_tables(spark, base_dir))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_column_profile(read_raw_tables(spark, base_dir))


def shared_review_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.shared_review_ids(read_raw_tables(spark, base_dir))


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.payment_reconciliation(read_raw_tables(spark, base_dir))


def product_catalog_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.product_catalog_gaps(read_raw_tables(spark, base_dir))


# Loading, publishing and the batch job -------------------------------------
#
# Jobs that write take their output folder from the shared folder named by
# the session's ``spark.checkpoint.dir`` and a run id derived from the input
# files, so running them again on unchanged inputs resumes rather than
# duplicates.

def _load(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    from marketlens.session import work_dir
    from marketlens.sources.loading import load_table_job

    return load_table_job(spark, base_dir, work_dir(spark, "tables"), table)


def load_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "shop_orders")


def load_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "order_items")


def load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "customers")


def load_order_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "order_reviews")


def load_order_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "order_payments")


def load_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "products")


def load_category_translation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "category_translation")


def load_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "sellers")


def load_geolocation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "geolocation")


def ingest_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all nine tables; rows read, loaded and rejected per table."""
    from marketlens.session import work_dir
    from marketlens.sources import loading

    return loading.ingest_all(spark, base_dir, work_dir(spark, "tables"))


def incremental_order_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the orders of ``base_dir`` batch by batch into the orders table."""
    from marketlens.sources.incremental import merge_order_batches
    from marketlens.sources.raw import read_raw

    root = _state_folder(spark, base_dir, "orders_merge", ("shop_orders",))
    return merge_order_batches(spark, read_raw(spark, base_dir, "shop_orders"), root)


def publish_report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the eight reports under their original view names."""
    from marketlens.plans.catalog import publish_report_views as publish_views

    return publish_views(spark, _t(spark, base_dir))


def refresh_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, prepare and write every report."""
    from marketlens.plans.batch import refresh_reports as refresh
    from marketlens.session import work_dir

    return refresh(spark, base_dir, work_dir(spark, "refresh"))


# Places and reviews ------------------------------------------------------------

def address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each person lived when."""
    return places.address_history(_t(spark, base_dir))


def city_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One agreed spelling for every city."""
    return places.city_directory(_t(spark, base_dir))


def warehouse_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five sites near delivered orders and the zip prefixes they serve."""
    return places.warehouse_sites(_t(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products to recommend to each person."""
    return recommendations.product_recommendations(_t(spark, base_dir))


def review_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that stand out in bad reviews."""
    return reviews.review_words(_t(spark, base_dir))


# Names, refunds and statements -----------------------------------------------

def _other(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table that comes from another system than the nine raw ones."""
    return spark.read.parquet(table_path(base_dir, name))


def display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.display_names(_t(spark, base_dir), _other(spark, base_dir, "names"))


def refund_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.refund_rates(_t(spark, base_dir), _other(spark, base_dir, "refunds"))


def seller_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.seller_statements(_t(spark, base_dir), _other(spark, base_dir, "refunds"), _other(spark, base_dir, "names"))


def forget_inactive_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, names and reviews without what identifies people who stopped buying."""
    from marketlens.plans import privacy
    from marketlens.session import work_dir

    return privacy.forget_inactive_people(_t(spark, base_dir), _other(spark, base_dir, "names"), work_dir(spark, "forgotten"))


# Journeys, demand and paid revenue ---------------------------------------------

def customer_journey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every step of each person's orders by time."""
    return journeys.customer_journey(_t(spark, base_dir), _other(spark, base_dir, "refunds"))


def repurchase_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of first-time buyers who are back after so many days."""
    return journeys.repurchase_curve(_t(spark, base_dir))


def weekly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly items per product, empty weeks included."""
    return stock.weekly_demand(_t(spark, base_dir))


def item_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments split over the items of their order."""
    return stock.item_payments(_t(spark, base_dir))


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered sales by quarter, state and category, with all subtotals."""
    return stock.sales_cube(_t(spark, base_dir))


# Visits ------------------------------------------------------------------------

def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views grouped into visits."""
    return visits.visit_sessions(_other(spark, base_dir, "visits"))


def category_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits that looked at a category and those that bought from it."""
    return visits.category_conversion(_t(spark, base_dir), _other(spark, base_dir, "visits"))


def freight_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases by the shipping cost that the visitor was shown."""
    return visits.freight_conversion(_t(spark, base_dir), _other(spark, base_dir, "visits"))


# Approximate reports ---------------------------------------------------------

def approx_buyers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.plans import approx

    return approx.approx_buyers_by_state(_t(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.plans import approx

    return approx.approx_price_quantiles(_t(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.plans import approx

    return approx.approx_top_products(_t(spark, base_dir))


# Predictive jobs -----------------------------------------------------------------

def rfm_kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.plans import models

    return models.rfm_kmeans_clusters(_t(spark, base_dir))


def low_review_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.plans import models

    return models.low_review_classifier(_t(spark, base_dir))


def delivery_days_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.plans import models

    return models.delivery_days_regression(_t(spark, base_dir))


def churn_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.plans import models

    return models.churn_classifier(_t(spark, base_dir))


def monthly_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.plans import models

    return models.monthly_revenue_forecast(_t(spark, base_dir))


# Streaming jobs ------------------------------------------------------------------
#
# Each runs its stream over the files present in ``base_dir`` until they are
# all processed (an available-now trigger) and returns the job's result table.
# State and results live under the shared folder. Running again goes on from there:
# files that have been added are read, earlier ones are not read again.

def _state_folder(spark: SparkSession, base_dir: str, job: str, tables: tuple[str, ...]) -> str:
    from hashlib import sha1

    from marketlens.session import work_dir
    from marketlens.sources.current import resumed_folder

    root = work_dir(spark, f"{job}/{sha1(base_dir.encode()).hexdigest()[:16]}")
    return resumed_folder(spark, root, [table_path(base_dir, f"{t}*") for t in tables])


def stream_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.streaming import jobs as streams

    root = _state_folder(spark, base_dir, "streams/joined_monthly_sales", ("shop_orders", "order_items"))
    return streams.stream_monthly_sales(spark, base_dir, root)


def stream_seller_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.streaming import jobs as streams

    root = _state_folder(spark, base_dir, "streams/joined_seller_daily_sales", ("shop_orders", "order_items"))
    return streams.stream_seller_daily_sales(spark, base_dir, root)


def stream_late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.streaming import jobs as streams

    root = _state_folder(spark, base_dir, "streams/late_deliveries", ("shop_orders",))
    return streams.stream_late_deliveries(spark, base_dir, root)


def stream_review_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.streaming import jobs as streams

    root = _state_folder(spark, base_dir, "streams/review_dedup", ("order_reviews",))
    return streams.stream_review_dedup(spark, base_dir, root)


def stream_abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    from marketlens.streaming import jobs as streams

    return streams.stream_abandoned_carts(spark, base_dir, _state_folder(spark, base_dir, "streams/abandoned_carts", ("visits",)))
