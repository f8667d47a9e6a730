"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each computes what it needs from the
raw tables in ``source_dir`` (``{source_dir}/{table}.parquet``). Dimensions, facts and marts are
also stored as tables of their namespace; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import approximate, commerce, customers, demand, logistics, quality, reviews, sellers
from emporium.plans.models import Models
from emporium.sources import load_sources as _load_sources
from emporium.sources.raw import source_path


def _m(spark: SparkSession, source_dir: str) -> Models:
    return Models(spark, source_dir)


def _publish(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Compute a dimension, fact or mart, store it as a new version of its table and return it."""
    from emporium.plans.build import publish_model
    return publish_model(spark, source_dir, name)


# ---- staging -----------------------------------------------------------------------------
def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).stg_customers


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).stg_orders


def stg_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).stg_items


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).stg_payments


def stg_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).stg_reviews


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).stg_sellers


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).stg_products


# ---- intermediate ------------------------------------------------------------------------
def int_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).int_order_payments


def int_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).int_order_items


def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).int_orders_enriched


def int_customers_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).int_customers_deduplicated


def int_customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).int_customer_order_history


# ---- star schema -------------------------------------------------------------------------
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dim_products")


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dim_sellers")


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "fct_orders")


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "fct_order_items")


# ---- monthly marts -----------------------------------------------------------------------
def agg_executive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue KPIs over delivered orders (the flagship report)."""
    return _publish(spark, source_dir, "agg_executive")


def agg_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "agg_operations")


def agg_commercial(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "agg_commercial")


def agg_cx(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "agg_cx")


def monthly_kpi_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four marts side by side, stored after them."""
    from emporium.plans.build import build_scorecard
    return build_scorecard(spark, source_dir)


# ---- data quality ------------------------------------------------------------------------
def check_unique(spark: SparkSession, source_dir: str, model: str = "stg_orders",
                 column: str = "order_id") -> DataFrame:
    return quality.check_unique(_m(spark, source_dir).get(model), column)


def check_not_null(spark: SparkSession, source_dir: str, model: str = "stg_reviews",
                   column: str = "review_score") -> DataFrame:
    return quality.check_not_null(_m(spark, source_dir).get(model), column)


def check_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_review_scores(_m(spark, source_dir).stg_reviews)


def check_on_time_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_on_time_flag(_m(spark, source_dir).fct_orders)


def check_repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_repeat_buyers(_m(spark, source_dir).dim_customers)


def check_perfect_order_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_perfect_order_rate(_m(spark, source_dir).agg_executive)


def check_on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_on_time_rate(_m(spark, source_dir).agg_operations)


def check_satisfaction_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_satisfaction_score(_m(spark, source_dir).agg_cx)


def check_item_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_item_key_unique(_m(spark, source_dir).fct_order_items)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_m(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 51 data tests over all models, stored as a table."""
    from emporium.plans.build import build_quality_report
    return build_quality_report(spark, source_dir)


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_sources(spark, source_dir)


# ---- analyses ----------------------------------------------------------------------------
def top_products_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return commerce.top_products_per_month(m.stg_items, m.stg_orders, m.stg_products)


def top_sellers_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return commerce.top_sellers_overall(m.stg_items, m.stg_orders, m.stg_sellers)


def seller_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return commerce.seller_monthly_performance(m.fct_order_items, m.int_orders_enriched)


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.category_monthly_sales(_m(spark, source_dir).fct_order_items)


def seller_churn_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return commerce.seller_churn_monthly(m.stg_items, m.stg_orders)


def category_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return commerce.category_pair_cooccurrence(m.stg_items, m.stg_orders, m.stg_products)


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.order_status_funnel(_m(spark, source_dir).stg_orders)


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return commerce.payment_method_mix(m.stg_payments, m.stg_orders)


def installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.installment_profile(_m(spark, source_dir).stg_payments)


def cancellation_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return commerce.cancellation_by_payment_type(m.stg_orders, m.stg_payments)


def payment_item_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.payment_item_reconciliation(_m(spark, source_dir).fct_orders)


def mom_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.mom_revenue_growth(_m(spark, source_dir).agg_executive)


def daily_orders_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return commerce.daily_orders_calendar(m.dim_dates, m.fct_orders)


def rolling_28day_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.rolling_28day_gmv(_m(spark, source_dir).fct_orders)


def purchase_weekday_hour_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.purchase_weekday_hour_matrix(_m(spark, source_dir).stg_orders)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(_m(spark, source_dir).fct_orders)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm(_m(spark, source_dir).fct_orders)


def repeat_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return customers.repeat_purchase_gaps(m.stg_orders, m.stg_customers)


def city_name_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.city_name_normalization(_m(spark, source_dir).stg_customers)


def zip_prefix_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.zip_prefix_centroids(_m(spark, source_dir).raw.geolocation)


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return logistics.seller_customer_distance(m.stg_items, m.stg_orders, m.stg_customers, m.stg_sellers,
                                              logistics.zip_prefix_centroids(m.raw.geolocation))


def seller_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return logistics.seller_state_flows(m.fct_order_items, m.stg_orders, m.stg_customers, m.int_orders_enriched)


def state_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return logistics.state_delivery_performance(m.fct_orders, m.stg_customers)


def delivery_estimate_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.delivery_estimate_accuracy(_m(spark, source_dir).stg_orders)


def lateness_vs_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.lateness_vs_review_score(_m(spark, source_dir).fct_orders)


def product_size_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.product_size_by_category(_m(spark, source_dir).dim_products)


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.review_response_times(_m(spark, source_dir).stg_reviews)


def duplicate_review_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.duplicate_review_report(_m(spark, source_dir).stg_reviews)


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return approximate.approx_monthly_active_customers(m.stg_orders, m.stg_customers)


def approx_delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_delivery_time_quantiles(_m(spark, source_dir).stg_orders)


def approx_seller_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return approximate.approx_seller_heavy_hitters(m.stg_items, m.stg_orders)


# ---- builds ------------------------------------------------------------------------------
def full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish all 22 models under the session's warehouse folder."""
    from emporium.plans.build import full_build as run
    return run(spark, source_dir)


def resume_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish (or verify) the build under the session's warehouse folder."""
    from emporium.plans.build import resume_build as run
    return run(spark, source_dir)


def incremental_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the models of a first load, merge a later batch into them and report the monthly scorecard."""
    from emporium.plans.live import incremental_build as run
    return run(spark, source_dir)


def incremental_customer_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans.incremental import incremental_customer_merge as run
    return run(spark, source_dir)


# ---- streams -----------------------------------------------------------------------------
def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh log and checkpoint folders for one run, under the session's checkpoint folder."""
    import uuid

    from emporium.session import checkpoint_dir
    base = f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/log", f"{base}/checkpoint"


def stream_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the orders file to completion and return the per-day table."""
    from emporium import streaming
    log, ckpt = _stream_run(spark, "daily_orders")
    streaming.run_daily_orders(spark, source_path(source_dir, "purchases"), log, ckpt).awaitTermination()
    return streaming.daily_orders_table(spark, log, _m(spark, source_dir).stg_items)


def stream_latest_review_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium import streaming
    log, ckpt = _stream_run(spark, "latest_review")
    streaming.run_latest_review_per_order(spark, source_path(source_dir, "reviews"), log, ckpt) \
        .awaitTermination()
    return streaming.latest_review_table(spark, log)


def stream_order_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium import streaming
    log, ckpt = _stream_run(spark, "payment_totals")
    streaming.run_order_payment_totals(spark, source_path(source_dir, "payments"), log, ckpt) \
        .awaitTermination()
    return streaming.order_payment_totals_table(spark, log)


# ---- predictive models -------------------------------------------------------------------
def _model_path(spark: SparkSession, name: str) -> str:
    from emporium.sources import storage
    return f"{storage.output_root(spark)}/models/{name}"


def review_score_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans import predictive
    m = _m(spark, source_dir)
    return predictive.review_score_predictor(m.fct_orders, m.stg_customers,
                                             _model_path(spark, "review_score_predictor"))


def late_delivery_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans import predictive
    m = _m(spark, source_dir)
    return predictive.late_delivery_risk_model(m.stg_orders, m.stg_customers, m.stg_items, m.stg_sellers,
                                               _model_path(spark, "late_delivery_risk_model"))


def repeat_purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans import predictive
    return predictive.repeat_purchase_propensity(_m(spark, source_dir).fct_orders,
                                                 _model_path(spark, "repeat_purchase_propensity"))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans import predictive
    return predictive.customer_segments_kmeans(_m(spark, source_dir).fct_orders,
                                               model_path=_model_path(spark, "customer_segments_kmeans"))


# ---- further analyses --------------------------------------------------------------------
def seller_review_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return logistics.seller_review_exposure(m.fct_order_items, m.int_orders_enriched)


def freight_by_distance_band(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    distances = logistics.item_distances(m.stg_items, m.stg_orders, m.stg_customers, m.stg_sellers,
                                         logistics.zip_prefix_centroids(m.raw.geolocation))
    return logistics.freight_by_distance_band(distances, m.dim_products)


def seller_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.seller_category_mix(_m(spark, source_dir).fct_order_items)


def customer_state_gmv_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return logistics.customer_state_gmv_monthly(m.fct_orders, m.stg_customers)


def seller_lead_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return logistics.seller_lead_time_by_category(m.stg_items, m.stg_orders, m.stg_products)


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return logistics.late_delivery_causes(m.stg_orders, m.int_order_items)


def order_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.order_backlog_daily(_m(spark, source_dir).stg_orders)


def seller_recruitment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    distances = logistics.item_distances(m.stg_items, m.stg_orders, m.stg_customers, m.stg_sellers,
                                         logistics.zip_prefix_centroids(m.raw.geolocation))
    return logistics.seller_recruitment_gaps(distances, m.raw.products)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return customers.customer_address_history(m.stg_orders, m.stg_customers)


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return demand.category_demand_forecast(demand.weekly_demand(m.stg_items, m.stg_orders, m.stg_products))


def review_complaint_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_complaint_terms(_m(spark, source_dir).stg_reviews)


def quarantine_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store clean and rejected raw rows apart and report how many there are of each."""
    from emporium.plans.quarantine import quarantine_sources as run
    return run(spark, source_dir)


def seller_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return sellers.seller_settlement(m.stg_orders, m.stg_items, m.stg_payments)


def seller_record_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return sellers.seller_record_at_purchase(m.stg_orders, m.stg_items, m.stg_reviews)


def distribution_hub_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Choose sites among the zip prefixes, from a stored table of the orders that went to each."""
    import uuid

    from emporium.plans import hubs
    from emporium.session import checkpoint_dir
    m = _m(spark, source_dir)
    path = f"{checkpoint_dir(spark).rstrip('/')}/places-{uuid.uuid4().hex}"
    hubs.places_with_orders(logistics.zip_prefix_centroids(m.raw.geolocation), m.stg_orders, m.stg_customers).write.parquet(path)
    return hubs.distribution_hub_sites(spark.read.parquet(path))


def compare_builds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store two builds, of early and of all rows, and report what the later one changes."""
    from emporium.plans.comparison import compare_builds as run
    return run(spark, source_dir)


def delivery_promise_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn and store how long each shipping lane takes, and promise dates to later orders."""
    import uuid

    from emporium.plans import promises
    m = _m(spark, source_dir)
    lanes = promises.with_lanes(m.stg_orders, m.stg_customers, m.stg_items, m.stg_sellers)
    path = f"{_model_path(spark, 'delivery_promise_model')}/{uuid.uuid4().hex}"
    promises.learn_promises(lanes).write.parquet(path)
    return promises.promise_dates(lanes, spark.read.parquet(path))
