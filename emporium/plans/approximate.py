"""Approximate analyses for exploration at full scale.

They trade exactness for bounded memory per group: HyperLogLog for distinct people,
a quantile sketch for delivery-time percentiles, and a Misra–Gries summary for sellers
holding a large share of a month's items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import month_start, seconds_between
from emporium.plans.commerce import delivered_items
from emporium.plans.marts import delivered
from emporium.plans.schema import shape

APPROX_MONTHLY_ACTIVE_CUSTOMERS = ("metric_month date, customer_state string, approx_people double, "
                                   "orders_count bigint")
APPROX_DELIVERY_TIME_QUANTILES = "metric_month date, orders_count bigint, p50_hours double, p90_hours double"
APPROX_SELLER_HEAVY_HITTERS = "metric_month date, seller_id string, approx_items double, month_items bigint"


def approx_monthly_active_customers(stg_orders: DataFrame, stg_customers: DataFrame,
                                    relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buying people per month and customer state (HyperLogLog++)."""
    orders = stg_orders.join(stg_customers.select("customer_id", "customer_unique_id", "customer_state"),
                             on="customer_id", how="inner")
    out = orders.groupBy(month_start("order_purchase_timestamp").alias("metric_month"), "customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd=relative_sd).alias("approx_people"),
        F.count(F.lit(1)).alias("orders_count"))
    return shape(out, APPROX_MONTHLY_ACTIVE_CUSTOMERS)


def approx_delivery_time_quantiles(stg_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of purchase-to-delivery hours per month.

    The percentiles are actual observed values whose rank is within ``n / accuracy`` of
    the exact rank.
    """
    ts, done = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = delivered(stg_orders).where(ts.isNotNull() & done.isNotNull())
    hours = (seconds_between(ts, done) / 3600).cast("double")
    out = (orders.groupBy(month_start(ts).alias("metric_month"))
           .agg(F.count(F.lit(1)).alias("orders_count"),
                F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("_q"))
           .select("metric_month", "orders_count", F.col("_q")[0].alias("p50_hours"),
                   F.col("_q")[1].alias("p90_hours")))
    return shape(out, APPROX_DELIVERY_TIME_QUANTILES).orderBy("metric_month")


def approx_seller_heavy_hitters(stg_items: DataFrame, stg_orders: DataFrame, share: float = 0.01,
                                tracked: int = 10000) -> DataFrame:
    """Sellers holding at least ``share`` of a month's delivered items, from Spark's frequent-items sketch.

    Estimates are never too low, and at most 0.1% of the month's rows too high.
    """
    items = delivered_items(stg_items, stg_orders)
    months = items.groupBy("metric_month").agg(
        F.count(F.lit(1)).alias("month_items"),
        F.expr(f"approx_top_k(seller_id, {math.ceil(1 / share)}, {tracked})").alias("top"))
    out = (months.select("metric_month", "month_items", F.explode("top").alias("t"))
           .select("metric_month", "month_items", F.col("t.item").alias("seller_id"),
                   F.col("t.count").alias("approx_items"))
           .where(F.col("seller_id").isNotNull() & (F.col("approx_items") >= F.lit(share) * F.col("month_items"))))
    return shape(out, APPROX_SELLER_HEAVY_HITTERS).orderBy("metric_month", F.desc("approx_items"))
