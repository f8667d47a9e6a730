import math

from pyspark.sql import functions as F

from emporium import jobs
from emporium.functions import month_start
from emporium.plans.models import Models


def test_active_customers_within_bounds(spark, sf001):
    m = Models(spark, sf001)
    exact = {(r.metric_month, r.customer_state): r.n for r in
             m.stg_orders.join(m.stg_customers, "customer_id")
             .groupBy(month_start("order_purchase_timestamp").alias("metric_month"), "customer_state")
             .agg(F.countDistinct("customer_unique_id").alias("n")).collect()}
    for r in jobs.approx_monthly_active_customers(spark, sf001).collect():
        n = exact[(r.metric_month, r.customer_state)]
        assert abs(r.approx_people - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_bounds(spark, sf001):
    m = Models(spark, sf001)
    orders = (m.stg_orders.where("order_status = 'delivered' and order_delivered_customer_date is not null")
              .select(month_start("order_purchase_timestamp").alias("m"),
                      ((F.unix_micros(F.col("order_delivered_customer_date").cast("timestamp"))
                        - F.unix_micros(F.col("order_purchase_timestamp").cast("timestamp"))) / 3.6e9).alias("h"))
              .toPandas())
    for r in jobs.approx_delivery_time_quantiles(spark, sf001).collect():
        values = sorted(orders[orders.m == r.metric_month].h)
        n = len(values)
        assert n == r.orders_count
        for q, got in [(0.5, r.p50_hours), (0.9, r.p90_hours)]:
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_heavy_hitters_against_exact_shares(spark, sf001):
    m = Models(spark, sf001)
    items = (m.stg_items.join(m.stg_orders.where("order_status = 'delivered'"), "order_id")
             .select(month_start("order_purchase_timestamp").alias("metric_month"), "seller_id"))
    exact = {(r.metric_month, r.seller_id): r.n for r in items.groupBy("metric_month", "seller_id").count()
             .withColumnRenamed("count", "n").collect()}
    totals = {r.metric_month: r.n for r in items.groupBy("metric_month").count().withColumnRenamed("count", "n")
              .collect()}
    got = {(r.metric_month, r.seller_id): r for r in jobs.approx_seller_heavy_hitters(spark, sf001).collect()}
    for (month, seller), n in exact.items():
        if n >= 0.01 * totals[month]:
            assert (month, seller) in got
    for (month, seller), r in got.items():
        assert r.month_items == totals[month]
        assert exact[(month, seller)] >= 0.009 * totals[month]
        assert abs(r.approx_items - exact[(month, seller)]) <= 0.001 * totals[month]
