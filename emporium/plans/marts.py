"""Monthly KPI marts for the executive, operations, commercial and customer-experience teams.

All four are keyed by ``metric_month``, the first day of the purchase month, and sorted
by it; a month without qualifying rows is absent.  The first three count delivered
orders (or items) only, the customer-experience mart counts every status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import mean, month_start, packed_id, ratio
from emporium.operators import top_share
from emporium.plans.schema import shape

AGG_EXECUTIVE = ("metric_month date, total_revenue_gmv decimal(38,2), total_order_volume bigint, "
                 "average_order_value decimal(20,2), perfect_order_rate decimal(10,4), "
                 "total_active_customers bigint")
AGG_OPERATIONS = ("metric_month date, total_delivered_orders bigint, on_time_delivery_rate decimal(10,4), "
                  "avg_delivery_time_days decimal(20,2), avg_freight_ratio decimal(10,4), "
                  "avg_carrier_handover_lag_hours decimal(20,2)")
AGG_COMMERCIAL = ("metric_month date, active_seller_count bigint, catalog_breadth bigint, "
                  "seller_geographic_spread bigint, active_products_count bigint, total_items_sold bigint, "
                  "top_seller_concentration_risk decimal(10,4)")
AGG_CX = ("metric_month date, total_orders bigint, customer_satisfaction_score decimal(20,2), "
          "order_cancellation_rate decimal(10,4), repeat_buyer_rate decimal(10,4), "
          "response_rate decimal(10,4), five_star_reviews bigint, one_star_reviews bigint, "
          "unique_customers bigint")
MONTHLY_KPI_SCORECARD = (
    "metric_month date, total_revenue_gmv decimal(38,2), total_order_volume bigint, "
    "average_order_value decimal(20,2), perfect_order_rate decimal(10,4), "
    "on_time_delivery_rate decimal(10,4), avg_delivery_time_days decimal(20,2), "
    "active_seller_count bigint, top_seller_concentration_risk decimal(10,4), total_orders bigint, "
    "customer_satisfaction_score decimal(20,2), order_cancellation_rate decimal(10,4), "
    "repeat_buyer_rate decimal(10,4)")


def delivered(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'delivered' (case-sensitive)."""
    return df.where(F.col("order_status") == "delivered")


def agg_executive(fct_orders: DataFrame) -> DataFrame:
    """Revenue KPIs per month over delivered orders: GMV, volume, AOV, perfect-order rate, buyers."""
    rows = F.count(F.lit(1))
    gmv = F.sum("order_total_value")
    out = (delivered(fct_orders)
           .groupBy(month_start("order_purchase_timestamp").alias("metric_month"))
           .agg(gmv.alias("total_revenue_gmv"),
                rows.alias("total_order_volume"),
                ratio(gmv, rows, 2).alias("average_order_value"),
                ratio(F.count_if("is_perfect_order"), rows, 4).alias("perfect_order_rate"),
                F.countDistinct(packed_id("customer_unique_id")).alias("total_active_customers")))
    return shape(out, AGG_EXECUTIVE).orderBy("metric_month")


def agg_operations(fct_orders: DataFrame) -> DataFrame:
    """Logistics KPIs per month over delivered orders.

    The freight ratio is a ratio of sums (NULL when the item sum is 0); a delivered order
    without a delivery time counts as not on time.
    """
    rows = F.count(F.lit(1))
    out = (delivered(fct_orders)
           .groupBy(month_start("order_purchase_timestamp").alias("metric_month"))
           .agg(rows.alias("total_delivered_orders"),
                ratio(F.count_if("is_on_time"), rows, 4).alias("on_time_delivery_rate"),
                mean("delivery_time_days", 2).alias("avg_delivery_time_days"),
                ratio(F.sum("order_freight_value"), F.sum("order_items_value"), 4).alias("avg_freight_ratio"),
                mean("processing_time_hours", 2).alias("avg_carrier_handover_lag_hours")))
    return shape(out, AGG_OPERATIONS).orderBy("metric_month")


def agg_commercial(fct_order_items: DataFrame) -> DataFrame:
    """Seller KPIs per month over delivered items, with the revenue share of the top tenth of sellers.

    Seller revenue is the sum of item prices (no freight) per seller and month.  Each distinct
    count and the revenue are aggregated where the items are read, so that only a month's
    different values travel.
    """
    items = delivered(fct_order_items).withColumn("metric_month", month_start("order_purchase_timestamp"))
    base = items.groupBy("metric_month").agg(
        F.countDistinct("seller_id").alias("active_seller_count"),
        F.countDistinct("product_category_name_english").alias("catalog_breadth"),
        F.countDistinct("seller_city").alias("seller_geographic_spread"),
        F.countDistinct(packed_id("product_id")).alias("active_products_count"),
        F.count(F.lit(1)).alias("total_items_sold"))
    seller_revenue = items.groupBy("metric_month", "seller_id").agg(F.sum("price").alias("seller_revenue"))
    share = top_share(seller_revenue, "metric_month", "seller_revenue", cutoff=0.10, scale=4)
    out = (base.join(share, on="metric_month", how="left")
           .withColumn("top_seller_concentration_risk", F.coalesce(F.col("top_share"), F.lit(0))))
    return shape(out, AGG_COMMERCIAL).orderBy("metric_month")


def agg_cx(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Customer-experience KPIs per month over orders of every status."""
    rows = F.count(F.lit(1))
    # The id that is counted below also finds the person, so the hashed key need not travel.
    person = packed_id("customer_unique_id").alias("customer_unique_id")
    joined = (fct_orders.withColumn("customer_unique_id", person)
              .join(dim_customers.select(person, "is_repeat_buyer"), on="customer_unique_id", how="left"))
    score = F.col("review_score")
    out = (joined.groupBy(month_start("order_purchase_timestamp").alias("metric_month"))
           .agg(rows.alias("total_orders"),
                mean(score, 2).alias("customer_satisfaction_score"),
                ratio(F.count_if("is_canceled"), rows, 4).alias("order_cancellation_rate"),
                ratio(F.count_if(F.coalesce("is_repeat_buyer", F.lit(False))), rows, 4).alias("repeat_buyer_rate"),
                ratio(F.count(score), rows, 4).alias("response_rate"),
                F.count_if(score == 5).alias("five_star_reviews"),
                F.count_if(score == 1).alias("one_star_reviews"),
                F.countDistinct("customer_unique_id").alias("unique_customers")))
    return shape(out, AGG_CX).orderBy("metric_month")


def monthly_kpi_scorecard(executive: DataFrame, operations: DataFrame, commercial: DataFrame,
                          cx: DataFrame) -> DataFrame:
    """The four marts side by side, one row per month present in any of them."""
    out = (executive.select("metric_month", "total_revenue_gmv", "total_order_volume",
                            "average_order_value", "perfect_order_rate")
           .join(operations.select("metric_month", "on_time_delivery_rate", "avg_delivery_time_days"),
                 on="metric_month", how="full")
           .join(commercial.select("metric_month", "active_seller_count", "top_seller_concentration_risk"),
                 on="metric_month", how="full")
           .join(cx.select("metric_month", "total_orders", "customer_satisfaction_score",
                           "order_cancellation_rate", "repeat_buyer_rate"),
                 on="metric_month", how="full"))
    return shape(out, MONTHLY_KPI_SCORECARD).orderBy("metric_month")
