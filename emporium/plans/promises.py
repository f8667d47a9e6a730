"""Delivery dates that a shop can promise when an order is placed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import days_between
from emporium.plans.schema import shape

DELIVERY_PROMISE_MODEL = "order_id string, promised_date date, delivered_date date"
PROMISE_FROM = dt.datetime(2018, 6, 1)
KEPT_SHARE = 0.9
# Orders younger than this teach nothing: the slow ones among them have not arrived yet.
SETTLED_DAYS = 60
# A shipping lane with fewer deliveries is judged by its customer state, and that by the whole country.
MIN_DELIVERIES = 200


def with_lanes(stg_orders: DataFrame, stg_customers: DataFrame, stg_items: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Orders with the customer's state, one row for each state that a part of the order comes from."""
    origins = (stg_items.select("order_id", "seller_id").join(stg_sellers.select("seller_id", "seller_state"), "seller_id")
               .where(F.col("seller_state").isNotNull()).select("order_id", "seller_state").distinct())
    return (stg_orders.join(stg_customers.select("customer_id", "customer_state"), "customer_id", "left")
            .join(origins, "order_id", "left"))


def _moment(when: dt.datetime) -> Column:
    return F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")


def learn_promises(lanes: DataFrame, cutoff: dt.datetime = PROMISE_FROM, kept: float = KEPT_SHARE,
                   min_deliveries: int = MIN_DELIVERIES) -> DataFrame:
    """Days within which the share ``kept`` of deliveries arrived, from what had happened before ``cutoff``.

    One row per lane, per customer state (seller state NULL) and for the country (both NULL), as far as there are enough
    deliveries; the country always has its row.
    """
    old = F.col("order_purchase_timestamp") < _moment(cutoff - dt.timedelta(days=SETTLED_DAYS))
    past = (lanes.where(old & (F.col("order_delivered_customer_date") < _moment(cutoff)))
            .withColumn("_days", F.greatest(days_between("order_purchase_timestamp", "order_delivered_customer_date"), F.lit(0))))
    days = [F.percentile_approx("_days", kept, 10_000).alias("promised_days"), F.count(F.lit(1)).alias("deliveries")]
    enough = F.col("deliveries") >= min_deliveries
    states = past.where(F.col("customer_state").isNotNull())
    lane = states.where(F.col("seller_state").isNotNull()).groupBy("customer_state", "seller_state").agg(*days).where(enough)
    state = states.groupBy("customer_state").agg(*days).where(enough)
    return lane.unionByName(state, allowMissingColumns=True).unionByName(past.agg(*days), allowMissingColumns=True)


def promise_dates(lanes: DataFrame, model: DataFrame, cutoff: dt.datetime = PROMISE_FROM) -> DataFrame:
    """Per order from ``cutoff`` on: the promised date and the date of delivery.

    An order in several parts is promised for when the slowest should be there. Without any earlier
    delivery to learn from, the shop's own estimate stands, but never before the purchase.
    """
    lane, state = model.where("seller_state IS NOT NULL"), model.where("seller_state IS NULL AND customer_state IS NOT NULL")
    country = model.where("customer_state IS NULL").select("promised_days").scalar()
    bought, estimate = F.to_date("order_purchase_timestamp"), F.to_date("order_estimated_delivery_date")
    days = F.coalesce("_lane_days", "_state_days", country).cast("int")
    promised = (lanes.where(F.col("order_purchase_timestamp") >= _moment(cutoff))
                .join(lane.select("customer_state", "seller_state", F.col("promised_days").alias("_lane_days")), ["customer_state", "seller_state"], "left")
                .join(state.select("customer_state", F.col("promised_days").alias("_state_days")), "customer_state", "left")
                .withColumn("promised_date", F.greatest(bought, F.coalesce(F.date_add(bought, days), estimate))))
    out = promised.groupBy("order_id").agg(F.max("promised_date").alias("promised_date"),
                                           F.max(F.to_date("order_delivered_customer_date")).alias("delivered_date"))
    return shape(out, DELIVERY_PROMISE_MODEL)
