"""Intermediate models: per-order rollups, latest review, and customer records resolved to people.

Every rollup reduces its input to one row per order (or per person) before it is joined
to anything else, which keeps joins one-to-one and lets Spark aggregate partially on the
map side ahead of each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import days_between, flag, hours_between, packed_id, ratio_or_zero, unpacked_id
from emporium.operators import latest_per_key
from emporium.plans.schema import shape

INT_ORDER_PAYMENTS = ("order_id string, total_payment_value decimal(28,2), payment_types_count bigint, "
                      "payment_installments_max int, primary_payment_type string, "
                      "payment_transactions_count bigint")
INT_ORDER_ITEMS = ("order_id string, total_items_price decimal(28,2), total_freight_value decimal(28,2), "
                   "total_order_value decimal(29,2), items_count bigint, unique_products_count bigint, "
                   "unique_sellers_count bigint, avg_item_price decimal(22,6), "
                   "avg_freight_value decimal(22,6), freight_ratio decimal(22,6), "
                   "earliest_shipping_limit timestamp_ntz, latest_shipping_limit timestamp_ntz")
INT_ORDERS_ENRICHED = ("order_id string, customer_id string, order_status string, "
                       "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                       "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
                       "order_estimated_delivery_date timestamp_ntz, review_id string, review_score int, "
                       "review_creation_date timestamp_ntz, review_comment_title string, "
                       "review_comment_message string, approval_time_hours bigint, "
                       "processing_time_hours bigint, shipping_time_hours bigint, delivery_time_days bigint, "
                       "is_delivered boolean, is_canceled boolean, is_on_time boolean, "
                       "has_good_review boolean, is_perfect_order boolean")
INT_CUSTOMERS_DEDUPLICATED = ("customer_unique_id string, customer_id string, customer_zip_code_prefix string, "
                              "customer_city string, customer_state string")
INT_CUSTOMER_ORDER_HISTORY = ("customer_unique_id string, first_order_date timestamp_ntz, "
                              "last_order_date timestamp_ntz, total_orders bigint, lifetime_value decimal(38,2), "
                              "avg_order_value decimal(38,6), days_between_first_and_last_order bigint")

# Review columns carried from an order's latest review.
REVIEW_COLUMNS = ["review_id", "review_score", "review_creation_date", "review_comment_title",
                  "review_comment_message"]


def int_order_payments(stg_payments: DataFrame) -> DataFrame:
    """One row per order: total paid, distinct methods, most installments, main method.

    The main method is the type of the single largest payment (not of the largest
    per-type total).  Rows without an amount are ignored for it; among equal amounts the
    lowest sequence number wins, so the choice is deterministic.
    """
    largest = F.max(F.when(F.col("payment_value").isNotNull(),
                           F.struct(F.col("payment_value"), (-F.col("payment_sequential")).alias("s"),
                                    F.col("payment_type"))))
    out = stg_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        # A set per order is small; a distinct count would move the payments twice.
        F.size(F.collect_set("payment_type")).alias("payment_types_count"),
        F.max("payment_installments").alias("payment_installments_max"),
        largest.getField("payment_type").alias("primary_payment_type"),
        F.count(F.lit(1)).alias("payment_transactions_count"),
    )
    return shape(out, INT_ORDER_PAYMENTS)


def int_order_items(stg_items: DataFrame) -> DataFrame:
    """One row per order: basket totals, variety, averages, freight ratio, shipping-limit range.

    The order total adds the two sums, so it is NULL when either sum is NULL; it is not
    the sum of per-row totals.
    """
    price, freight = F.sum("price"), F.sum("freight_value")
    out = stg_items.groupBy("order_id").agg(
        price.alias("total_items_price"),
        freight.alias("total_freight_value"),
        (price + freight).alias("total_order_value"),
        F.count(F.lit(1)).alias("items_count"),
        # A set per order is small; distinct counts would copy every item row three times.
        F.size(F.collect_set(packed_id("product_id"))).alias("unique_products_count"),
        F.size(F.collect_set(packed_id("seller_id"))).alias("unique_sellers_count"),
        F.avg("price").alias("avg_item_price"),
        F.avg("freight_value").alias("avg_freight_value"),
        ratio_or_zero(freight, price, 6).alias("freight_ratio"),
        F.min("shipping_limit_date").alias("earliest_shipping_limit"),
        F.max("shipping_limit_date").alias("latest_shipping_limit"),
    )
    return shape(out, INT_ORDER_ITEMS)


def latest_reviews(stg_reviews: DataFrame, with_text: bool = True) -> DataFrame:
    """Each order's latest review by creation date (NULL dates last).

    Ties on the date are broken by answer time, then review id, score, title and
    message, all greatest first, so the pick is deterministic and all columns come from
    one review.
    """
    order = ["review_creation_date", "review_answer_timestamp", "review_id", "review_score",
             "review_comment_title", "review_comment_message"]
    payload = ["order_id", *REVIEW_COLUMNS]
    if not with_text:
        # Reviews that tie on all else differ in their text alone.
        text = {"review_comment_title", "review_comment_message"}
        order, payload = ([c for c in names if c not in text] for names in (order, payload))
    return latest_per_key(stg_reviews.where(F.col("order_id").isNotNull()), "order_id",
                          order_by=order, payload=payload)


def order_outcomes(df: DataFrame) -> DataFrame:
    """Stage durations and outcome flags of orders that carry their latest review columns."""
    delivered = F.col("order_delivered_customer_date")
    on_time = flag(delivered <= F.col("order_estimated_delivery_date"))
    is_delivered = flag(F.col("order_status") == "delivered")
    good = flag(F.col("review_score") >= 4)
    return df.select(
        "*",
        hours_between("order_purchase_timestamp", "order_approved_at").alias("approval_time_hours"),
        hours_between("order_approved_at", "order_delivered_carrier_date").alias("processing_time_hours"),
        hours_between("order_delivered_carrier_date", delivered).alias("shipping_time_hours"),
        days_between("order_purchase_timestamp", delivered).alias("delivery_time_days"),
        is_delivered.alias("is_delivered"),
        flag(F.col("order_status") == "canceled").alias("is_canceled"),
        on_time.alias("is_on_time"),
        good.alias("has_good_review"),
        (is_delivered & on_time & good).alias("is_perfect_order"),
    )


def reviewed_orders(orders: DataFrame, stg_reviews: DataFrame, with_text: bool = True) -> DataFrame:
    """``orders`` with all their columns, their latest review, stage durations and outcome flags.

    Without ``with_text`` the review's title and message are left out and are not read.
    """
    return order_outcomes(orders.join(latest_reviews(stg_reviews, with_text), on="order_id", how="left"))


def int_orders_enriched(stg_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Every order with its latest review, stage durations and outcome flags."""
    return shape(reviewed_orders(stg_orders, stg_reviews), INT_ORDERS_ENRICHED)


def int_customers_deduplicated(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per person, from the record behind the person's latest purchase.

    Records without orders take part with a NULL purchase time, which loses to any
    purchase, so people without orders are kept.  Equal purchase times resolve to the
    greatest ``customer_id``.
    """
    customer_id = packed_id("customer_id").alias("customer_id")
    paired = (stg_customers.withColumns({"customer_id": customer_id, "customer_unique_id": packed_id("customer_unique_id")})
              .join(stg_orders.select(customer_id, "order_purchase_timestamp"), on="customer_id", how="left")
              .withColumns({name: unpacked_id(name) for name in ("customer_id", "customer_unique_id")}))
    out = latest_per_key(
        paired, "customer_unique_id",
        order_by=["order_purchase_timestamp", "customer_id", "customer_zip_code_prefix",
                  "customer_city", "customer_state"],
        payload=["customer_unique_id", "customer_id", "customer_zip_code_prefix", "customer_city",
                 "customer_state"])
    return shape(out, INT_CUSTOMERS_DEDUPLICATED)


def int_customer_order_history(stg_customers: DataFrame, stg_orders: DataFrame,
                               int_order_items_df: DataFrame) -> DataFrame:
    """Per person with an order of any status: purchase range, orders, lifetime and average value.

    Order totals come from the item rollup (price sum plus freight sum per order); orders
    without items have no total, so they add nothing to lifetime value and are skipped by
    the average rather than counted as zero.

    The join by order comes last: rows that lie together by order can be counted per
    person and order where they are.
    """
    order_id, customer_id, person = (packed_id(name).alias(name) for name in ("order_id", "customer_id", "customer_unique_id"))
    joined = (stg_orders.select(order_id, customer_id, "order_purchase_timestamp")
              .join(stg_customers.select(customer_id, person), on="customer_id", how="inner")
              .withColumn("order_id", unpacked_id("order_id"))
              .join(int_order_items_df.select("order_id", "total_order_value"), on="order_id", how="left")
              .withColumn("customer_unique_id", unpacked_id("customer_unique_id")))
    first, last = F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")
    out = joined.groupBy("customer_unique_id").agg(
        first.alias("first_order_date"),
        last.alias("last_order_date"),
        F.countDistinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("total_order_value"), F.lit(0)).alias("lifetime_value"),
        F.coalesce(F.avg("total_order_value"), F.lit(0)).alias("avg_order_value"),
        days_between(first, last).alias("days_between_first_and_last_order"),
    )
    return shape(out, INT_CUSTOMER_ORDER_HISTORY)
