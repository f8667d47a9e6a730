"""Star schema: customer, product, seller and calendar dimensions; order and item facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions import date_key, flag, packed_id, ratio_or_zero, surrogate_key, unpacked_id
from emporium.operators import date_spine
from emporium.plans.intermediate import reviewed_orders
from emporium.plans.schema import shape

DIM_CUSTOMERS = ("customer_key string, customer_id string, customer_unique_id string, "
                 "customer_zip_code_prefix string, customer_city string, customer_state string, "
                 "first_order_date timestamp_ntz, last_order_date timestamp_ntz, total_orders bigint, "
                 "lifetime_value decimal(38,2), avg_order_value decimal(38,6), is_repeat_buyer boolean")
DIM_PRODUCTS = ("product_key string, product_id string, product_category_name string, "
                "product_category_name_english string, product_name_length int, "
                "product_description_length int, product_photos_qty int, product_weight_g int, "
                "product_length_cm int, product_height_cm int, product_width_cm int, "
                "product_volume_cm3 bigint")
DIM_SELLERS = ("seller_key string, seller_id string, seller_zip_code_prefix string, seller_city string, "
               "seller_state string")
DIM_DATES = ("date_key int, date_day date, day_of_week int, day_name string, day_of_month int, "
             "day_of_year int, week_of_year int, week_start_date date, month_number int, "
             "month_name string, month_start_date date, quarter_number int, quarter_name string, "
             "quarter_start_date date, year_number int, year_start_date date, is_weekend boolean")
FCT_ORDERS = ("order_id string, customer_key string, order_date_key int, customer_id string, "
              "customer_unique_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
              "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
              "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
              "order_items_value decimal(28,2), order_freight_value decimal(28,2), "
              "order_total_value decimal(29,2), order_payment_value decimal(28,2), "
              "order_items_count bigint, unique_products_count bigint, unique_sellers_count bigint, "
              "payment_types_count bigint, primary_payment_type string, approval_time_hours bigint, "
              "processing_time_hours bigint, shipping_time_hours bigint, delivery_time_days bigint, "
              "review_id string, review_score int, review_creation_date timestamp_ntz, "
              "is_delivered boolean, is_canceled boolean, is_on_time boolean, has_good_review boolean, "
              "is_perfect_order boolean")
FCT_ORDER_ITEMS = ("order_id string, order_item_id int, product_key string, seller_key string, "
                   "order_date_key int, product_id string, seller_id string, order_status string, "
                   "order_purchase_timestamp timestamp_ntz, product_category_name_english string, "
                   "seller_city string, seller_state string, price decimal(18,2), "
                   "freight_value decimal(18,2), total_value decimal(19,2), freight_ratio decimal(22,6), "
                   "shipping_limit_date timestamp_ntz")

# Default calendar range: the marketplace's trading years, end date excluded.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2019, 1, 1)


def dim_customers(int_customers_deduplicated: DataFrame, int_customer_order_history: DataFrame) -> DataFrame:
    """One row per person: hashed key, latest record's location, lifetime order history.

    People without orders get NULL purchase dates and zero measures.  Repeat status is
    lifetime and counts orders of every status.
    """
    joined = int_customers_deduplicated.join(int_customer_order_history, on="customer_unique_id",
                                             how="left")
    out = joined.select(
        surrogate_key("customer_unique_id").alias("customer_key"),
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state", "first_order_date", "last_order_date",
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("lifetime_value", F.lit(0)).alias("lifetime_value"),
        F.coalesce("avg_order_value", F.lit(0)).alias("avg_order_value"),
        flag(F.col("total_orders") > 1).alias("is_repeat_buyer"),
    )
    return shape(out, DIM_CUSTOMERS)


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Translated product rows with a hashed key and package volume (64-bit, NULL if a side is)."""
    volume = (F.col("product_length_cm").cast(T.LongType()) * F.col("product_height_cm").cast(T.LongType())
              * F.col("product_width_cm").cast(T.LongType()))
    out = stg_products.select(surrogate_key("product_id").alias("product_key"), "*",
                              volume.alias("product_volume_cm3"))
    return shape(out, DIM_PRODUCTS)


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    return shape(stg_sellers.select(surrogate_key("seller_id").alias("seller_key"), "*"), DIM_SELLERS)


def dim_dates(spark: SparkSession, start: dt.date | str = CALENDAR_START,
              end: dt.date | str = CALENDAR_END) -> DataFrame:
    """Calendar dimension, one row per day from ``start`` up to but excluding ``end``.

    Weekdays count from 0 for Sunday to 6 for Saturday, and the weekend is 0 and 6.  Day
    and month names are three-letter English abbreviations; weeks are ISO weeks starting
    on Monday, while ``year_number`` stays the calendar year.
    """
    d = F.col("date_day")
    weekday = (F.dayofweek(d) - 1).cast(T.IntegerType())
    out = date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        weekday.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.trunc(d, "week").alias("week_start_date"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast(T.StringType())).alias("quarter_name"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        weekday.isin(0, 6).alias("is_weekend"),
    )
    return shape(out, DIM_DATES)


def fct_orders(stg_orders: DataFrame, stg_reviews: DataFrame, stg_customers: DataFrame, dim_customers_df: DataFrame,
               int_order_payments_df: DataFrame, int_order_items_df: DataFrame) -> DataFrame:
    """One row per order that has a customer record, with totals, durations, review and flags.

    Customers are looked up first, while the orders are narrow, and the key of those found in
    the dimension is hashed again at the end rather than moved along. The three ``order_id``
    joins are adjacent so they share one partitioning of the orders; measures missing on the
    rollup side become 0, the main payment method NULL. Ids travel packed.
    """
    customer_id, person = packed_id("customer_id").alias("customer_id"), packed_id("customer_unique_id").alias("customer_unique_id")
    people = (stg_customers.select(customer_id, person)
              .join(dim_customers_df.select(person, F.col("customer_unique_id").isNotNull().alias("in_dimension")),
                    on="customer_unique_id", how="left"))
    known = (stg_orders.withColumns({"order_id": packed_id("order_id"), "customer_id": customer_id})
             .join(people, on="customer_id", how="inner").withColumn("order_id", unpacked_id("order_id")))
    orders = (reviewed_orders(known, stg_reviews, with_text=False)
              .join(int_order_payments_df, on="order_id", how="left")
              .join(int_order_items_df, on="order_id", how="left")
              .withColumns({name: unpacked_id(name) for name in ("customer_id", "customer_unique_id")}))
    zero = F.lit(0)
    out = orders.select(
        "*",
        F.when(F.col("in_dimension"), surrogate_key("customer_unique_id")).alias("customer_key"),
        date_key("order_purchase_timestamp").alias("order_date_key"),
        F.coalesce("total_items_price", zero).alias("order_items_value"),
        F.coalesce("total_freight_value", zero).alias("order_freight_value"),
        F.coalesce(F.col("total_order_value"), zero).alias("order_total_value_0"),
        F.coalesce("total_payment_value", zero).alias("order_payment_value"),
        F.coalesce("items_count", zero).alias("order_items_count"),
        F.coalesce("unique_products_count", zero).alias("unique_products_count_0"),
        F.coalesce("unique_sellers_count", zero).alias("unique_sellers_count_0"),
        F.coalesce("payment_types_count", zero).alias("payment_types_count_0"),
    ).drop("total_order_value", "unique_products_count", "unique_sellers_count", "payment_types_count")
    out = (out.withColumnRenamed("order_total_value_0", "order_total_value")
              .withColumnRenamed("unique_products_count_0", "unique_products_count")
              .withColumnRenamed("unique_sellers_count_0", "unique_sellers_count")
              .withColumnRenamed("payment_types_count_0", "payment_types_count"))
    return shape(out, FCT_ORDERS)


def fct_order_items(stg_items: DataFrame, stg_orders: DataFrame, dim_products_df: DataFrame,
                    dim_sellers_df: DataFrame) -> DataFrame:
    """One row per item of a known order, with keys looked up from the dimensions.

    Product and seller keys come from the dimension rows, so an unknown product or seller
    has a NULL key rather than a hash of its id.  Orders need no customer record here.
    Ids travel packed.
    """
    order_id, product_id, seller_id = (packed_id(name).alias(name) for name in ("order_id", "product_id", "seller_id"))
    items = (stg_items.withColumns({"order_id": order_id, "product_id": product_id, "seller_id": seller_id})
             .join(stg_orders.select(order_id, "order_status", "order_purchase_timestamp"),
                   on="order_id", how="inner")
             .join(dim_products_df.select(product_id, "product_key", "product_category_name_english"),
                   on="product_id", how="left")
             .join(dim_sellers_df.select(seller_id, "seller_key", "seller_city", "seller_state"),
                   on="seller_id", how="left")
             .withColumns({name: unpacked_id(name) for name in ("order_id", "product_id", "seller_id")}))
    out = items.select(
        "*",
        date_key("order_purchase_timestamp").alias("order_date_key"),
        (F.col("price") + F.col("freight_value")).alias("total_value"),
        ratio_or_zero("freight_value", "price", 6).alias("freight_ratio"),
    )
    return shape(out, FCT_ORDER_ITEMS)
