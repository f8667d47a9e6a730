"""Customer analyses: cohorts, RFM, repeat-purchase gaps and city-name variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import month_start, normalize_text_key, pad_zip, ratio
from emporium.operators import number_runs
from emporium.plans.marts import delivered
from emporium.plans.schema import shape

CUSTOMER_COHORT_RETENTION = ("cohort_month date, month_offset int, cohort_size bigint, active_customers bigint, "
                             "retention_rate decimal(10,4)")
CUSTOMER_RFM = ("customer_unique_id string, last_purchase timestamp_ntz, recency_days int, frequency bigint, "
                "monetary decimal(38,2), avg_basket decimal(38,2)")
REPEAT_PURCHASE_GAPS = ("customer_unique_id string, order_id string, previous_order_id string, order_rank int, "
                        "days_since_previous int")
CITY_NAME_NORMALIZATION = ("customer_state string, city_key string, raw_variants bigint, customer_records bigint, "
                           "people bigint")

CUSTOMER_ADDRESS_HISTORY = ("customer_unique_id string, version int, zip_prefix string, customer_state string, "
                            "valid_from timestamp_ntz, valid_to timestamp_ntz, orders_count bigint")

RFM_AS_OF = dt.date(2018, 11, 1)


def customer_cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and how many members buy in each later month.

    People are reduced to their distinct purchase months first, so a very active person
    adds at most one row per month; the cohort month is the earliest of them.
    """
    person_months = (fct_orders.select("customer_unique_id",
                                       month_start("order_purchase_timestamp").alias("month"))
                     .where(F.col("month").isNotNull()).distinct())
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.months_between("month", "cohort_month")).cast("int")
    active = (person_months.join(cohorts, on="customer_unique_id", how="inner")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    out = (active.join(sizes, on="cohort_month", how="inner")
           .withColumn("retention_rate", ratio("active_customers", "cohort_size", 4)))
    return shape(out, CUSTOMER_COHORT_RETENTION).orderBy("cohort_month", "month_offset")


def customer_rfm(fct_orders: DataFrame, as_of: dt.date | str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per person from delivered orders before ``as_of``."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    cutoff = dt.datetime.combine(day, dt.time())
    cutoff_ts = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    orders = delivered(fct_orders).where(F.col("order_purchase_timestamp") < cutoff_ts)
    out = orders.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("order_total_value").alias("monetary"))
    out = (out.withColumn("recency_days", F.datediff(F.lit(day), F.to_date("last_purchase")))
              .withColumn("avg_basket", ratio("monetary", "frequency", 2)))
    return shape(out, CUSTOMER_RFM)


def repeat_purchase_gaps(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """For every repeat order, the person's previous order and the calendar days since it.

    Orders are ordered per person by purchase time, then order id.  The ranking is a
    segmented scan so that no task has to hold all orders of one person: orders are
    numbered within (person, purchase day) buckets, each bucket learns how many of the
    person's orders precede it and which order ends the previous bucket from a window
    over the person's bucket rows (at most one per calendar day), and the two are joined.
    """
    ts = F.col("order_purchase_timestamp")
    orders = (stg_orders.where(ts.isNotNull())
              .select("order_id", "customer_id", "order_purchase_timestamp")
              .join(stg_customers.select("customer_id", "customer_unique_id"), on="customer_id", how="inner")
              .withColumn("_day", F.to_date(ts)))
    within = Window.partitionBy("customer_unique_id", "_day").orderBy("order_purchase_timestamp", "order_id")
    ranked = orders.select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "_day",
        F.row_number().over(within).alias("_rn"),
        F.lag("order_id").over(within).alias("_prev_id"),
        F.lag("order_purchase_timestamp").over(within).alias("_prev_ts"))
    days = orders.groupBy("customer_unique_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct("order_purchase_timestamp", "order_id")).alias("_last"))
    by_day = Window.partitionBy("customer_unique_id").orderBy("_day")
    offsets = days.select(
        "customer_unique_id", "_day",
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(by_day).alias("_prev_day_last"))
    joined = ranked.join(offsets, on=["customer_unique_id", "_day"], how="inner")
    first_of_day = F.col("_rn") == 1
    prev_id = F.when(first_of_day, F.col("_prev_day_last.order_id")).otherwise(F.col("_prev_id"))
    prev_ts = F.when(first_of_day, F.col("_prev_day_last.order_purchase_timestamp")).otherwise(F.col("_prev_ts"))
    out = joined.select(
        "customer_unique_id", "order_id",
        prev_id.alias("previous_order_id"),
        (F.col("_before") + F.col("_rn")).alias("order_rank"),
        F.datediff(F.col("_day"), F.to_date(prev_ts)).alias("days_since_previous"))
    return shape(out.where(F.col("order_rank") > 1), REPEAT_PURCHASE_GAPS)


def city_name_normalization(stg_customers: DataFrame) -> DataFrame:
    """Spelling variants of customer city names grouped per state under one normalized key."""
    out = (stg_customers.where(F.col("customer_city").isNotNull())
           .groupBy("customer_state", normalize_text_key("customer_city").alias("city_key"))
           .agg(F.countDistinct("customer_city").alias("raw_variants"),
                F.count(F.lit(1)).alias("customer_records"),
                F.countDistinct("customer_unique_id").alias("people")))
    return shape(out, CITY_NAME_NORMALIZATION)


def customer_address_history(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Every address that a person ordered from, with the period in which it was the latest one.

    An address is zip prefix and state. Orders in a row from the same address make one version; going back to an
    earlier address opens a new one. The last version has no end.
    """
    key, when = "customer_unique_id", "order_purchase_timestamp"
    orders = stg_orders.select("order_id", "customer_id", when).join(
        stg_customers.select("customer_id", key, pad_zip("customer_zip_code_prefix").alias("zip_prefix"), "customer_state"),
        on="customer_id", how="inner")
    numbered = number_runs(orders, key, F.to_date(when), [when, "order_id"], F.struct("zip_prefix", "customer_state"))
    versions = numbered.groupBy(key, "version", "zip_prefix", "customer_state").agg(
        F.min(when).alias("valid_from"), F.count(F.lit(1)).alias("orders_count"))
    following = versions.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return shape(versions.join(following, on=[key, "version"], how="left"), CUSTOMER_ADDRESS_HISTORY)
