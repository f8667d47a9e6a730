"""Weekly demand per product category and its forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.plans.schema import shape

CATEGORY_DEMAND_FORECAST = ("product_category_name_english string, week_start date, actual_items bigint, "
                            "forecast_items double")
FORECAST_FROM = dt.date(2018, 9, 3)
FORECAST_WEEKS = 8
# How much of the level the latest week makes up, and what is left of the trend after each further week.
SMOOTHING = 0.08
DAMPING = 0.8


def weekly_demand(stg_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Items of known orders per English category and week of purchase (from Monday)."""
    week = F.trunc(F.to_date("order_purchase_timestamp"), "week")
    sold = (stg_items.select("order_id", "product_id")
            .join(stg_orders.select("order_id", week.alias("week_start")), on="order_id", how="inner")
            .groupBy("product_id", "week_start").agg(F.count(F.lit(1)).alias("items")))
    names = stg_products.select("product_id", F.col("product_category_name_english").alias("category"))
    return sold.join(names, on="product_id", how="left").groupBy("category", "week_start").agg(F.sum("items").alias("items"))


def category_demand_forecast(demand: DataFrame, cutoff: dt.date = FORECAST_FROM, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Forecast and actual items of each category for the weeks from ``cutoff``, a Monday, on.

    The model is double exponential smoothing with a damped trend. Smoothing once and twice are weighted sums over
    the weeks before the cutoff, so every category's level and trend come from one aggregation.
    """
    if cutoff.weekday():
        raise ValueError("weeks start on Monday")
    past = demand.where(F.col("week_start") < F.lit(cutoff))
    age = F.datediff(F.lit(cutoff), "week_start") / 7 - 1
    left = 1 - SMOOTHING
    once = F.sum(F.col("items") * SMOOTHING * F.pow(F.lit(left), age))
    twice = F.sum(F.col("items") * SMOOTHING ** 2 * (age + 1) * F.pow(F.lit(left), age))
    # The weights add up to one only for an endless past.
    n = past.select(F.max(age) + 1).scalar()
    rest = F.pow(F.lit(left), n)
    smoothed = past.groupBy("category").agg(once.alias("once"), twice.alias("twice")).select(
        "category", (F.col("once") / (1 - rest)).alias("once"), (F.col("twice") / (1 - rest * (1 + n * SMOOTHING))).alias("twice"))
    trend = (F.col("once") - F.col("twice")) * (SMOOTHING / left)
    steps = DAMPING * (1 - F.pow(F.lit(DAMPING), F.col("ahead") + 1)) / (1 - DAMPING)
    forecast = smoothed.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))).select(
        "category", F.date_add(F.lit(cutoff), F.col("ahead") * 7).alias("week_start"),
        F.greatest(2 * F.col("once") - F.col("twice") + trend * steps, F.lit(0.0)).alias("forecast_items"))
    actual = demand.where(F.col("week_start") >= F.lit(cutoff)).select(
        F.col("category").alias("_category"), F.col("week_start").alias("_week"), "items")
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("week_start") == F.col("_week"))
    out = forecast.join(actual, same, "left").select(
        F.col("category").alias("product_category_name_english"), "week_start",
        F.coalesce("items", F.lit(0)).alias("actual_items"), "forecast_items")
    return shape(out, CATEGORY_DEMAND_FORECAST)
