"""Wiring of the 22 models over one set of raw tables.

``Models`` exposes each model as a lazily built DataFrame, built once per instance, so a
query that needs several models gets one plan in which shared inputs are the same
DataFrame objects (Spark then reuses their exchanges instead of recomputing them).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import intermediate, marts, staging, star
from emporium.sources import RawTables

# Model name -> (layer, materialization), in build order.
MODEL_LAYERS: dict[str, tuple[str, str]] = {
    "stg_customers": ("staging", "view"),
    "stg_orders": ("staging", "view"),
    "stg_items": ("staging", "view"),
    "stg_payments": ("staging", "view"),
    "stg_reviews": ("staging", "view"),
    "stg_sellers": ("staging", "view"),
    "stg_products": ("staging", "view"),
    "int_order_payments": ("intermediate", "view"),
    "int_order_items": ("intermediate", "view"),
    "int_orders_enriched": ("intermediate", "view"),
    "int_customers_deduplicated": ("intermediate", "view"),
    "int_customer_order_history": ("intermediate", "view"),
    "dim_customers": ("dims", "table"),
    "dim_products": ("dims", "table"),
    "dim_sellers": ("dims", "table"),
    "dim_dates": ("dims", "table"),
    "fct_orders": ("facts", "table"),
    "fct_order_items": ("facts", "table"),
    "agg_executive": ("executive", "table"),
    "agg_operations": ("operations", "table"),
    "agg_commercial": ("commercial", "table"),
    "agg_cx": ("cx", "table"),
}


class Models:
    """All models of one source folder (or of a given ``RawTables``)."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None, raw: RawTables | None = None,
                 calendar_start: dt.date | str = star.CALENDAR_START,
                 calendar_end: dt.date | str = star.CALENDAR_END):
        if raw is None:
            if source_dir is None:
                raise ValueError("give a source folder or raw tables")
            raw = RawTables(spark, source_dir)
        self.spark = spark
        self.raw = raw
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._overrides: dict[str, DataFrame] = {}

    def use(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from ``df`` (for example a stored table) instead of building it."""
        self._overrides[name] = df
        self.__dict__[name] = df

    def get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in MODEL_LAYERS:
            raise KeyError(name)
        return getattr(self, name)

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.shoppers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.purchases)

    @cached_property
    def stg_items(self) -> DataFrame:
        return staging.stg_items(self.raw.order_items)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw.payments)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw.reviews)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.merchants)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products, self.raw.category_translation)

    # intermediate
    @cached_property
    def int_order_payments(self) -> DataFrame:
        return intermediate.int_order_payments(self.get("stg_payments"))

    @cached_property
    def int_order_items(self) -> DataFrame:
        return intermediate.int_order_items(self.get("stg_items"))

    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return intermediate.int_orders_enriched(self.get("stg_orders"), self.get("stg_reviews"))

    @cached_property
    def int_customers_deduplicated(self) -> DataFrame:
        return intermediate.int_customers_deduplicated(self.get("stg_customers"), self.get("stg_orders"))

    @cached_property
    def int_customer_order_history(self) -> DataFrame:
        return intermediate.int_customer_order_history(self.get("stg_customers"), self.get("stg_orders"),
                                                       self.get("int_order_items"))

    # dimensions and facts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.get("int_customers_deduplicated"),
                                  self.get("int_customer_order_history"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.get("stg_products"))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return star.dim_sellers(self.get("stg_sellers"))

    @cached_property
    def dim_dates(self) -> DataFrame:
        return star.dim_dates(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return star.fct_orders(self.get("stg_orders"), self.get("stg_reviews"), self.get("stg_customers"),
                               self.get("dim_customers"), self.get("int_order_payments"),
                               self.get("int_order_items"))

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return star.fct_order_items(self.get("stg_items"), self.get("stg_orders"), self.get("dim_products"),
                                    self.get("dim_sellers"))

    # monthly marts
    @cached_property
    def agg_executive(self) -> DataFrame:
        return marts.agg_executive(self.get("fct_orders"))

    @cached_property
    def agg_operations(self) -> DataFrame:
        return marts.agg_operations(self.get("fct_orders"))

    @cached_property
    def agg_commercial(self) -> DataFrame:
        return marts.agg_commercial(self.get("fct_order_items"))

    @cached_property
    def agg_cx(self) -> DataFrame:
        return marts.agg_cx(self.get("fct_orders"), self.get("dim_customers"))

    @cached_property
    def monthly_kpi_scorecard(self) -> DataFrame:
        return marts.monthly_kpi_scorecard(self.get("agg_executive"), self.get("agg_operations"),
                                           self.get("agg_commercial"), self.get("agg_cx"))
