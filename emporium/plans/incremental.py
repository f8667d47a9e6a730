"""Merging a later batch of orders into a stored customer dimension.

Customer measures are lifetime measures over orders of every status, so a new order
changes the person's existing row (order count, lifetime value, average, last
purchase, repeat status and possibly the chosen customer record).  The merge recomputes
exactly the people touched by the batch - from their own records, their earlier
orders and the new ones - with the same model code as a full build, and keeps every
other stored row as it is.  The work grows with the batch and the history of the
people in it, not with the whole table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import intermediate, star
from emporium.plans.models import Models
from emporium.sources import storage
from emporium.sources.changes import ChangingTable

MERGE_CUTOFF = dt.datetime(2018, 6, 1)


def dim_customers_from(stg_customers: DataFrame, stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """The customer dimension over the given records, orders and items."""
    dedup = intermediate.int_customers_deduplicated(stg_customers, stg_orders)
    history = intermediate.int_customer_order_history(stg_customers, stg_orders,
                                                      intermediate.int_order_items(stg_items))
    return star.dim_customers(dedup, history)


def touched_customers(stg_customers: DataFrame, old_orders: DataFrame, old_items: DataFrame, new_orders: DataFrame,
                      new_items: DataFrame) -> DataFrame:
    """Dimension rows of the people whose records appear in ``new_orders``, from all their records and orders."""
    touched = (new_orders.select("customer_id").distinct()
               .join(stg_customers.select("customer_id", "customer_unique_id"), on="customer_id", how="inner")
               .select("customer_unique_id").distinct())
    records = stg_customers.join(touched, on="customer_unique_id", how="left_semi")
    ids = records.select("customer_id")
    orders = (old_orders.join(ids, on="customer_id", how="left_semi")
              .unionByName(new_orders.join(ids, on="customer_id", how="left_semi")))
    order_ids = orders.select("order_id")
    items = (old_items.join(order_ids, on="order_id", how="left_semi")
             .unionByName(new_items.join(order_ids, on="order_id", how="left_semi")))
    return dim_customers_from(records, orders, items)


def incremental_customer_merge(spark: SparkSession, source_dir: str, root: str | None = None,
                               cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Build the dimension from orders before ``cutoff``, store it, then merge the rest in.

    Orders purchased at or after the cutoff, or with no purchase time, form the later
    batch.  Only the rows of the people in it are written; the stored ones stay where they are.
    """
    root = root or f"{storage.output_root(spark)}/merges/{uuid.uuid4().hex}"
    m = Models(spark, source_dir)
    ts = F.col("order_purchase_timestamp")
    early = ts < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    old_orders = m.stg_orders.where(early)
    new_orders = m.stg_orders.where(~F.coalesce(early, F.lit(False)))
    old_items = m.stg_items.join(old_orders.select("order_id"), on="order_id", how="left_semi")
    new_items = m.stg_items.join(new_orders.select("order_id"), on="order_id", how="left_semi")

    table = ChangingTable(spark, f"{root}/dims/dim_customers", star.DIM_CUSTOMERS, "customer_unique_id")
    table.write(dim_customers_from(m.stg_customers, old_orders, old_items), 0, whole=True)
    table.write(touched_customers(m.stg_customers, old_orders, old_items, new_orders, new_items), 1)
    spark.sql("CREATE DATABASE IF NOT EXISTS live_dims")
    table.publish("live_dims.dim_customers_incremental")
    return table.read()
