"""Streaming jobs over order, review and payment feeds.

Every job reads its feed with a declared schema (streaming sources never infer one),
keeps its output current through a checkpointed query, and exposes the current table
as a DataFrame.  Late rows are never dropped: there is no watermark, because every
output key (a day, an order) must stay open to updates.  Reviews and payments keep state
per order, and a micro-batch stores the rows of the orders it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import flag, score_to_int
from emporium.plans.schema import shape
from emporium.sources import storage
from emporium.sources.changes import ChangingTable
from emporium.sources.raw import SCHEMAS, conform
from emporium.streaming.table import keep_current

STREAM_DAILY_ORDERS = "order_day date, orders_count bigint, delivered_orders bigint, items_value decimal(38,2)"
STREAM_LATEST_REVIEW = ("order_id string, review_id string, review_score int, review_creation_date timestamp_ntz, "
                        "review_answer_timestamp timestamp_ntz")
STREAM_ORDER_PAYMENT_TOTALS = ("order_id string, total_payment_value decimal(28,2), payment_types_count bigint, "
                               "payment_installments_max int, payment_transactions_count bigint")

_DAILY_LOG = "order_id string, order_day date, is_delivered boolean"


# Files taken into one micro-batch at most, so a backlog after downtime is split into
# several bounded batches instead of one batch holding everything.
MAX_FILES_PER_BATCH = 256


def read_feed(spark: SparkSession, folder: str, source: str, file_glob: str | None = None,
              max_files_per_batch: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """A stream of the raw ``source`` rows arriving as Parquet files in ``folder``.

    ``file_glob`` restricts the files picked up (for example ``purchases*.parquet`` in a
    folder shared by several feeds).  Files are taken oldest first, at most
    ``max_files_per_batch`` per micro-batch; every file is processed. ``folder`` may also name
    a single file; Spark streams folders only, so the file is picked out of its own.
    """
    if storage.is_file(spark, folder):
        folder, _, file_glob = folder.rpartition("/")
    reader = (spark.readStream.schema(SCHEMAS[source]).option("latestFirst", "false")
              .option("maxFilesPerTrigger", str(max_files_per_batch)))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return conform(reader.parquet(folder), SCHEMAS[source], source)


# ---- orders per day ----------------------------------------------------------------------
def run_daily_orders(spark: SparkSession, purchases_path: str, table_path: str, checkpoint: str,
                     available_now: bool = True, file_glob: str | None = None):
    """Store day and outcome of every order of a stream."""
    orders = (read_feed(spark, purchases_path, "purchases", file_glob)
              .where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", F.to_date("order_purchase_timestamp").alias("order_day"),
                      flag(F.col("order_status") == "delivered").alias("is_delivered")))
    return keep_current(orders, ChangingTable(spark, table_path, _DAILY_LOG), checkpoint, available_now, "append")


def daily_orders_table(spark: SparkSession, table_path: str, order_items: DataFrame) -> DataFrame:
    """Orders and item value per purchase day of the orders stored so far."""
    items = order_items.groupBy("order_id").agg(F.sum("price").alias("p"), F.sum("freight_value").alias("f"))
    orders = ChangingTable(spark, table_path, _DAILY_LOG).read()
    zero = F.lit(0)
    out = orders.join(items, on="order_id", how="left").groupBy("order_day").agg(
        F.count(F.lit(1)).alias("orders_count"), F.count_if("is_delivered").alias("delivered_orders"),
        (F.coalesce(F.sum("p"), zero) + F.coalesce(F.sum("f"), zero)).alias("items_value"))
    return shape(out, STREAM_DAILY_ORDERS).orderBy("order_day")


# ---- latest review per order -------------------------------------------------------------
def run_latest_review_per_order(spark: SparkSession, reviews_path: str, table_path: str, checkpoint: str,
                                available_now: bool = True, file_glob: str | None = None):
    """Keep a table of each order's latest review current from a stream of reviews.

    The state holds one review per order: the latest by review date (then answer time, id and
    score), never by arrival, so an older review that arrives later does not replace a newer one.
    """
    latest = F.max(F.struct("review_creation_date", "review_answer_timestamp", "review_id", "review_score"))
    reviews = read_feed(spark, reviews_path, "reviews", file_glob)
    current = (reviews.withColumn("review_score", score_to_int("review_score"))
               .groupBy("order_id").agg(latest.alias("latest")).select("order_id", "latest.*"))
    table = ChangingTable(spark, table_path, STREAM_LATEST_REVIEW, "order_id")
    return keep_current(shape(current, STREAM_LATEST_REVIEW), table, checkpoint, available_now)


def latest_review_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per order; reviews that name no order are left out."""
    return ChangingTable(spark, table_path, STREAM_LATEST_REVIEW, "order_id").read().where(F.col("order_id").isNotNull())


# ---- payment totals per order ------------------------------------------------------------
def run_order_payment_totals(spark: SparkSession, payments_path: str, table_path: str, checkpoint: str,
                             available_now: bool = True, file_glob: str | None = None):
    """Keep a table of running payment totals per order current from a stream of payment rows.

    The state holds each order's totals and its few payment methods, so the number of methods
    stays exact when an order's payments arrive in different batches.
    """
    totals = read_feed(spark, payments_path, "payments", file_glob).groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.size(F.collect_set("payment_type")).alias("payment_types_count"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.count(F.lit(1)).alias("payment_transactions_count"))
    table = ChangingTable(spark, table_path, STREAM_ORDER_PAYMENT_TOTALS, "order_id")
    return keep_current(shape(totals, STREAM_ORDER_PAYMENT_TOTALS), table, checkpoint, available_now)


def order_payment_totals_table(spark: SparkSession, table_path: str) -> DataFrame:
    return ChangingTable(spark, table_path, STREAM_ORDER_PAYMENT_TOTALS, "order_id").read()
