"""Stored models that later batches of raw rows are merged into, instead of being built anew.

``LiveModels.load`` stores the dimensions, facts and marts of a first load. ``merge`` then takes a later batch of
orders, items, payments and reviews and works out what it changes:

* every order that one of the new rows names: its facts are computed again from all its raw rows;
* the people behind these orders: their row of the customer dimension is computed again;
* the months of these orders, and for the customer-experience mart also those of people who have just become repeat
  buyers: their rows of the marts are computed again from the stored facts.

Everything else stays as it is stored. The same model code serves both, so all tables equal those of a build from
all rows. A batch that is merged twice, or again after a stop halfway, changes nothing that is complete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import month_start
from emporium.plans import marts, star
from emporium.plans.build import TABLE_LEVELS
from emporium.plans.models import MODEL_LAYERS, Models
from emporium.plans.schema import shape
from emporium.session import checkpoint_dir
from emporium.sources import SCHEMAS, RawTables, storage
from emporium.sources.changes import ChangingTable

# Raw tables that arrive in batches; the others are complete from the start.
BATCHED = ("purchases", "order_items", "payments", "reviews")
CUTOFF = dt.datetime(2018, 6, 1)

# Stored models, their columns and what identifies the rows that are replaced together.
STORED: dict[str, tuple[str, str | None]] = {
    "dim_customers": (star.DIM_CUSTOMERS, "customer_unique_id"),
    "dim_products": (star.DIM_PRODUCTS, None),
    "dim_sellers": (star.DIM_SELLERS, None),
    "dim_dates": (star.DIM_DATES, None),
    "fct_orders": (star.FCT_ORDERS, "order_id"),
    "fct_order_items": (star.FCT_ORDER_ITEMS, "order_id"),
    "agg_executive": (marts.AGG_EXECUTIVE, "metric_month"),
    "agg_operations": (marts.AGG_OPERATIONS, "metric_month"),
    "agg_commercial": (marts.AGG_COMMERCIAL, "metric_month"),
    "agg_cx": (marts.AGG_CX, "metric_month"),
}


def _together(calls: list[Callable[[], None]]) -> None:
    """Run independent Spark jobs side by side."""
    with ThreadPoolExecutor(max_workers=max(len(calls), 1)) as pool:
        for done in [pool.submit(call) for call in calls]:
            done.result()


def _in_months(timestamp: str, months: list[dt.date | None]) -> Column:
    """True for times in one of the months; the outer range reaches the file scan."""
    known = [m for m in months if m is not None]
    when = F.col(timestamp)
    found = F.lit(False)
    if known:
        after = (max(known).replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        first, last = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in (min(known), after))
        found = (when >= first) & (when < last) & month_start(when).isin(known)
    return found | when.isNull() if None in months else found


class LiveModels:
    """The stored models under ``root``, computed from the raw tables of ``source_dir`` and the batches merged so far."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark, self.source_dir = spark, source_dir
        self.landed = {name: ChangingTable(spark, f"{root}/landed/{name}", ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)) for name in BATCHED}
        self.tables = {name: ChangingTable(spark, f"{root}/{MODEL_LAYERS[name][0]}/{name}", schema, key)
                       for name, (schema, key) in STORED.items()}

    def _models(self, **raw: DataFrame) -> Models:
        return Models(self.spark, raw=RawTables(self.spark, self.source_dir, raw))

    def load(self, rows: dict[str, DataFrame]) -> None:
        """Store the models of a first load, batch number 0. ``rows`` has the raw rows of each table in ``BATCHED``."""
        _together([lambda n=name: self.landed[n].write(rows[n], 0, whole=True) for name in BATCHED])
        self.build(self._models(**{name: table.read() for name, table in self.landed.items()}))

    def build(self, models: Models) -> None:
        """Store all tables of ``models``, each from the stored ones before it."""
        for level in TABLE_LEVELS:
            plans = {name: models.get(name) for name in level}
            _together([lambda n=name, df=df: self.tables[n].write(df, 0, whole=True) for name, df in plans.items()])
            for name in level:
                models.use(name, self.tables[name].read())

    def merge(self, rows: dict[str, DataFrame], number: int) -> None:
        """Merge a later batch, numbered from 1 on."""
        if all(self.tables[name].last_batch() >= number for name, (_, key) in STORED.items() if key):
            return
        checkpoint_dir(self.spark)
        _together([lambda n=name: self.landed[n].write(rows[n], number) for name in BATCHED])
        raw = {name: table.read() for name, table in self.landed.items()}
        shoppers = RawTables(self.spark, self.source_dir).shoppers
        # What was stored need not be worked out again.
        arrived = {name: table.batch(number) or rows[name] for name, table in self.landed.items()}

        named = arrived["purchases"].select("order_id", F.lit(True).alias("new"))
        for name in BATCHED[1:]:
            named = named.unionByName(arrived[name].select("order_id", F.lit(False).alias("new")))
        touched = named.groupBy("order_id").agg(F.max("new").alias("new")).checkpoint()
        orders = {name: df.join(touched, "order_id", "left_semi") for name, df in raw.items()}

        # All records and orders of the people behind the touched orders.
        people = (shoppers.join(orders["purchases"], "customer_id", "left_semi").select("customer_unique_id").distinct())
        records = shoppers.join(people, "customer_unique_id", "left_semi").checkpoint()
        history = raw["purchases"].join(records, "customer_id", "left_semi").checkpoint()
        customers = self._models(shoppers=records, purchases=history,
                                 order_items=raw["order_items"].join(history, "order_id", "left_semi")).dim_customers
        self.tables["dim_customers"].write(customers, number)

        facts = self._models(**orders)
        facts.use("dim_customers", self.tables["dim_customers"].read())
        for name in ("dim_products", "dim_sellers"):
            facts.use(name, self.tables[name].read())
        _together([lambda n=name, df=facts.get(name): self.tables[n].write(df, number) for name in ("fct_orders", "fct_order_items")])

        months = self._months(orders["purchases"])
        new_buyers = self._months(self._new_repeat_buyers(records, history, touched))
        stored = {name: self.tables[name].read() for name in ("dim_customers", "fct_orders", "fct_order_items")}
        _together([lambda n=name, df=df: self.tables[n].write(df, number)
                   for name, df in self._marts(stored, months, sorted({*months, *new_buyers}, key=str)).items()])

    @staticmethod
    def _months(orders: DataFrame) -> list[dt.date | None]:
        return [r[0] for r in orders.select(month_start("order_purchase_timestamp")).distinct().collect()]

    @staticmethod
    def _new_repeat_buyers(records: DataFrame, history: DataFrame, touched: DataFrame) -> DataFrame:
        """All orders of people who have several orders now and had one before the batch."""
        owned = (history.select("order_id", "customer_id", "order_purchase_timestamp")
                 .join(records.select("customer_id", "customer_unique_id"), "customer_id")
                 .join(touched.filter("new").select("order_id", "new"), "order_id", "left"))
        changed = (owned.groupBy("customer_unique_id").agg(F.count("*").alias("orders"), F.count("new").alias("added"))
                   .filter("orders > 1 AND orders - added = 1"))
        return owned.join(changed, "customer_unique_id", "left_semi")

    @staticmethod
    def _marts(stored: dict[str, DataFrame], months: list, months_of_buyers: list) -> dict[str, DataFrame]:
        within = _in_months("order_purchase_timestamp", months)
        orders, items = stored["fct_orders"].filter(within), stored["fct_order_items"].filter(within)
        return {"agg_executive": marts.agg_executive(orders), "agg_operations": marts.agg_operations(orders),
                "agg_commercial": marts.agg_commercial(items),
                "agg_cx": marts.agg_cx(stored["fct_orders"].filter(_in_months("order_purchase_timestamp", months_of_buyers)),
                                       stored["dim_customers"])}

    def publish(self, prefix: str = "live_") -> None:
        """Show every table as a catalog view ``<prefix><layer>.<model>``."""
        for name, table in self.tables.items():
            space = f"{prefix}{MODEL_LAYERS[name][0]}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {space}")
            table.publish(f"{space}.{name}")


def split_at(raw: RawTables, cutoff: dt.datetime) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The rows known at ``cutoff`` and the later ones: orders by purchase, their items and payments, reviews by creation."""
    moment = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")

    def parts(df: DataFrame, early: Column) -> tuple[DataFrame, DataFrame]:
        return df.filter(early), df.filter(~F.coalesce(early, F.lit(False)))

    found = {"purchases": parts(raw.purchases, F.col("order_purchase_timestamp") < moment),
             "reviews": parts(raw.reviews, F.col("review_creation_date") < moment)}
    known = found["purchases"][0].select("order_id")
    for name in ("order_items", "payments"):
        found[name] = raw[name].join(known, "order_id", "left_semi"), raw[name].join(known, "order_id", "left_anti")
    return {name: pair[0] for name, pair in found.items()}, {name: pair[1] for name, pair in found.items()}


INCREMENTAL_BUILD = marts.MONTHLY_KPI_SCORECARD + ", reviewed_orders bigint"


def incremental_build(spark: SparkSession, source_dir: str, root: str | None = None, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Store the models as of ``cutoff``, merge all later rows as one batch and report the scorecard of the stored marts.

    ``reviewed_orders`` counts the month's orders with a review.
    """
    live = LiveModels(spark, source_dir, root or f"{storage.output_root(spark)}/live/{uuid.uuid4().hex}")
    first, later = split_at(RawTables(spark, source_dir), cutoff)
    live.load(first)
    live.merge(later, 1)
    live.publish()
    read = {name: table.read() for name, table in live.tables.items()}
    card = marts.monthly_kpi_scorecard(*(read[name] for name in TABLE_LEVELS[-1]))
    reviewed = (read["fct_orders"].groupBy(month_start("order_purchase_timestamp").alias("metric_month"))
                .agg(F.count("review_id").alias("reviewed_orders")))
    joined = card.join(reviewed, "metric_month", "left").fillna(0, "reviewed_orders")
    return shape(joined, INCREMENTAL_BUILD).orderBy("metric_month")
