"""Where to put distribution hubs, so that orders have a short way from hub to customer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import haversine_km, pad_zip
from emporium.plans.marts import delivered
from emporium.plans.schema import shape

DISTRIBUTION_HUB_SITES = "hub int, zip_prefix string, orders_count bigint, avg_distance_km double"
RADIUS_KM = 6371.0
# The search ends when no move of one hub saves more than this share of the total distance.
SMALLEST_GAIN = 0.005
# Distances that a task holds at a time.
AT_ONCE = 2_000_000


def places_with_orders(centroids: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Every zip prefix with its position and the delivered orders that went there."""
    homes = stg_customers.select("customer_id", pad_zip("customer_zip_code_prefix").alias("zip_prefix"))
    orders = delivered(stg_orders).join(homes, "customer_id").groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("orders"))
    return centroids.select("zip_prefix", "lat", "lng").join(orders, "zip_prefix", "left").fillna(0, "orders")


def _km(lat: np.ndarray, lng: np.ndarray, to_lat: np.ndarray, to_lng: np.ndarray) -> np.ndarray:
    """Distances from each point of the first list (rows) to each of the second (columns)."""
    a = (np.sin((to_lat - lat[:, None]) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(to_lat) * np.sin((to_lng - lng[:, None]) / 2) ** 2)
    return 2 * RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def choose_sites(places: DataFrame, hubs: int) -> pd.DataFrame:
    """The rows of ``places`` for ``hubs`` hubs, or all if there are fewer.

    Hubs are first added one by one where each saves most. Then the best move of one hub to another site is made as long as it
    pays. Each step weighs every site against every place with orders, on the executors. The driver holds the
    table of places, one row for each zip prefix, of which there are at most 100,000.
    """
    spark = places.sparkSession
    table = places.toPandas().sort_values("zip_prefix", ignore_index=True)
    if len(table) <= hubs:
        return table
    lat, lng = np.radians(table["lat"].to_numpy()), np.radians(table["lng"].to_numpy())
    asked = np.flatnonzero(table["orders"].to_numpy())
    orders = table["orders"].to_numpy(dtype=float)[asked]
    shared = spark.sparkContext.broadcast((lat, lng, asked, orders))
    chosen: list[int] = []
    nearest, first, second = np.zeros(len(asked), dtype=int), np.full(len(asked), np.inf), np.full(len(asked), np.inf)

    def best(add: bool) -> tuple[float, int, int]:
        """The least total distance with one more hub or one moved, the new site, and the place in ``chosen`` it takes."""
        known, taken = spark.sparkContext.broadcast((nearest, first, second)), list(chosen)

        def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lat, lng, asked, orders = shared.value
            nearest, first, second = known.value
            owned = None if add else np.equal.outer(nearest, np.arange(len(taken))).astype(float)
            for batch in batches:
                sites = np.setdiff1d(batch["id"].to_numpy(), taken)
                for part in np.array_split(sites, len(sites) * len(asked) // AT_ONCE + 1):
                    if len(part):
                        km = _km(lat[part], lng[part], lat[asked], lng[asked])
                        with_both = np.minimum(km, first)
                        total = (with_both @ orders)[:, None]
                        if not add:
                            # Places that lose their hub go to the new one or to their second nearest.
                            total = total + ((np.minimum(km, second) - with_both) * orders) @ owned
                        site, place = np.unravel_index(np.argmin(total), total.shape)
                        yield pd.DataFrame({"total": [total[site, place]], "site": [part[site]], "place": [place]})

        ids = spark.range(0, len(lat), 1, min(len(lat), spark.sparkContext.defaultParallelism))
        found = ids.mapInPandas(weigh, "total double, site long, place long").agg(F.min(F.struct("total", "site", "place"))).first()[0]
        known.unpersist()
        return tuple(found)

    total = np.inf
    while True:
        add = len(chosen) < hubs
        new_total, site, place = best(add)
        if not add and new_total >= total * (1 - SMALLEST_GAIN):
            break
        total = new_total
        if add:
            chosen.append(site)
        else:
            chosen[place] = site
        km = _km(lat[asked], lng[asked], lat[chosen], lng[chosen])
        nearest, ranked = km.argmin(axis=1), np.sort(km, axis=1)
        first, second = ranked[:, 0], ranked[:, 1] if len(chosen) > 1 else np.full(len(asked), np.inf)
    shared.unpersist()
    return table.iloc[sorted(chosen)]


def distribution_hub_sites(places: DataFrame, hubs: int = 10) -> DataFrame:
    """Per hub: its zip prefix, the orders it serves as the nearest one and their mean distance."""
    sites = choose_sites(places, hubs)
    ways = [F.struct(haversine_km(F.lit(float(s.lat)), F.lit(float(s.lng)), "lat", "lng").alias("km"), F.lit(s.zip_prefix).alias("hub"))
            for s in sites.itertuples()]
    numbers = places.sparkSession.createDataFrame(list(enumerate(sites["zip_prefix"], 1)), "hub int, zip_prefix string")
    served = (places.where("orders > 0").withColumn("_way", F.array_min(F.array(*ways, F.lit(None).cast("struct<km:double,hub:string>"))))
              .groupBy(F.col("_way.hub").alias("zip_prefix"))
              .agg(F.sum("orders").alias("orders_count"), (F.sum(F.col("orders") * F.col("_way.km")) / F.sum("orders")).alias("avg_distance_km")))
    return shape(numbers.join(served, "zip_prefix", "left").fillna(0, "orders_count"), DISTRIBUTION_HUB_SITES).orderBy("hub")
