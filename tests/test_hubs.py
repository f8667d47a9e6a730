"""Hub sites and build comparison."""

import random

import numpy as np
import pytest

from emporium import jobs
from emporium.plans import hubs, logistics
from emporium.plans.comparison import changed_rows, compare_builds, compare_tables
from emporium.plans.models import Models
from emporium.sources import storage


def total_km(places, sites):
    lat, lng = np.radians(places["lat"].to_numpy()), np.radians(places["lng"].to_numpy())
    return float(hubs._km(lat, lng, lat[sites], lng[sites]).min(axis=1) @ places["orders"].to_numpy())


def test_no_single_move_shortens_the_way_by_a_hundredth(spark, sf001):
    m = Models(spark, sf001)
    places = hubs.places_with_orders(logistics.zip_prefix_centroids(m.raw.geolocation), m.stg_orders, m.stg_customers).toPandas()
    rows = jobs.distribution_hub_sites(spark, sf001).collect()
    assert [r.hub for r in rows] == list(range(1, 11)) and sorted({r.zip_prefix for r in rows}) == [r.zip_prefix for r in rows]
    assert sum(r.orders_count for r in rows) == places["orders"].sum()
    where = {z: i for i, z in enumerate(places["zip_prefix"])}
    sites = [where[r.zip_prefix] for r in rows]
    total = total_km(places, sites)
    assert sum(r.orders_count * (r.avg_distance_km or 0) for r in rows) == pytest.approx(total)
    for site in random.Random(1).sample(range(len(places)), 200):
        for place in range(10):
            assert total_km(places, sites[:place] + [site] + sites[place + 1:]) >= 0.99 * total


def test_few_places(spark):
    # Made up: two towns with orders, far apart, and one without; the fourth lies next to the first.
    rows = [("01000", 0.0, -50.0, 10), ("02000", -20.0, -50.0, 5), ("03000", -10.0, -50.0, 0), ("04000", 0.0, -50.1, 1)]
    places = spark.createDataFrame(rows, "zip_prefix string, lat double, lng double, orders long")
    two = [tuple(r) for r in hubs.distribution_hub_sites(places, 2).collect()]
    assert [r[:3] for r in two] == [(1, "01000", 11), (2, "02000", 5)] and two[0][3] == pytest.approx(6371 * np.radians(0.1) / 11)
    assert [tuple(r)[:3] for r in hubs.distribution_hub_sites(places, 9).collect()] == [
        (1, "01000", 10), (2, "02000", 5), (3, "03000", 0), (4, "04000", 1)]
    assert hubs.distribution_hub_sites(places.limit(0)).count() == 0
    unsold = hubs.distribution_hub_sites(places.selectExpr("zip_prefix", "lat", "lng", "0L AS orders"), 2).collect()
    assert [(r.orders_count, r.avg_distance_km) for r in unsold] == [(0, None)] * 2


def test_changed_rows_by_hand(spark, tmp_path):
    # Made up: one of three equal rows goes, a NULL stays, a value changes.
    old = spark.createDataFrame([("a", 1)] * 3 + [("b", None), ("c", 3)], "k string, v int")
    new = spark.createDataFrame([("c", 4), ("a", 1), ("b", None), ("a", 1)], "k string, v int")
    assert sorted(map(tuple, changed_rows(old, new).collect())) == [("a", 1, 1, "removed"), ("c", 3, 1, "removed"), ("c", 4, 1, "added")]
    assert compare_tables(old, new, str(tmp_path / "x")).select("kept_rows", "removed_rows", "added_rows").first() == (3, 2, 1)
    assert compare_tables(old, old, str(tmp_path / "y")).select("kept_rows", "removed_rows", "added_rows").first() == (5, 0, 0)


def test_two_builds_add_up(spark, odd_dir, scratch_dir):
    models = Models(spark, odd_dir)
    rows = {r.relation: r for r in compare_builds(spark, odd_dir, scratch_dir).collect()}
    assert len(rows) == 10
    for name, r in rows.items():
        assert r.kept_rows + r.added_rows == models.get(name).count(), name
        stored = spark.read.parquet(f"{scratch_dir}/changes/{name}") if r.removed_rows + r.added_rows else None
        assert stored is None or set(models.get(name).columns) < set(stored.columns)


def test_compared_builds_store_their_tables_alone(spark, odd_dir, scratch_dir):
    compare_builds(spark, odd_dir, scratch_dir).collect()
    for build in ("old", "new"):
        assert storage.exists(spark, f"{scratch_dir}/{build}/facts") and not storage.exists(spark, f"{scratch_dir}/{build}/landed")
