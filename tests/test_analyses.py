import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans.models import Models


@pytest.fixture(scope="module")
def m(spark, odd_dir):
    return Models(spark, odd_dir)


def test_status_funnel_adds_up(spark, odd_dir):
    for r in jobs.order_status_funnel(spark, odd_dir).collect():
        parts = [r.delivered, r.shipped, r.canceled, r.unavailable, r.invoiced, r.processing, r.created,
                 r.approved, r.other_status]
        assert sum(parts) == r.total_orders


def test_category_revenue_adds_up_per_month(spark, odd_dir, m):
    cats = jobs.category_monthly_sales(spark, odd_dir)
    per_month = {r.metric_month: r.s for r in cats.groupBy("metric_month").agg(F.sum("revenue").alias("s")).collect()}
    items = m.fct_order_items.where(F.col("order_status") == "delivered")
    want = {r.m: r.s for r in items.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"))
            .agg(F.sum("price").alias("s")).collect()}
    assert per_month == want


def test_scorecard_laws(spark, odd_dir):
    for r in jobs.monthly_kpi_scorecard(spark, odd_dir).collect():
        if r.perfect_order_rate is not None and r.on_time_delivery_rate is not None:
            assert r.perfect_order_rate <= r.on_time_delivery_rate
    ops = {r.metric_month: r.total_delivered_orders for r in jobs.agg_operations(spark, odd_dir).collect()}
    exe = {r.metric_month: r.total_order_volume for r in jobs.agg_executive(spark, odd_dir).collect()}
    assert ops == exe


def test_cohort_offset_zero_is_everyone(spark, odd_dir):
    rows = jobs.customer_cohort_retention(spark, odd_dir).where("month_offset = 0").collect()
    assert rows and all(r.retention_rate == 1 and r.active_customers == r.cohort_size for r in rows)


def test_rolling_sum_matches_brute_force(spark, odd_dir):
    rows = jobs.rolling_28day_gmv(spark, odd_dir).collect()
    daily = {r.order_day: (r.daily_gmv, r.daily_orders) for r in rows}
    days = sorted(daily)
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
    for r in rows[::37]:
        window = [daily.get(r.order_day - dt.timedelta(days=i), (0, 0)) for i in range(28)]
        assert r.gmv_28d == sum(w[0] for w in window)
        assert r.orders_28d == sum(w[1] for w in window)


def test_delivery_estimate_shares(spark, odd_dir):
    rows = jobs.delivery_estimate_accuracy(spark, odd_dir).collect()
    assert rows[-1].cumulative_share == 1
    shares = [r.cumulative_share for r in rows]
    assert shares == sorted(shares)


def test_repeat_gaps_match_brute_force(spark, odd_dir, m):
    got = {r.order_id: (r.previous_order_id, r.order_rank, r.days_since_previous)
           for r in jobs.repeat_purchase_gaps(spark, odd_dir).collect()}
    orders = (m.stg_orders.where(F.col("order_purchase_timestamp").isNotNull())
              .join(m.stg_customers.select("customer_id", "customer_unique_id"), "customer_id")
              .select("customer_unique_id", "order_id", "order_purchase_timestamp").toPandas())
    want = {}
    for _, g in orders.sort_values(["order_purchase_timestamp", "order_id"]).groupby("customer_unique_id"):
        rows = list(g.itertuples())
        for i in range(1, len(rows)):
            gap = (rows[i].order_purchase_timestamp.date() - rows[i - 1].order_purchase_timestamp.date()).days
            want[rows[i].order_id] = (rows[i - 1].order_id, i + 1, gap)
    assert got == want


def test_seller_churn_balances(spark, odd_dir):
    rows = jobs.seller_churn_monthly(spark, odd_dir).collect()
    for prev, cur in zip(rows, rows[1:]):
        assert cur.retained_sellers + cur.churned_sellers == prev.active_sellers
        assert cur.active_sellers >= cur.new_sellers + cur.retained_sellers - 0


def test_category_pairs_against_brute_force(spark, sf001, m):
    got = {(r.category_a, r.category_b): r.orders_count
           for r in jobs.category_pair_cooccurrence(spark, sf001).collect()}
    base = Models(spark, sf001)
    cats = (base.stg_items.join(base.stg_orders.select("order_id"), "order_id", "left_semi")
            .join(base.stg_products.select("product_id", "product_category_name_english"), "product_id")
            .where(F.col("product_category_name_english").isNotNull())
            .select("order_id", "product_category_name_english").distinct().toPandas())
    want = {}
    for _, g in cats.groupby("order_id"):
        names = sorted(g.product_category_name_english)
        for i in range(len(names)):
            for j in range(i + 1, len(names)):
                want[(names[i], names[j])] = want.get((names[i], names[j]), 0) + 1
    assert got == want


def test_top_products_are_ranked(spark, odd_dir):
    rows = jobs.top_products_per_month(spark, odd_dir).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.metric_month, []).append(r)
    for month_rows in by_month.values():
        assert [r.rank_in_month for r in month_rows] == list(range(1, len(month_rows) + 1))
        assert len(month_rows) <= 10
        revenues = [r.revenue for r in month_rows]
        assert revenues == sorted(revenues, reverse=True)


def test_centroids_and_distances(spark, odd_dir):
    cents = jobs.zip_prefix_centroids(spark, odd_dir).collect()
    assert all(len(r.zip_prefix) == 5 and -35 <= r.lat <= 6 and -75 <= r.lng <= -30 for r in cents)
    assert len({r.zip_prefix for r in cents}) == len(cents)
    dist = jobs.seller_customer_distance(spark, odd_dir).where("distance_km is not null").limit(50).collect()
    assert dist and all(0 <= r.distance_km <= math.pi * 6371 for r in dist)


def test_reconciliation_reasons(spark, odd_dir):
    rows = jobs.payment_item_reconciliation(spark, odd_dir).collect()
    assert rows and {r.reason for r in rows} <= {"no_payment", "no_items", "mismatch"}
    assert all(r.difference == r.order_payment_value - r.order_total_value != 0 for r in rows)


def test_duplicate_reviews(spark, odd_dir):
    rows = jobs.duplicate_review_report(spark, odd_dir).collect()
    assert rows and all(r.row_count > 1 for r in rows)
    assert any(r.identical_rows for r in rows)


def test_city_normalization_counts(spark, odd_dir, m):
    rows = jobs.city_name_normalization(spark, odd_dir).collect()
    assert sum(r.customer_records for r in rows) == m.stg_customers.where("customer_city is not null").count()


def test_review_response_hours(spark):
    t = dt.datetime(2017, 3, 1)
    df = spark.createDataFrame(
        [("a", "o", "5", None, None, t, t + dt.timedelta(hours=1, minutes=30)),
         ("b", "o", "5", None, None, t, t + dt.timedelta(hours=3)),
         ("c", "o", "5", None, None, t, None)],
        "review_id string, order_id string, review_score string, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    from emporium.plans.logistics import review_response_times
    from emporium.plans.staging import stg_reviews
    r = review_response_times(stg_reviews(df)).first()
    assert (r.reviews_count, r.answered_count, r.avg_response_hours, r.max_response_hours) == \
        (3, 2, Decimal("2.25"), Decimal("3.00"))


def test_repeat_gaps_with_one_dominant_person(spark):
    import datetime as dt

    from emporium.plans.customers import repeat_purchase_gaps
    from emporium.plans.staging import stg_customers, stg_orders
    from emporium.sources.raw import SCHEMAS

    # Made-up orders: one person owns most of them, several on the same day and second.
    base = dt.datetime(2017, 5, 1, 9, 0)
    orders = [(f"o{i:04d}", "c1", "delivered", base + dt.timedelta(hours=7 * (i // 3)), None, None, None, base)
              for i in range(300)]
    orders += [("x1", "c2", "delivered", base, None, None, None, base),
               ("x2", "c3", "delivered", base + dt.timedelta(days=3), None, None, None, base),
               ("x3", "c2", "delivered", None, None, None, None, base)]
    customers = [("c1", "hot", "01000", "a", "SP"), ("c2", "p2", "01000", "a", "SP"), ("c3", "p2", "01000", "a", "SP")]
    o = stg_orders(spark.createDataFrame(orders, SCHEMAS["purchases"]))
    c = stg_customers(spark.createDataFrame(customers, SCHEMAS["shoppers"]))
    got = {r.order_id: (r.previous_order_id, r.order_rank, r.days_since_previous)
           for r in repeat_purchase_gaps(o, c).collect()}
    ordered = sorted((base + dt.timedelta(hours=7 * (i // 3)), f"o{i:04d}") for i in range(300))
    want = {ordered[i][1]: (ordered[i - 1][1], i + 1, (ordered[i][0].date() - ordered[i - 1][0].date()).days)
            for i in range(1, 300)}
    want["x2"] = ("x1", 2, 3)
    assert got == want


def test_seller_review_exposure_against_brute_force(spark, odd_dir, m):
    got = {r.seller_id: (r.delivered_orders, r.reviewed_orders, r.one_star_orders)
           for r in jobs.seller_review_exposure(spark, odd_dir).collect()}
    pairs = (m.fct_order_items.where("order_status = 'delivered'").select("seller_id", "order_id").distinct()
             .join(m.int_orders_enriched.select("order_id", "review_score"), "order_id", "left").toPandas())
    for seller, g in pairs.groupby("seller_id", dropna=False):
        key = None if seller != seller else seller
        want = (len(g), int(g.review_score.notna().sum()), int((g.review_score == 1).sum()))
        assert got[key] == want


def test_freight_bands_cover_items_with_distance(spark, odd_dir):
    bands = jobs.freight_by_distance_band(spark, odd_dir).collect()
    with_distance = jobs.seller_customer_distance(spark, odd_dir).where("distance_km is not null").count()
    assert sum(b.items_count for b in bands) == with_distance
    assert [b.band_order for b in bands] == sorted(b.band_order for b in bands)


def test_rfm_cutoff_ignores_session_zone(spark):
    from emporium.plans.customers import customer_rfm

    rows = [("o1", "u1", "delivered", dt.datetime(2018, 10, 31, 23, 30), Decimal("10.00")),
            ("o2", "u1", "delivered", dt.datetime(2018, 11, 1, 0, 30), Decimal("20.00"))]
    df = spark.createDataFrame(rows, "order_id string, customer_unique_id string, order_status string, "
                                     "order_purchase_timestamp timestamp_ntz, order_total_value decimal(29,2)")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = customer_rfm(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.frequency, r.monetary, r.recency_days) == (1, Decimal("10.00"), 1)


def test_seller_category_mix_laws(spark, odd_dir, m):
    rows = jobs.seller_category_mix(spark, odd_dir).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.seller_id, r.metric_month), []).append(r)
    for group in groups.values():
        assert sum(r.is_main_category for r in group) == 1
        main = [r for r in group if r.is_main_category][0]
        assert all(r.revenue is None or main.revenue >= r.revenue for r in group)
    items = m.fct_order_items.where("order_status = 'delivered'").count()
    assert sum(r.items_sold for r in rows) == items
