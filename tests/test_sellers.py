"""Settlement and seller records: hand-worked rows and plain Python over a sample."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.operators import running_totals
from emporium.plans import sellers
from emporium.plans.models import Models
from emporium.plans.staging import STG_REVIEWS
from emporium.sources import SCHEMAS
from tests.golden import money, t


def order(order_id, status="delivered", bought="01-01 00:00", arrived=None, due="01-20 00:00"):
    return order_id, f"c-{order_id}", status, t(bought), None, None, t(arrived), t(due)


def item(order_id, number, seller, price, freight="0.00"):
    return order_id, number, "p", seller, t("01-02 00:00"), money(price), money(freight)


def test_settlement_by_hand(spark):
    # Made up: o1 has cents left over, o2 was free, o3 has no items, o4 no payment, o5 is still on its way.
    orders = [order(f"o{n}") for n in range(1, 5)] + [order("o5", "shipped")]
    items = [item("o1", 1, "a", "1.00"), item("o1", 2, "b", "1.00"), item("o1", 3, "c", "0.50", "0.50"), item("o1", 3, "c", "0.50", "0.50"),
             item("o2", 1, "b", "0.00"), item("o2", 2, "a", None, "-3.00"), item("o4", 1, "a", "7.00"), item("o5", 1, "a", "7.00")]
    payments = [("o1", 1, "boleto", 1, money("0.40")), ("o1", 2, "boleto", 1, money("9.60")), ("o1", 2, "boleto", 1, money("9.60")),
                ("o2", 1, "boleto", 1, money("0.05")), ("o3", 1, "boleto", 1, money("4.00")), ("o5", 1, "boleto", 1, money("7.00"))]
    frames = [spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in ((orders, "purchases"), (items, "order_items"), (payments, "payments"))]
    got = {(r.order_id, r.seller_id): (str(r.sold_value), str(r.paid_share)) for r in sellers.seller_settlement(*frames).collect()}
    assert got == {("o1", "a"): ("1.00", "3.34"), ("o1", "b"): ("1.00", "3.33"), ("o1", "c"): ("1.00", "3.33"),
                   ("o2", "a"): ("0.00", "0.03"), ("o2", "b"): ("0.00", "0.02"), ("o3", None): ("0.00", "4.00"), ("o4", "a"): ("7.00", "0.00")}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_settlement_equals_exact_fractions(spark, folder, request):
    source = request.getfixturevalue(folder)
    m = Models(spark, source)
    sold, paid = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for r in set(map(tuple, m.stg_items.collect())):
        sold[r[0]][r[3]] += sum(int(max(x or 0, 0) * 100) for x in r[5:7])
    for r in set(map(tuple, m.stg_payments.collect())):
        paid[r[0]] += int((r[4] or 0) * 100)
    want = {}
    for (order_id,) in m.stg_orders.where("order_status = 'delivered'").select("order_id").distinct().collect():
        parts = sold.get(order_id) or {None: 0}
        total = sum(parts.values())
        exact = {s: Fraction(paid[order_id] * (v if total else 1), total or len(parts)) for s, v in parts.items()}
        share = {s: x.__floor__() for s, x in exact.items()}
        left = paid[order_id] - sum(share.values())
        for s in sorted(exact, key=lambda s: (share[s] - exact[s], s))[:left]:
            share[s] += 1
        want.update({(order_id, s): (Decimal(parts[s]) / 100, Decimal(share[s]) / 100) for s in parts})
    rows = jobs.seller_settlement(spark, source).collect()
    assert len(rows) == len(want) and {(r.order_id, r.seller_id): (r.sold_value, r.paid_share) for r in rows} == want


def test_seller_record_by_hand(spark):
    # Made up: o2 arrives late just before o3 is bought; o4 is bought at the same moment as o3 and was, oddly, delivered and
    # reviewed before; o1's second review comes at that very moment.
    orders = [order("o1", bought="01-01 00:00", arrived="01-05 00:00"), order("o2", "canceled", "01-02 00:00", "01-09 23:59", "01-08 00:00"),
              order("o3", bought="01-10 00:00"), order("o4", bought="01-10 00:00", arrived="01-03 00:00")]
    items = [item("o1", 1, "a", "1.00"), item("o1", 2, "a", "1.00"), item("o2", 1, "a", "1.00"), item("o3", 1, "a", "1.00"),
             item("o3", 2, "b", "1.00"), item("o4", 1, "a", "1.00"), item("gone", 1, "a", "1.00")]
    reviews = [("r1", "o1", 5, None, None, t("01-06 00:00"), None), ("r1", "o1", 5, None, None, t("01-06 00:00"), None),
               ("r2", "o1", 1, None, None, t("01-10 00:00"), None), ("r3", "o2", None, None, None, t("01-06 00:00"), None),
               ("r4", "o2", 2, None, None, None, None), ("r5", "o4", 4, None, None, t("01-04 00:00"), None)]
    got = sellers.seller_record_at_purchase(spark.createDataFrame(orders, SCHEMAS["purchases"]), spark.createDataFrame(items, SCHEMAS["order_items"]),
                                            spark.createDataFrame(reviews, STG_REVIEWS))
    assert sorted(map(tuple, got.collect())) == [
        ("o1", "a", 0, 0, 0, 0, None), ("o2", "a", 1, 0, 0, 0, None), ("o3", "a", 2, 3, 1, 3, Decimal("4.67")),
        ("o3", "b", 0, 0, 0, 0, None), ("o4", "a", 2, 2, 1, 2, Decimal("5.00"))]


def test_seller_record_equals_looking_back_from_every_sale(spark, sf001):
    m = Models(spark, sf001)
    orders = {r.order_id: r for r in m.stg_orders.collect()}
    scores = defaultdict(list)
    for r in m.stg_reviews.where("review_score IS NOT NULL AND review_creation_date IS NOT NULL").collect():
        scores[r.order_id].append((r.review_creation_date, r.review_score))
    owned = defaultdict(set)
    for r in m.stg_items.select("order_id", "seller_id").collect():
        if r.order_id in orders:
            owned[r.seller_id].add(r.order_id)
    rows = {(r.order_id, r.seller_id): tuple(r)[2:] for r in jobs.seller_record_at_purchase(spark, sf001).collect()}
    assert set(rows) == {(o, s) for s, os in owned.items() for o in os}
    for order_id, seller in random.Random(1).sample(sorted(rows), 300):
        at = orders[order_id].order_purchase_timestamp
        others = [orders[o] for o in owned[seller] if o != order_id]
        arrived = [o for o in others if o.order_delivered_customer_date and o.order_delivered_customer_date < at]
        late = [o for o in arrived if o.order_delivered_customer_date > o.order_estimated_delivery_date]
        known = [score for o in others for when, score in scores[o.order_id] if when < at]
        mean = (Decimal(sum(known)) / len(known)).quantize(Decimal("0.01"), ROUND_HALF_UP) if known else None
        assert rows[order_id, seller] == (sum(o.order_purchase_timestamp < at for o in others), len(arrived), len(late), len(known), mean)


def test_running_totals_cross_segments(spark):
    df = spark.createDataFrame([("a", n, n) for n in range(50)] + [("b", 7, 1)], "k string, n long, v long").repartition(3)
    got = running_totals(df, "k", F.floor(F.col("n") / 8), ["n"], ["v"]).collect()
    assert {(r.k, r.n): r.v for r in got} == {**{("a", n): n * (n + 1) // 2 for n in range(50)}, ("b", 7): 1}
