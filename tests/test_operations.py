"""Address history, backlog, recruitment gaps, demand, complaint terms and quarantine: hand-worked rows and plain Python."""

import datetime as dt
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.operators import number_runs
from emporium.plans import customers, demand, logistics, reviews
from emporium.plans.models import Models
from emporium.plans.quarantine import judge, quarantine_sources
from emporium.plans.staging import STG_REVIEWS
from emporium.sources import SCHEMAS, read_source
from tests.golden import money, t


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


# ---- address history ---------------------------------------------------------------------
def test_a_return_to_an_old_address_opens_a_new_version(spark):
    # Made up: u1 moves from A to B and back; the third order lost its zip's leading zero.
    orders = [("o1", "c1", "01-01 10:00"), ("o2", "c2", "01-01 09:00"), ("o3", "c3", "02-01 00:00"), ("o4", "c4", "02-01 00:00"),
              ("o5", "c5", "03-01 00:00"), ("o6", "c6", "01-05 00:00"), ("o7", "gone", "01-05 00:00")]
    records = [("c1", "u1", "01001", "x", "SP"), ("c2", "u1", "1001", "y", "SP"), ("c3", "u1", "02000", "x", "SP"),
               ("c4", "u1", "02000", "x", "RJ"), ("c5", "u1", "01001", "x", "SP"), ("c6", "u2", "01001", "x", "SP"),
               ("c8", "u3", "01001", "x", "SP")]
    got = customers.customer_address_history(
        spark.createDataFrame([(o, c, t(when)) for o, c, when in orders],
                              "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame(records, SCHEMAS["shoppers"]))
    assert found(got) == [
        ("u1", 1, "01001", "SP", t("01-01 09:00"), t("02-01 00:00"), 2), ("u1", 2, "02000", "SP", t("02-01 00:00"), t("02-01 00:00"), 1),
        ("u1", 3, "02000", "RJ", t("02-01 00:00"), t("03-01 00:00"), 1), ("u1", 4, "01001", "SP", t("03-01 00:00"), None, 1),
        ("u2", 1, "01001", "SP", t("01-05 00:00"), None, 1)]


def test_runs_are_numbered_like_in_one_pass(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), n, rng.choice(["x", "y", None])) for n in range(300)]
    want, last = {}, {}
    for key, n, value in rows:
        number, before = last.get(key, (0, "none"))
        last[key] = (number + (value != before), value)
        want[n] = last[key][0]
    df = spark.createDataFrame(rows, "k string, n long, v string").repartition(5)
    got = number_runs(df, "k", F.floor(F.col("n") / 20), ["n"], F.col("v"))
    assert {r.n: r.version for r in got.collect()} == want


# ---- backlog -----------------------------------------------------------------------------
def test_backlog_by_hand(spark):
    # Made up: o1 waits two days and travels two; o2 is overdue from the 4th on and never arrives; the rest never count.
    rows = [("o1", "c", "delivered", t("01-01 23:00"), None, t("01-03 01:00"), t("01-05 01:00"), t("01-09 00:00")),
            ("o2", "c", "shipped", t("01-02 00:00"), None, t("01-01 00:00"), None, t("01-04 00:00")),
            ("o3", "c", "canceled", t("01-01 00:00"), None, None, None, t("01-04 00:00")),
            ("o4", "c", "delivered", t("01-01 00:00"), None, None, None, t("01-04 00:00")),
            ("o5", "c", "delivered", t("01-06 08:00"), None, None, t("01-06 20:00"), t("01-04 00:00"))]
    got = logistics.order_backlog_daily(spark.createDataFrame(rows, SCHEMAS["purchases"]))
    day = lambda n: dt.date(2017, 1, n)
    assert [tuple(r) for r in got.collect()] == [
        (day(1), 1, 0, 1, 0), (day(2), 2, 1, 1, 0), (day(3), 2, 2, 0, 0), (day(4), 2, 2, 0, 1), (day(5), 1, 1, 0, 1), (day(6), 1, 1, 0, 1)]
    assert logistics.order_backlog_daily(spark.createDataFrame([], SCHEMAS["purchases"])).count() == 0


def test_backlog_equals_counting_every_day(spark, sf001):
    orders = [tuple(x and x.date() if isinstance(x, dt.datetime) else x for x in r) for r in read_source(spark, sf001, "purchases").collect()]
    orders = [o for o in orders if o[2] not in ("canceled", "unavailable") and not (o[2] == "delivered" and o[6] is None)]
    rows = jobs.order_backlog_daily(spark, sf001).collect()
    for row in rows[::60]:
        day = row.backlog_day
        still = [o for o in orders if o[3] <= day and (o[6] is None or o[6] > day)]
        moving = sum(o[5] is not None and o[5] <= day for o in still)
        assert tuple(row)[1:] == (len(still), moving, len(still) - moving, sum(o[7] <= day for o in still))
    assert [r.backlog_day for r in rows] == [rows[0].backlog_day + dt.timedelta(days=n) for n in range(len(rows))]


# ---- recruitment gaps --------------------------------------------------------------------
def km(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in point) for point in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_gaps_equal_brute_force_without_pairing_all_customers_and_sellers(spark, sf001):
    m = Models(spark, sf001)
    items = (logistics.item_distances(m.stg_items, m.stg_orders, m.stg_customers, m.stg_sellers,
                                      logistics.zip_prefix_centroids(m.raw.geolocation))
             .join(m.raw.products.select("product_id", "product_category_name"), "product_id")
             .where("distance_km IS NOT NULL AND product_category_name IS NOT NULL").collect())
    sellers, groups = defaultdict(set), defaultdict(list)
    for r in items:
        sellers[r.product_category_name].add((r.s_lat, r.s_lng))
    for r in items:
        nearest = min(km((r.c_lat, r.c_lng), s) for s in sellers[r.product_category_name])
        groups[r.customer_state, r.product_category_name].append((r.distance_km, nearest))
    got = jobs.seller_recruitment_gaps(spark, sf001)
    assert "CartesianProduct" not in got._jdf.queryExecution().toString()
    rows = got.collect()
    assert len(rows) == len(groups)
    for r in rows:
        group = groups[r.customer_state, r.product_category_name]
        assert r.items_count == len(group) and r.avg_nearest_km <= r.avg_distance_km
        for mean, values in ((r.avg_distance_km, [d for d, _ in group]), (r.avg_nearest_km, [n for _, n in group])):
            assert float(mean) == pytest.approx(sum(values) / len(group), abs=0.00501)


# ---- demand ------------------------------------------------------------------------------
def test_forecast_follows_the_past_alone(spark):
    monday = dt.date(2018, 9, 3)
    week = lambda n: monday + dt.timedelta(weeks=n)
    rows = [("steady", week(-n), 10) for n in range(1, 60)] + [("rising", week(-n), 60 - n) for n in range(1, 60)]
    rows += [(None, week(-1), 2), ("steady", week(0), 7), ("new", week(1), 5)]
    schema = "category string, week_start date, items long"

    def forecasts(rows):
        got = demand.category_demand_forecast(spark.createDataFrame(rows, schema), monday).collect()
        return {(r[0], r.week_start): r for r in got}

    first = forecasts(rows)
    assert len(first) == 3 * 8 and min(r.forecast_items for r in first.values()) >= 0
    assert first["steady", week(0)].actual_items == 7 and first[None, week(0)].actual_items == 0
    for n in range(8):
        assert first["steady", week(n)].forecast_items == pytest.approx(10)
    assert 55 < first["rising", week(0)].forecast_items < first["rising", week(7)].forecast_items < 68
    later = forecasts(rows + [("rising", week(2), 900)])
    assert {k: r.forecast_items for k, r in later.items()} == {k: r.forecast_items for k, r in first.items()}


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    m = Models(spark, str(data_root / "sf0.1"))
    weekly = demand.weekly_demand(m.stg_items, m.stg_orders, m.stg_products)
    last = {r.category: r["items"] for r in weekly.where("week_start = '2018-08-27'").collect()}
    rows = demand.category_demand_forecast(weekly).collect()
    error = sum(abs(r.forecast_items - r.actual_items) for r in rows)
    assert sum(r.actual_items for r in rows) >= 2000
    assert error <= 0.8 * sum(abs(last.get(r.product_category_name_english, 0) - r.actual_items) for r in rows)


# ---- complaint terms ---------------------------------------------------------------------
def test_terms_by_hand(spark):
    # Made up reviews; r1 is sent twice.
    rows = [("r1", "o1", 1, "Péssimo!", "PESSIMO péssimo produto", None, None)] * 2 + [
        ("r2", "o2", 5, None, "produto2bom", None, None), ("r3", "o3", 2, "ruim", None, None, None), ("r4", "o4", 1, "!!", "123", None, None),
        ("r5", "o5", 0, "ruim", None, None, None), ("r6", "o6", 4, "bom", "", None, None)]
    got = reviews.review_complaint_terms(spark.createDataFrame(rows, STG_REVIEWS))
    # Two of the four reviews with words are low.
    assert {tuple(map(str, r)) for r in got.collect()} == {
        ("pessimo", "1", "1", "2.0000"), ("produto", "2", "1", "1.0000"), ("bom", "2", "0", "0.0000"), ("ruim", "1", "1", "2.0000")}
    happy = reviews.review_complaint_terms(spark.createDataFrame(rows[-1:], STG_REVIEWS)).collect()
    assert [tuple(r) for r in happy] == [("bom", 1, 0, None)]


def test_terms_equal_plain_counting(spark, odd_dir):
    staged = {tuple(r) for r in Models(spark, odd_dir).stg_reviews.where("review_score BETWEEN 1 AND 5").collect()}
    total, low = Counter(), Counter()
    for r in staged:
        words = {w for text in r[3:5] if text for w in re.findall(
            r"[^\W\d_]+", "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c)[0] != "M"))}
        for word in [*words, None] if words else []:
            total[word] += 1
            low[word] += r[2] <= 2
    want = {(w, n, low[w], (Decimal(low[w] * total[None]) / (n * low[None])).quantize(Decimal("0.0001"), ROUND_HALF_UP))
            for w, n in total.items() if w}
    assert {tuple(r) for r in jobs.review_complaint_terms(spark, odd_dir).collect()} == want


# ---- quarantine --------------------------------------------------------------------------
def test_reasons_by_hand(spark):
    purchases = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    scores = [("r1", "o1", "5"), ("r1", "o1", "5"), ("r1", "o1", "5"), ("r2", "o1", "five"), ("r3", "o1", None), ("r4", "o2", "0.4"),
              ("r5", "o2", "0.5"), ("r6", "o9", "bad"), ("r6", "o9", "bad"), ("r7", "o2", "5.5"), ("r8", "o2", "9" * 60)]
    rows = spark.createDataFrame([(*r, None, None, None, None) for r in scores], SCHEMAS["reviews"])
    assert Counter((r.review_id, r.outcome) for r in judge(rows, purchases, with_score=True).collect()) == {
        ("r1", "accepted"): 1, ("r1", "repeat"): 2, ("r2", "bad_score"): 1, ("r3", "bad_score"): 1, ("r4", "bad_score"): 1,
        ("r5", "accepted"): 1, ("r6", "unknown_order"): 1, ("r6", "repeat"): 1, ("r7", "bad_score"): 1, ("r8", "bad_score"): 1}
    paid = spark.createDataFrame([("o1", 1, "voucher", 1, money("5"))] * 25_001, SCHEMAS["payments"])
    assert Counter(r.outcome for r in judge(paid, purchases).select("outcome").collect()) == {"accepted": 1, "repeat": 25_000}


def test_clean_tables_hold_the_raw_rows_and_pass_again(spark, odd_dir, scratch_dir):
    report = {(r.source_name, r.outcome): r.row_count for r in quarantine_sources(spark, odd_dir, scratch_dir).collect()}
    purchases = read_source(spark, odd_dir, "purchases")
    for name in ("order_items", "payments", "reviews"):
        raw, clean = read_source(spark, odd_dir, name), spark.table(f"clean.{name}")
        assert raw.count() == sum(n for (source, _), n in report.items() if source == name)
        assert clean.columns == raw.columns and clean.exceptAll(raw).count() == 0
        assert {r.outcome for r in judge(clean, purchases, name == "reviews").collect()} == {"accepted"}
        rejected = spark.table(f"quarantine.{name}")
        assert rejected.drop("reason").unionByName(clean).exceptAll(raw).count() == 0 and rejected.columns == [*raw.columns, "reason"]
