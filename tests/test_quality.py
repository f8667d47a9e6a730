import datetime as dt
from decimal import Decimal

from emporium.plans import quality
from emporium.plans.models import Models


def test_unique_and_not_null_on_small_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    assert quality.check_not_null(df, "k").count() == 2


def test_row_checks_catch_planted_faults(spark):
    reviews = spark.createDataFrame([("r0", 0), ("r1", 1), ("r5", 5), ("r6", 6), ("rn", None)],
                                    "review_id string, review_score int")
    assert sorted(r.review_id for r in quality.check_review_scores(reviews).collect()) == ["r0", "r6", "rn"]

    t = dt.datetime(2017, 1, 1)
    orders = spark.createDataFrame(
        [("late", t + dt.timedelta(seconds=1), t, True), ("equal", t, t, True), ("null", None, t, True),
         ("honest", t + dt.timedelta(days=1), t, False)],
        "order_id string, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, is_on_time boolean")
    assert [r.order_id for r in quality.check_on_time_flag(orders).collect()] == ["late"]

    people = spark.createDataFrame([("a", 1, True), ("b", 2, True), ("c", 2, False), ("d", 0, True)],
                                   "customer_unique_id string, total_orders bigint, is_repeat_buyer boolean")
    assert sorted(r.customer_unique_id for r in quality.check_repeat_buyers(people).collect()) == ["a", "d"]

    m = dt.date(2017, 1, 1)
    rates = spark.createDataFrame([(m, Decimal("-0.0001")), (m, Decimal("1.0001")), (m, Decimal("0")),
                                   (m, Decimal("1")), (m, None)], "metric_month date, v decimal(10,4)")
    for fn, col in [(quality.check_perfect_order_rate, "perfect_order_rate"),
                    (quality.check_on_time_rate, "on_time_delivery_rate")]:
        assert fn(rates.withColumnRenamed("v", col)).count() == 2
    scores = spark.createDataFrame([(m, Decimal("0.99")), (m, Decimal("5.01")), (m, Decimal("1")),
                                    (m, Decimal("5")), (m, None)],
                                   "metric_month date, customer_satisfaction_score decimal(20,2)")
    assert quality.check_satisfaction_score(scores).count() == 2


def test_quality_report_runs_all_51_tests(spark, sf001):
    report = quality.quality_report(Models(spark, sf001).get).collect()
    assert len(report) == 51
    assert len({(r.model, r.check_name, r.column_name) for r in report}) == 51
    assert sum(r.check_name == "unique" for r in report) == 18
    assert sum(r.check_name == "not_null" for r in report) == 27
    by = {(r.model, r.check_name, r.column_name): r for r in report}
    # The raw reviews carry a NULL and out-of-range scores; both tests must see them.
    assert by[("stg_reviews", "not_null", "review_score")].failures >= 1
    assert by[("stg_reviews", "check_review_scores", "review_score")].passed is False
    assert by[("fct_orders", "unique", "order_id")].passed is True


def test_foreign_keys_and_item_key(spark, odd_dir):
    m = Models(spark, odd_dir)
    fk = {r.relationship: r for r in quality.check_foreign_keys(m).collect()}
    assert len(fk) == 8
    assert all(r.passed == (r.orphan_rows == 0) for r in fk.values())
    assert fk["items.order_id->orders"].orphan_rows > 0
    dup = quality.check_item_key_unique(m.fct_order_items).collect()
    assert dup and all(r.occurrences > 1 for r in dup)
