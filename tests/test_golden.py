import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from emporium import jobs
from emporium.plans import commerce, logistics
from emporium.plans.models import Models
from tests.golden import t, write_tables


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("golden")))
    return Models(spark, folder)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_customer_dimension(models):
    rows = by_key(models.dim_customers, "customer_unique_id")
    assert rows["u1"].customer_id == "c2" and rows["u1"].total_orders == 2
    assert rows["u1"].lifetime_value == Decimal("173.00") and rows["u1"].avg_order_value == Decimal("86.500000")
    assert rows["u1"].is_repeat_buyer is True
    assert (rows["u2"].total_orders, rows["u2"].lifetime_value) == (1, Decimal("36.00"))
    assert (rows["u3"].total_orders, rows["u3"].lifetime_value, rows["u3"].avg_order_value) == (1, 0, 0)
    assert rows["u4"].total_orders == 0 and rows["u4"].first_order_date is None
    assert rows["u4"].is_repeat_buyer is False


def test_order_fact(models):
    rows = by_key(models.fct_orders, "order_id")
    assert set(rows) == {"o1", "o2", "o3", "o4", "o6"}
    o1, o2, o3, o4, o6 = (rows[k] for k in ["o1", "o2", "o3", "o4", "o6"])
    assert (o1.order_total_value, o1.primary_payment_type, o1.approval_time_hours, o1.processing_time_hours,
            o1.shipping_time_hours, o1.delivery_time_days, o1.review_score, o1.is_on_time,
            o1.is_perfect_order) == (Decimal("165.00"), "credit_card", 1, 22, 95, 5, 5, True, True)
    assert (o2.order_total_value, o2.primary_payment_type, o2.approval_time_hours, o2.processing_time_hours,
            o2.shipping_time_hours, o2.delivery_time_days, o2.review_score, o2.is_on_time) == \
        (Decimal("8.00"), "boleto", 35, -3, 175, 9, 4, False)
    assert o3.primary_payment_type is None and o3.approval_time_hours is None and not o3.is_on_time
    assert o4.order_total_value == 0 and o4.review_score == 1 and o4.is_canceled
    assert (o6.approval_time_hours, o6.processing_time_hours, o6.shipping_time_hours, o6.delivery_time_days,
            o6.review_score, o6.is_on_time, o6.is_perfect_order) == (0, 24, 134, 7, None, True, False)
    assert o1.order_date_key == 20170110 and o1.customer_key is not None


def test_item_fact_keeps_orders_without_customer(models):
    rows = models.fct_order_items.collect()
    assert len(rows) == 5
    o5 = [r for r in rows if r.order_id == "o5"][0]
    assert o5.product_key is None and o5.seller_key is None
    zero = [r for r in rows if r.order_id == "o2"][0]
    assert zero.freight_ratio == 0 and zero.total_value == Decimal("8.00")
    volumes = sorted((r.product_id, r.product_volume_cm3) for r in models.dim_products.collect())
    assert volumes == [("p1", 300), ("p2", None), ("p3", 1)]


def test_executive_mart(models):
    rows = [tuple(r) for r in models.agg_executive.collect()]
    assert rows == [
        (dt.date(2017, 1, 1), Decimal("201.00"), 2, Decimal("100.50"), Decimal("0.5000"), 2),
        (dt.date(2017, 2, 1), Decimal("8.00"), 1, Decimal("8.00"), Decimal("0.0000"), 1),
        (dt.date(2017, 4, 1), Decimal("0.00"), 1, Decimal("0.00"), Decimal("0.0000"), 1),
    ]


def test_operations_mart(models):
    rows = [tuple(r) for r in models.agg_operations.collect()]
    assert rows == [
        (dt.date(2017, 1, 1), 2, Decimal("0.5000"), Decimal("5.00"), Decimal("0.1167"), Decimal("22.00")),
        (dt.date(2017, 2, 1), 1, Decimal("0.0000"), Decimal("9.00"), None, Decimal("-3.00")),
        (dt.date(2017, 4, 1), 1, Decimal("1.0000"), Decimal("7.00"), None, Decimal("24.00")),
    ]


def test_commercial_mart(models):
    rows = [tuple(r) for r in models.agg_commercial.collect()]
    assert rows == [
        (dt.date(2017, 1, 1), 3, 1, 2, 4, 4, Decimal("0.5000")),
        (dt.date(2017, 2, 1), 1, 1, 1, 1, 1, Decimal("0.0000")),
    ]


def test_cx_mart(models):
    rows = [tuple(r) for r in models.agg_cx.collect()]
    d = Decimal
    assert rows == [
        (dt.date(2017, 1, 1), 2, d("5.00"), d("0.0000"), d("0.5000"), d("0.5000"), 1, 0, 2),
        (dt.date(2017, 2, 1), 1, d("4.00"), d("0.0000"), d("1.0000"), d("1.0000"), 0, 0, 1),
        (dt.date(2017, 3, 1), 1, d("1.00"), d("1.0000"), d("0.0000"), d("1.0000"), 0, 1, 1),
        (dt.date(2017, 4, 1), 1, None, d("0.0000"), d("0.0000"), d("0.0000"), 0, 0, 1),
    ]


def test_calendar(models):
    cal = models.dim_dates
    assert cal.count() == 1096
    first = cal.where("date_key = 20160103").first()
    assert (first.day_of_week, first.day_name, first.week_of_year, first.week_start_date, first.is_weekend) == \
        (0, "Sun", 53, dt.date(2015, 12, 28), True)
    last = cal.orderBy("date_key", ascending=False).first()
    assert last.date_day == dt.date(2018, 12, 31) and last.week_of_year == 1 and last.year_number == 2018


def test_lead_time_by_category(models):
    rows = logistics.seller_lead_time_by_category(models.stg_items, models.stg_orders, models.stg_products).collect()
    assert {(r[0].month, *r[1:]) for r in rows} == {
        (1, "books", 1, Decimal("0.92")), (1, None, 3, Decimal("0.96")), (2, "books", 1, Decimal("-0.13"))}


def test_late_delivery_causes(models):
    rows = logistics.late_delivery_causes(models.stg_orders, models.int_order_items).collect()
    assert [(r[0].month, *r[1:]) for r in rows] == [(1, 3, 0, 0, 0, 0), (2, 1, 1, 0, 1, 0), (4, 1, 0, 0, 0, 0)]


def test_payment_method_mix(models):
    rows = commerce.payment_method_mix(models.stg_payments, models.stg_orders).collect()
    d = Decimal
    assert {(r[0].month, *r[1:]) for r in rows} == {
        (1, "credit_card", 1, 1, d("82.50"), d("0.5000"), d("3.00")), (1, "voucher", 1, 1, d("82.50"), d("0.5000"), d("1.00")),
        (2, "voucher", 2, 1, d("5.00"), d("0.6250"), d("1.00")), (2, "boleto", 1, 1, d("3.00"), d("0.3750"), d("1.00"))}


def test_installment_profile(models):
    rows = commerce.installment_profile(models.stg_payments).collect()
    assert [tuple(r) for r in rows] == [(3, 1, Decimal("82.50"), Decimal("82.50"), Decimal("1.0000"))]


def test_revenue_growth_needs_the_month_before(models):
    rows = commerce.mom_revenue_growth(models.agg_executive).collect()
    assert {(r[0].month, *r[1:]) for r in rows} == {
        (1, Decimal("201.00"), None, None, 2, None), (2, Decimal("8.00"), Decimal("201.00"), Decimal("-0.9602"), 1, 2),
        (4, Decimal("0.00"), None, None, 1, None)}


def test_top_sellers(models):
    rows = commerce.top_sellers_overall(models.stg_items, models.stg_orders, models.stg_sellers).collect()
    assert sorted(map(tuple, rows)) == [
        (1, "s1", "alpha", "SP", Decimal("118.00"), 2, 2, 2, Decimal("0.5108")),
        (2, "s2", "beta", "RJ", Decimal("91.00"), 2, 2, 1, Decimal("0.3939")),
        (3, "s9", None, None, Decimal("22.00"), 1, 1, 1, Decimal("0.0952"))]


D = Decimal


def found(df):
    return {tuple(r) for r in df.collect()}


def by_month(df, column):
    """Rows with the month's number in place of its first day."""
    return {tuple(r[c].month if c == column else r[c] for c in df.columns) for r in df.collect()}


def test_dimensions(models):
    key = lambda text: hashlib.md5(text.encode()).hexdigest()
    assert found(models.dim_sellers) == {(key("s1"), "s1", "02001", "alpha", "SP"), (key("s2"), "s2", "02002", "beta", "RJ")}
    assert found(models.dim_products) == {
        (key("p1"), "p1", "livros", "books", None, None, None, None, 10, 2, 15, 300),
        (key("p2"), "p2", "outros", None, None, None, None, None, 5, 5, None, None),
        (key("p3"), "p3", None, None, None, None, None, None, 1, 1, 1, 1)}
    assert found(logistics.product_size_by_category(models.dim_products)) == {
        ("books", 1, None, D("300.00"), 0, None), (None, 2, None, D("1.00"), 1, None)}


def test_people_and_their_history(models):
    assert found(models.int_customers_deduplicated) == {
        ("u1", "c2", "01002", "beta", "SP"), ("u2", "c3", "01003", "gamma", "RJ"), ("u3", "c4", "01004", "delta", "RJ"),
        ("u4", "c5", "01005", "alpha", "MG"), ("u5", "c6", "01006", "beta", "MG")}
    assert found(models.int_customer_order_history) == {
        ("u1", t("01-10 10:59"), t("02-01 23:59"), 2, D("173.00"), D("86.5"), 22),
        ("u2", t("01-20 08:00"), t("01-20 08:00"), 1, D("36.00"), D("36"), 0),
        ("u3", t("03-05 12:00"), t("03-05 12:00"), 1, D("0"), D("0"), 0), ("u5", t("04-02 10:00"), t("04-02 10:00"), 1, D("0"), D("0"), 0)}


def test_basket_of_an_order(models):
    assert tuple(by_key(models.int_order_items, "order_id")["o1"])[1:] == (
        D("150.00"), D("15.00"), D("165.00"), 2, 2, 2, D("75"), D("7.5"), D("0.1"), t("01-12 00:00"), t("01-12 00:00"))


def test_states_and_lanes(models):
    assert by_month(logistics.state_delivery_performance(models.fct_orders, models.stg_customers), "metric_month") == {
        ("SP", 1, 1, D("1"), D("5"), 0), ("RJ", 1, 1, D("0"), None, 0), ("SP", 2, 1, D("0"), D("9"), 1), ("MG", 4, 1, D("1"), D("7"), 0)}
    assert by_month(logistics.customer_state_gmv_monthly(models.fct_orders, models.stg_customers), "metric_month") == {
        ("SP", 1, 1, D("165"), 1, D("165")), ("RJ", 1, 1, D("36"), 1, D("36")), ("SP", 2, 1, D("8"), 1, D("8")), ("MG", 4, 1, D("0"), 1, D("0"))}
    assert found(logistics.seller_state_flows(models.fct_order_items, models.stg_orders, models.stg_customers, models.int_orders_enriched)) == {
        ("SP", "SP", 2, 2, D("18"), D("9"), D("7")), ("RJ", "SP", 1, 1, D("5"), D("5"), D("5")),
        ("RJ", "RJ", 1, 1, D("6"), D("6"), None), (None, None, 1, 1, D("2"), D("2"), D("3"))}


def test_lateness_and_cancellation(models):
    # A delivery on the estimated day is not late, whatever the hour.
    assert found(logistics.lateness_vs_review_score(models.fct_orders)) == {("on_or_before", 3, 2, D("4.5"), D("0"))}
    assert {(r.payment_type, r.orders_count, r.canceled_count, r.unavailable_count, r.cancellation_rate)
            for r in commerce.cancellation_by_payment_type(models.stg_orders, models.stg_payments).collect()} == {
        ("credit_card", 1, 0, 0, D("0")), ("voucher", 2, 0, 0, D("0")), ("boleto", 1, 0, 0, D("0")), (None, 4, 1, 0, D("0.25"))}


def test_days_and_hours(models):
    days = [tuple(r) for r in commerce.daily_orders_calendar(models.dim_dates, models.fct_orders).collect()]
    assert len(days) == 1096 and [(r[0], *r[2:]) for r in days if r[4]] == [
        (20170110, "Tue", False, 1, 1, D("165")), (20170120, "Fri", False, 1, 1, D("36")), (20170201, "Wed", False, 1, 1, D("8")),
        (20170305, "Sun", True, 1, 0, D("0")), (20170402, "Sun", True, 1, 1, D("0"))]
    assert {(r.day_of_week, r.hour_of_day, r.orders_count, r.share_of_week)
            for r in commerce.purchase_weekday_hour_matrix(models.stg_orders).collect()} == {
        (day, hour, 1, D("0.166667")) for day, hour in [(2, 10), (3, 23), (5, 8), (0, 12), (3, 9), (0, 10)]}
    streamed = jobs.stream_daily_orders(models.spark, models.raw.source_dir)
    assert [(r[0].month, r[0].day, *r[1:]) for r in streamed.collect()] == [
        (1, 10, 1, 1, D("165")), (1, 20, 1, 1, D("36")), (1, 25, 1, 1, D("22")), (2, 1, 1, 1, D("8")), (3, 5, 1, 0, D("0")), (4, 2, 1, 1, D("0"))]


def test_top_products(models):
    rows = commerce.top_products_per_month(models.stg_items, models.stg_orders, models.stg_products).collect()
    assert [(r.metric_month.month, r.rank_in_month, r.product_id, r.revenue, r.items_sold, r.product_category_name_english) for r in rows] == [
        (1, 1, "p1", D("100"), 1, "books"), (1, 2, "p2", D("50"), 1, None), (1, 3, "p3", D("30"), 1, None), (1, 4, "p9", D("20"), 1, None),
        (2, 1, "p1", D("0"), 1, "books")]
