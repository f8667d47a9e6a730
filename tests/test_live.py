"""Merging batches into stored models against building them from all rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.plans.live import BATCHED, STORED, LiveModels, incremental_build, split_at
from emporium.plans.marts import monthly_kpi_scorecard
from emporium.plans.models import Models
from emporium.sources import SCHEMAS, RawTables
from tests.golden import ORDERS, REVIEWS, money, t, write_tables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def check(live, source_dir, spark):
    models = Models(spark, source_dir)
    for name in STORED:
        assert same_rows(live.tables[name].read(), models.get(name)), name


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_merged_tables_equal_a_full_build(spark, folder, scratch_dir, request):
    source = request.getfixturevalue(folder)
    live = LiveModels(spark, source, scratch_dir)
    first, later = split_at(RawTables(spark, source), dt.datetime(2018, 3, 1))
    middle, last = ({name: df.filter((F.crc32("order_id") % 2 == half)) for name, df in later.items()} for half in (0, 1))
    live.load(first)
    live.merge(middle, 1)
    live.merge(last, 2)
    check(live, source, spark)
    before = {name: table.folders() for name, table in live.tables.items()}
    live.merge(last, 2)
    assert {name: table.folders() for name, table in live.tables.items()} == before


def test_a_late_review_and_a_new_repeat_buyer_change_earlier_months(spark, tmp_path):
    # Made up: u2 orders for the second time in June; the review of o6 comes in May.
    source = write_tables(spark, str(tmp_path / "raw"))
    new = {"purchases": [("o7", "c7", "delivered", t("06-02 10:00"), None, None, t("06-09 00:00"), t("06-10 00:00"))],
           "order_items": [("o7", 1, "p1", "s1", t("06-03 00:00"), money("10.00"), money("1.00"))], "payments": [],
           "reviews": [("r9", "o6", "5", None, None, t("05-18 00:00"), None)]}
    shoppers = [("c7", "u2", "01003", "gamma", "RJ")]
    spark.createDataFrame(shoppers, SCHEMAS["shoppers"]).write.mode("append").parquet(f"{source}/shoppers.parquet")
    raw = RawTables(spark, source)
    live = LiveModels(spark, source, str(tmp_path / "live"))
    live.load({name: raw[name] for name in BATCHED})
    card = lambda: {str(r.metric_month)[:7]: r for r in live.tables["agg_cx"].read().collect()}
    before = card()
    facts = live.tables["fct_orders"].folders()
    live.merge({name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in new.items()}, 1)
    after = card()
    assert live.tables["fct_orders"].folders()[:-1] == facts
    # January has two orders with a customer, of u1 (a repeat buyer) and u2.
    assert (float(before["2017-01"].repeat_buyer_rate), float(after["2017-01"].repeat_buyer_rate)) == (0.5, 1.0)
    assert (before["2017-04"].five_star_reviews, after["2017-04"].five_star_reviews) == (0, 1)
    assert before["2017-02"] == after["2017-02"] and "2017-06" not in before and after["2017-06"].total_orders == 1

    for name, rows in new.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{source}/{name}.parquet")
    check(live, source, spark)
    assert len(ORDERS) == 6 and len(REVIEWS) == 5


def test_job_reports_the_scorecard_of_all_rows(spark, sf001):
    found = incremental_build(spark, sf001)
    m = Models(spark, sf001)
    whole = monthly_kpi_scorecard(m.agg_executive, m.agg_operations, m.agg_commercial, m.agg_cx)
    assert same_rows(found.drop("reviewed_orders"), whole)
    assert found.agg(F.sum("reviewed_orders")).first()[0] == m.fct_orders.filter("review_id IS NOT NULL").count()
    assert spark.newSession().table("live_facts.fct_orders").count() == m.fct_orders.count()
