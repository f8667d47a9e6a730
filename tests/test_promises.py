"""Promised delivery dates: hand-worked rows, the promised share and independence of later events."""

import datetime as dt

from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans import promises
from emporium.plans.models import Models
from tests.golden import t

LANES = ("order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
         "order_estimated_delivery_date timestamp_ntz, customer_state string, seller_state string")
CUTOFF = dt.datetime(2017, 6, 1)


def test_promises_by_hand(spark):
    # Made up: SP to SP takes 1 to 10 days, RJ to SP 21 to 30; one slow and one young order teach nothing.
    past = [(f"{s}{n}", t("01-01 23:00"), t("01-01 01:00") + dt.timedelta(days=n + slow), t("02-01 00:00"), "SP", s)
            for s, slow in (("SP", 0), ("RJ", 20)) for n in range(1, 11)]
    past += [("slow", t("01-01 00:00"), t("06-01 00:00"), t("02-01 00:00"), "SP", "SP"), ("young", t("05-01 00:00"), t("05-02 00:00"), t("06-01 00:00"), "SP", "SP")]
    new = [(o, t("06-01 00:00"), None, t("07-01 00:00"), c, s) for o, c, s in
           [("near", "SP", "SP"), ("both", "SP", "SP"), ("both", "SP", "RJ"), ("rare", "SP", "MG"), ("none", "SP", None), ("far", "AM", "SP"), ("lost", None, None)]]
    lanes = spark.createDataFrame(past + new, LANES)
    model = promises.learn_promises(lanes, CUTOFF, min_deliveries=10)
    assert {(r.customer_state, r.seller_state): r.promised_days for r in model.collect()} == {
        ("SP", "SP"): 9, ("SP", "RJ"): 29, ("SP", None): 28, (None, None): 28}
    got = {r.order_id: (r.promised_date - dt.date(2017, 6, 1)).days for r in promises.promise_dates(lanes, model, CUTOFF).collect()}
    assert got == {"near": 9, "both": 29, "rare": 28, "none": 28, "far": 28, "lost": 28}
    unlearned = promises.promise_dates(lanes, promises.learn_promises(lanes.limit(0), CUTOFF), CUTOFF)
    assert {r.promised_date for r in unlearned.collect()} == {dt.date(2017, 7, 1)}


def test_promises_are_kept_and_earlier_than_the_estimates(spark, data_root):
    source = str(data_root / "sf0.1")
    rows = (jobs.delivery_promise_model(spark, source).join(Models(spark, source).stg_orders, "order_id")
            .where("order_status = 'delivered' AND delivered_date IS NOT NULL")
            .select("delivered_date", "promised_date", F.to_date("order_estimated_delivery_date").alias("estimate")).collect())

    def cost(column):
        late = [(r.delivered_date - r[column]).days for r in rows]
        return sum(9 * d if d > 0 else -d for d in late)

    assert 0.85 <= sum(r.delivered_date <= r.promised_date for r in rows) / len(rows) <= 0.95
    assert cost("promised_date") <= 0.8 * cost("estimate")


def test_later_deliveries_change_no_promise(spark, sf001):
    m = Models(spark, sf001)
    late = F.col("order_delivered_customer_date") >= F.lit(promises.PROMISE_FROM.isoformat(sep=" ")).cast("timestamp_ntz")
    blind = m.stg_orders.withColumn("order_delivered_customer_date", F.when(~late, F.col("order_delivered_customer_date")))

    def promised(orders):
        lanes = promises.with_lanes(orders, m.stg_customers, m.stg_items, m.stg_sellers)
        return {r.order_id: r.promised_date for r in promises.promise_dates(lanes, promises.learn_promises(lanes)).collect()}

    assert promised(blind) == promised(m.stg_orders)
