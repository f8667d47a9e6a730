import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from emporium.plans import predictive
from emporium.plans.models import Models
from tests.test_plans import physical


def auc(df, label, prob):
    ev = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol="y")
    return ev.evaluate(df.withColumn("y", F.col(label).cast("double")))


@pytest.fixture(scope="module")
def big(spark, data_root):
    return Models(spark, str(data_root / "sf0.1"))


def test_low_review_model_on_held_out_orders(spark, big, scratch_dir):
    out = predictive.review_score_predictor(big.fct_orders, big.stg_customers, f"{scratch_dir}/m").cache()
    assert out.where(~F.substring("order_id", -1, 1).isin("0", "1")).count() == 0
    assert out.where((F.col("low_probability") < 0) | (F.col("low_probability") > 1)).count() == 0
    if min(out.where("actual_low").count(), out.where("not actual_low").count()) >= 100:
        assert auc(out, "actual_low", "low_probability") >= 0.65
    assert predictive.PipelineModel.load(f"{scratch_dir}/m") is not None


def test_late_delivery_model_on_held_out_orders(spark, big, scratch_dir):
    out = predictive.late_delivery_risk_model(big.stg_orders, big.stg_customers, big.stg_items, big.stg_sellers,
                                              f"{scratch_dir}/m").cache()
    assert out.where(~F.substring("order_id", -1, 1).isin("0", "1")).count() == 0
    if min(out.where("actual_late").count(), out.where("not actual_late").count()) >= 100:
        assert auc(out, "actual_late", "late_probability") >= 0.60


def test_segments_assign_nearest_centre(spark, sf001, scratch_dir):
    import numpy as np

    m = Models(spark, sf001)
    path = f"{scratch_dir}/kmeans"
    seg = predictive.customer_segments_kmeans(m.fct_orders, k=4, model_path=path)
    rows = seg.collect()
    assert len(rows) == m.dim_customers.where("total_orders > 0").count()
    assert {r.segment for r in rows} <= set(range(4))

    model = predictive.PipelineModel.load(path)
    scaler, kmeans = model.stages[1], model.stages[2]
    mean, std = np.array(scaler.mean.toArray()), np.array(scaler.std.toArray())
    centres = np.array([c for c in kmeans.clusterCenters()])
    reviews = {c: np.mean([getattr(r, c) for r in rows if getattr(r, c) is not None])
               for c in ("avg_review_score", "low_review_share")}
    x = np.array([[float(r.recency_days), float(r.frequency), float(r.monetary or 0),
                   *[mean if getattr(r, c) is None else getattr(r, c) for c, mean in reviews.items()],
                   float(r.avg_review_score is None)] for r in rows])
    z = (x - mean) / np.where(std == 0, 1.0, std)
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == np.array([r.segment for r in rows])).mean() > 0.999


def test_repeat_propensity_labels_and_held_out_people(spark, sf001, scratch_dir):
    import datetime as dt

    m = Models(spark, sf001)
    # Reviews and deliveries come after the first order, so the model must do without them.
    known = m.fct_orders.drop("review_score", "has_good_review", "is_on_time", "is_delivered", "is_perfect_order",
                              "delivery_time_days", "order_delivered_customer_date", "order_status")
    out = predictive.repeat_purchase_propensity(known, f"{scratch_dir}/m").collect()
    assert out and all(r.customer_unique_id[-1] in "01" for r in out)
    assert all(0.0 <= r.repeat_probability <= 1.0 for r in out)
    orders = m.fct_orders.select("customer_unique_id", "order_id", "order_purchase_timestamp").toPandas()
    by_person = {p: sorted(zip(g.order_purchase_timestamp, g.order_id)) for p, g in orders.groupby("customer_unique_id")}
    for r in out:
        history = by_person[r.customer_unique_id]
        first_ts, first_id = history[0]
        assert first_id == r.first_order_id
        later = [t for t, o in history[1:] if (t.date() - first_ts.date()) <= dt.timedelta(days=180)]
        assert bool(later) == r.actual_repeat


def test_facts_are_computed_once_for_segments(spark, sf001):
    assert "FileScan" not in physical(predictive.customer_features(Models(spark, sf001).fct_orders))


def test_facts_are_computed_once_for_repeat_buyers(spark, sf001, monkeypatch):
    found = []

    def scored(examples, *_):
        found.append(physical(examples))
        return examples.selectExpr("customer_unique_id", "repeat AS actual_repeat", "0D AS probability")

    monkeypatch.setattr(predictive, "_fit_and_score", scored)
    predictive.repeat_purchase_propensity(Models(spark, sf001).fct_orders)
    assert "FileScan" not in found[0]
