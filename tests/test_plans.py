"""Physical-plan checks: the jobs stay JVM-side and never pair rows without a key."""

import pytest

from emporium import jobs
from emporium.plans.models import Models


def planned(spark, source, name):
    """The plan of a model itself where the job stores the model, else of the job."""
    models = Models(spark, source)
    return getattr(models, name) if hasattr(type(models), name) else getattr(jobs, name)(spark, source)


PYTHON_FREE = [
    "agg_executive", "agg_operations", "agg_commercial", "agg_cx", "monthly_kpi_scorecard", "fct_orders",
    "fct_order_items", "dim_customers", "check_foreign_keys", "seller_monthly_performance", "category_monthly_sales",
    "customer_cohort_retention", "top_sellers_overall", "rolling_28day_gmv", "seller_churn_monthly",
    "category_pair_cooccurrence", "repeat_purchase_gaps", "zip_prefix_centroids", "seller_customer_distance",
    "city_name_normalization", "payment_method_mix", "installment_profile", "purchase_weekday_hour_matrix",
    "approx_monthly_active_customers", "approx_delivery_time_quantiles", "duplicate_review_report",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PYTHON_FREE)
def test_no_python_and_no_keyless_joins(spark, sf001, name):
    plan = physical(planned(spark, sf001, name))
    for op in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert op not in plan, (name, op)


def test_delivered_filter_and_columns_reach_the_scan(spark, sf001):
    plan = physical(planned(spark, sf001, "agg_executive"))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan
    scan = [line for line in plan.splitlines() if "purchases.parquet" in line][0]
    assert "order_approved_at" not in scan


def test_latest_review_is_a_partial_aggregate(spark, sf001):
    plan = physical(jobs.int_orders_enriched(spark, sf001))
    assert "partial_max" in plan
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["agg_executive", "agg_cx", "fct_orders"])
def test_review_text_is_not_read_for_facts(spark, sf001, name):
    assert "review_comment" not in physical(planned(spark, sf001, name)).replace("AS review_comment", "")


def joins(df) -> list[str]:
    """The joins of the optimised plan, the last one first."""
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]


@pytest.mark.parametrize("name", ["fct_orders", "int_customer_order_history"])
def test_customers_are_looked_up_while_orders_are_narrow(spark, sf001, name):
    assert "order_id" in joins(planned(spark, sf001, name))[0]


def test_hashed_keys_do_not_travel_for_customer_experience(spark, sf001):
    assert "customer_key" not in physical(planned(spark, sf001, "agg_cx"))


def test_items_are_not_regrouped_for_commercial_counts(spark, sf001):
    exchanges = [line for line in physical(planned(spark, sf001, "agg_commercial")).splitlines() if "Exchange hashpartitioning(" in line]
    assert not [line for line in exchanges if "seller_id" in line and "product_id" in line and "seller_city" in line and "gid" not in line]


def test_payments_move_once(spark, sf001):
    assert physical(Models(spark, sf001).int_order_payments).count("Exchange hashpartitioning(") == 1


@pytest.mark.parametrize("name", ["fct_orders", "fct_order_items", "dim_customers"])
def test_ids_travel_packed(spark, sf001, name):
    assert "unhex(" in physical(planned(spark, sf001, name))
