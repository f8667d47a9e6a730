"""Data-quality checks.

Each check maps a model to a DataFrame of offending rows and passes when that is empty.
``quality_report`` runs the project's 51 tests and returns one row per test; it is a
single Spark job: not-NULL tests of a model share one aggregate, each uniqueness test is
one grouped count, and the rows are combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.plans.schema import shape

CHECK_UNIQUE = "value string, occurrences bigint"
CHECK_ITEM_KEY_UNIQUE = "order_id string, order_item_id int, occurrences bigint"
CHECK_FOREIGN_KEYS = "relationship string, orphan_rows bigint, orphan_keys bigint, passed boolean"
QUALITY_REPORT = "model string, check_name string, column_name string, failures bigint, passed boolean"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` that occurs in more than one row, with its count."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.cast(T.StringType()).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row of ``df`` whose ``column`` is NULL, all columns unchanged."""
    return df.where(F.col(column).isNull())


def _outside(column: str, low: float, high: float) -> Column:
    c = F.col(column)
    return (c < low) | (c > high)


# Row-level failure predicates of the six project checks (a NULL predicate passes).
def review_score_invalid() -> Column:
    s = F.col("review_score")
    return s.isNull() | (s < 1) | (s > 5)


def on_time_but_late() -> Column:
    return F.col("is_on_time") & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))


def repeat_without_orders() -> Column:
    return F.col("is_repeat_buyer") & (F.col("total_orders") <= 1)


def check_review_scores(stg_reviews: DataFrame) -> DataFrame:
    """Reviews whose integer score is NULL or outside 1 to 5."""
    return stg_reviews.where(review_score_invalid()).select("review_id", "review_score")


def check_on_time_flag(fct_orders: DataFrame) -> DataFrame:
    """Orders flagged on time yet delivered strictly after the estimate."""
    return (fct_orders.where(on_time_but_late())
            .select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date", "is_on_time"))


def check_repeat_buyers(dim_customers: DataFrame) -> DataFrame:
    """People flagged as repeat buyers with at most one order."""
    return dim_customers.where(repeat_without_orders()).select("customer_unique_id", "total_orders", "is_repeat_buyer")


def check_perfect_order_rate(agg_executive: DataFrame) -> DataFrame:
    """Months whose perfect-order rate lies outside 0 to 1 (NULL passes)."""
    return agg_executive.where(_outside("perfect_order_rate", 0, 1)).select("metric_month", "perfect_order_rate")


def check_on_time_rate(agg_operations: DataFrame) -> DataFrame:
    """Months whose on-time delivery rate lies outside 0 to 1 (NULL passes)."""
    return (agg_operations.where(_outside("on_time_delivery_rate", 0, 1))
            .select("metric_month", "on_time_delivery_rate"))


def check_satisfaction_score(agg_cx: DataFrame) -> DataFrame:
    """Months whose average review score lies outside 1 to 5 (NULL passes)."""
    return (agg_cx.where(_outside("customer_satisfaction_score", 1, 5))
            .select("metric_month", "customer_satisfaction_score"))


def check_item_key_unique(fct_order_items: DataFrame) -> DataFrame:
    """(order_id, order_item_id) pairs, both non-NULL, that identify more than one item row."""
    return shape(
        fct_order_items.where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
        .groupBy("order_id", "order_item_id").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1),
        CHECK_ITEM_KEY_UNIQUE)


def _orphans(name: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    # Counting rows per key first keeps a key with many rows out of the join.
    keys = (child.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull())
            .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull())
    orphans = keys.join(parents, on="_k", how="left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys")).select(
        F.lit(name).alias("relationship"), "orphan_rows", "orphan_keys",
        (F.col("orphan_rows") == 0).alias("passed"))


def check_foreign_keys(models) -> DataFrame:
    """Dangling references between sources, facts and dimensions; one row per relationship."""
    m = models
    parts = [
        _orphans("orders.customer_id->customers", m.get("stg_orders"), "customer_id",
                 m.get("stg_customers"), "customer_id"),
        _orphans("items.order_id->orders", m.get("stg_items"), "order_id", m.get("stg_orders"), "order_id"),
        _orphans("items.product_id->products", m.get("stg_items"), "product_id",
                 m.raw.products, "product_id"),
        _orphans("items.seller_id->sellers", m.get("stg_items"), "seller_id", m.get("stg_sellers"), "seller_id"),
        _orphans("payments.order_id->orders", m.get("stg_payments"), "order_id", m.get("stg_orders"), "order_id"),
        _orphans("reviews.order_id->orders", m.get("stg_reviews"), "order_id", m.get("stg_orders"), "order_id"),
        _orphans("fct_orders.order_date_key->dim_dates", m.get("fct_orders"), "order_date_key",
                 m.get("dim_dates"), "date_key"),
        _orphans("fct_order_items.product_key->dim_products", m.get("fct_order_items"), "product_key",
                 m.get("dim_products"), "product_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return shape(out, CHECK_FOREIGN_KEYS)


# The project's declared tests: model -> columns that must be unique and not NULL,
# and model -> columns that must only be not NULL.
UNIQUE_AND_NOT_NULL: dict[str, list[str]] = {
    "stg_customers": ["customer_id"],
    "stg_orders": ["order_id"],
    "stg_sellers": ["seller_id"],
    "stg_products": ["product_id"],
    "int_order_payments": ["order_id"],
    "int_order_items": ["order_id"],
    "int_orders_enriched": ["order_id"],
    "int_customers_deduplicated": ["customer_unique_id"],
    "int_customer_order_history": ["customer_unique_id"],
    "dim_customers": ["customer_key"],
    "dim_products": ["product_key"],
    "dim_sellers": ["seller_key"],
    "dim_dates": ["date_key"],
    "fct_orders": ["order_id"],
    "agg_executive": ["metric_month"],
    "agg_operations": ["metric_month"],
    "agg_commercial": ["metric_month"],
    "agg_cx": ["metric_month"],
}
NOT_NULL_ONLY: dict[str, list[str]] = {
    "stg_customers": ["customer_unique_id"],
    "stg_items": ["order_id", "order_item_id"],
    "stg_payments": ["order_id"],
    "stg_reviews": ["review_id", "review_score"],
    "int_orders_enriched": ["customer_id"],
    "fct_order_items": ["order_id", "order_item_id"],
}
# The six row-level checks: name -> (model, column reported, failure predicate).
CUSTOM_CHECKS: dict[str, tuple[str, str, Callable[[], Column]]] = {
    "check_review_scores": ("stg_reviews", "review_score", review_score_invalid),
    "check_on_time_flag": ("fct_orders", "is_on_time", on_time_but_late),
    "check_repeat_buyers": ("dim_customers", "is_repeat_buyer", repeat_without_orders),
    "check_perfect_order_rate": ("agg_executive", "perfect_order_rate", lambda: _outside("perfect_order_rate", 0, 1)),
    "check_on_time_rate": ("agg_operations", "on_time_delivery_rate",
                           lambda: _outside("on_time_delivery_rate", 0, 1)),
    "check_satisfaction_score": ("agg_cx", "customer_satisfaction_score",
                                 lambda: _outside("customer_satisfaction_score", 1, 5)),
}


def _model_tests(model: str, df: DataFrame) -> DataFrame:
    """All tests of one model in a single aggregate, one output row per test.

    A model with a uniqueness test is grouped once by that column; the group sizes give
    the duplicated values, and the not-NULL and row-level failure counts ride along as
    per-group conditional counts that are summed afterwards.
    """
    unique = UNIQUE_AND_NOT_NULL.get(model, [])
    not_null = unique + NOT_NULL_ONLY.get(model, [])
    custom = [(name, col, pred) for name, (m, col, pred) in CUSTOM_CHECKS.items() if m == model]
    tests: list[tuple[str, str]] = [("unique", c) for c in unique] + [("not_null", c) for c in not_null]
    tests += [(name, col) for name, col, _ in custom]

    counts = {f"nn_{c}": F.count_if(F.col(c).isNull()) for c in not_null}
    counts.update({f"ck_{name}": F.count_if(pred()) for name, _, pred in custom})
    if unique:
        key = unique[0]
        grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *[v.alias(k) for k, v in counts.items()])
        totals = grouped.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias(f"uq_{key}"),
            *[F.sum(k).alias(k) for k in counts])
    else:
        totals = df.agg(*[v.alias(k) for k, v in counts.items()])
    names = {("unique", c): f"uq_{c}" for c in unique}
    names.update({("not_null", c): f"nn_{c}" for c in not_null})
    names.update({(name, col): f"ck_{name}" for name, col, _ in custom})
    rows = F.explode(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"),
                 F.coalesce(F.col(names[(check, col)]), F.lit(0)).cast("bigint").alias("failures"))
        for check, col in tests]))
    return totals.select(rows.alias("r")).select(F.lit(model).alias("model"), "r.*")


def quality_report(tables: Mapping[str, DataFrame] | Callable[[str], DataFrame]) -> DataFrame:
    """Run all 51 tests over the given models; one row per test, failing tests included.

    ``tables`` maps model names to DataFrames (stored tables after a build, or lazily
    built models).  Each model is read by one aggregate that evaluates all of its tests.
    """
    get = tables if callable(tables) else tables.__getitem__
    models = list(dict.fromkeys([*UNIQUE_AND_NOT_NULL, *NOT_NULL_ONLY,
                                 *[m for m, _, _ in CUSTOM_CHECKS.values()]]))
    parts = [_model_tests(model, get(model)) for model in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return shape(out.withColumn("passed", F.col("failures") == 0), QUALITY_REPORT)
