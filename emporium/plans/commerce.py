"""Sales, seller, category and payment analyses over the star schema and staging models.

Grand totals (a month's revenue, all delivered GMV) are taken either from a window over
already-aggregated rows whose count is bounded by a fixed list (categories, payment
methods) or from a scalar subquery, never by pairing rows with a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import mean, month_start, ratio
from emporium.operators import top_n_per_group
from emporium.plans.marts import delivered
from emporium.plans.schema import shape

TOP_PRODUCTS_PER_MONTH = ("metric_month date, rank_in_month int, product_id string, "
                          "product_category_name_english string, revenue decimal(28,2), items_sold bigint")
TOP_SELLERS_OVERALL = ("seller_rank int, seller_id string, seller_city string, seller_state string, "
                       "gmv decimal(29,2), items_sold bigint, orders_count bigint, active_months bigint, "
                       "gmv_share decimal(10,4)")
SELLER_MONTHLY_PERFORMANCE = ("seller_id string, metric_month date, items_sold bigint, orders_count bigint, "
                              "revenue decimal(28,2), freight_total decimal(28,2), on_time_rate decimal(10,4), "
                              "avg_review_score decimal(20,2)")
CATEGORY_MONTHLY_SALES = ("metric_month date, product_category_name_english string, items_sold bigint, "
                          "orders_count bigint, revenue decimal(28,2), revenue_share decimal(10,4)")
SELLER_CHURN_MONTHLY = ("metric_month date, active_sellers bigint, new_sellers bigint, "
                        "retained_sellers bigint, churned_sellers bigint")
CATEGORY_PAIR_COOCCURRENCE = "category_a string, category_b string, orders_count bigint, lift decimal(20,4)"
ORDER_STATUS_FUNNEL = ("metric_month date, total_orders bigint, delivered bigint, shipped bigint, "
                       "canceled bigint, unavailable bigint, invoiced bigint, processing bigint, "
                       "created bigint, approved bigint, other_status bigint")
PAYMENT_METHOD_MIX = ("metric_month date, payment_type string, payment_rows bigint, orders_count bigint, "
                      "amount decimal(28,2), amount_share decimal(10,4), avg_installments decimal(20,2)")
INSTALLMENT_PROFILE = ("payment_installments int, payment_rows bigint, amount decimal(28,2), "
                       "avg_amount decimal(20,2), row_share decimal(10,4)")
CANCELLATION_BY_PAYMENT_TYPE = ("payment_type string, orders_count bigint, canceled_count bigint, "
                                "unavailable_count bigint, cancellation_rate decimal(10,4)")
PAYMENT_ITEM_RECONCILIATION = ("order_id string, order_status string, order_total_value decimal(29,2), "
                               "order_payment_value decimal(28,2), difference decimal(30,2), reason string")
MOM_REVENUE_GROWTH = ("metric_month date, total_revenue_gmv decimal(38,2), prev_month_gmv decimal(38,2), "
                      "gmv_growth decimal(10,4), total_order_volume bigint, prev_month_orders bigint")
DAILY_ORDERS_CALENDAR = ("date_key int, date_day date, day_name string, is_weekend boolean, "
                         "orders_count bigint, delivered_orders bigint, gmv decimal(38,2)")
ROLLING_28DAY_GMV = ("order_day date, daily_gmv decimal(38,2), daily_orders bigint, gmv_28d decimal(38,2), "
                     "orders_28d bigint")
SELLER_CATEGORY_MIX = ("seller_id string, metric_month date, product_category_name_english string, items_sold bigint, "
                       "revenue decimal(28,2), revenue_share decimal(10,4), is_main_category boolean")
PURCHASE_WEEKDAY_HOUR_MATRIX = "day_of_week int, hour_of_day int, orders_count bigint, share_of_week decimal(12,6)"

# Statuses reported in their own column of the funnel; anything else is "other".
FUNNEL_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created",
                   "approved"]


def delivered_items(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Item rows of delivered orders with the purchase month attached."""
    orders = delivered(stg_orders).select("order_id", "order_purchase_timestamp")
    return (stg_items.join(orders, on="order_id", how="inner")
            .withColumn("metric_month", month_start("order_purchase_timestamp")))


def top_products_per_month(stg_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame,
                           n: int = 10) -> DataFrame:
    """The ``n`` products with the most delivered item revenue in each month."""
    sales = (delivered_items(stg_items, stg_orders).where(F.col("product_id").isNotNull())
             .groupBy("metric_month", "product_id")
             .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items_sold")))
    top = top_n_per_group(sales, "metric_month",
                          [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], n,
                          rank_col="rank_in_month")
    categories = (stg_products.groupBy("product_id")
                  .agg(F.min("product_category_name_english").alias("product_category_name_english")))
    out = top.join(categories, on="product_id", how="left")
    return shape(out, TOP_PRODUCTS_PER_MONTH).orderBy("metric_month", "rank_in_month")


def top_sellers_overall(stg_items: DataFrame, stg_orders: DataFrame, stg_sellers: DataFrame,
                        n: int = 20) -> DataFrame:
    """The ``n`` sellers with the largest delivered GMV (price plus freight) over the whole period.

    The ranking is a global top-k (``orderBy`` then ``limit``), which Spark runs as a
    per-partition top-k followed by a merge of ``n`` rows per partition.
    """
    items = delivered_items(stg_items, stg_orders)
    total_gmv = items.select(F.sum("price") + F.sum("freight_value")).scalar()
    sellers = (items.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
               .agg((F.sum("price") + F.sum("freight_value")).alias("gmv"),
                    F.count(F.lit(1)).alias("items_sold"),
                    F.countDistinct("order_id").alias("orders_count"),
                    F.countDistinct("metric_month").alias("active_months")))
    top = sellers.orderBy(F.col("gmv").desc_nulls_last(), F.col("seller_id").asc()).limit(n)
    ranked = top.withColumn(
        "seller_rank",
        F.row_number().over(Window.orderBy(F.col("gmv").desc_nulls_last(), F.col("seller_id").asc())))
    out = (ranked.join(stg_sellers.select("seller_id", "seller_city", "seller_state"), on="seller_id",
                       how="left")
           .withColumn("gmv_share", ratio("gmv", total_gmv, 4)))
    return shape(out, TOP_SELLERS_OVERALL).orderBy("seller_rank")


def seller_monthly_performance(fct_order_items: DataFrame, int_orders_enriched: DataFrame) -> DataFrame:
    """Per seller and month: delivered items, orders, revenue, freight, on-time share, review.

    Items are first reduced to one row per seller, month and order (hashing on all three
    spreads a seller with a large share of items over many tasks); the order's on-time
    flag and latest score are then joined per order, and the rows rolled up per seller
    and month with partial aggregation.
    """
    items = delivered(fct_order_items).withColumn("metric_month", month_start("order_purchase_timestamp"))
    per_order = (items.groupBy("seller_id", "metric_month", "order_id")
                 .agg(F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue"),
                      F.sum("freight_value").alias("_freight")))
    outcome = int_orders_enriched.select("order_id", "is_on_time", "review_score")
    joined = per_order.join(outcome, on="order_id", how="left")
    out = joined.groupBy("seller_id", "metric_month").agg(
        F.sum("_items").alias("items_sold"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("_revenue").alias("revenue"),
        F.sum("_freight").alias("freight_total"),
        ratio(F.count_if(F.coalesce("is_on_time", F.lit(False))), F.count(F.lit(1)), 4).alias("on_time_rate"),
        mean("review_score", 2).alias("avg_review_score"))
    return shape(out, SELLER_MONTHLY_PERFORMANCE)


def category_monthly_sales(fct_order_items: DataFrame) -> DataFrame:
    """Per English category and month: items, orders, revenue and share of the month's revenue.

    The month total comes from a window over the month's category rows, at most one per
    category plus one for untranslated products.
    """
    items = delivered(fct_order_items).withColumn("metric_month", month_start("order_purchase_timestamp"))
    cats = items.groupBy("metric_month", "product_category_name_english").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.countDistinct("order_id").alias("orders_count"),
        F.sum("price").alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("metric_month"))
    out = cats.withColumn("revenue_share", ratio("revenue", month_total, 4))
    return shape(out, CATEGORY_MONTHLY_SALES)


def seller_churn_monthly(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per month from the first to the last active month: active, new, retained and lost sellers.

    Built from the distinct (month, seller) activity set with equi-joins on the month:
    retained sellers match their activity one month earlier, churned ones are last
    month's actives that did not return.
    """
    active = (delivered_items(stg_items, stg_orders).where(F.col("seller_id").isNotNull())
              .select("metric_month", "seller_id").distinct())
    first = active.groupBy("seller_id").agg(F.min("metric_month").alias("metric_month"))
    previous = active.select(F.add_months("metric_month", 1).alias("metric_month"), "seller_id")
    retained = active.join(previous, on=["metric_month", "seller_id"], how="inner")
    bounds = active.agg(F.min("metric_month").alias("lo"), F.max("metric_month").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("metric_month"))
    counts = [
        active.groupBy("metric_month").agg(F.count(F.lit(1)).alias("active_sellers")),
        first.groupBy("metric_month").agg(F.count(F.lit(1)).alias("new_sellers")),
        retained.groupBy("metric_month").agg(F.count(F.lit(1)).alias("retained_sellers")),
        previous.groupBy("metric_month").agg(F.count(F.lit(1)).alias("previous_active")),
    ]
    out = months
    for c in counts:
        out = out.join(c, on="metric_month", how="left")
    out = out.select(
        "metric_month",
        F.coalesce("active_sellers", F.lit(0)).alias("active_sellers"),
        F.coalesce("new_sellers", F.lit(0)).alias("new_sellers"),
        F.coalesce("retained_sellers", F.lit(0)).alias("retained_sellers"),
        (F.coalesce("previous_active", F.lit(0)) - F.coalesce("retained_sellers", F.lit(0)))
        .alias("churned_sellers"))
    return shape(out, SELLER_CHURN_MONTHLY).orderBy("metric_month")


def category_pair_cooccurrence(stg_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """How often two English categories are bought in the same order, with lift.

    Each order is reduced to its sorted set of distinct categories (at most the size of
    the fixed category list), and orders are then counted per distinct set.  Pairs are
    generated once per distinct set and weighted by its order count, so the pair work
    depends on how many different baskets exist, not on how many orders or item rows.
    """
    known = stg_items.join(stg_orders.select("order_id"), on="order_id", how="left_semi")
    cats = (known.join(stg_products.select("product_id", "product_category_name_english"),
                       on="product_id", how="inner")
            .where(F.col("product_category_name_english").isNotNull())
            .select("order_id", F.col("product_category_name_english").alias("category")).distinct())
    baskets = (cats.groupBy("order_id").agg(F.array_sort(F.collect_list("category")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    n_orders = baskets.select(F.sum("orders")).scalar()
    orders_with = (baskets.select(F.explode("basket").alias("category"), "orders")
                   .groupBy("category").agg(F.sum("orders").alias("n")))
    pairs_of = F.expr(
        "flatten(transform(sequence(0, size(basket) - 1), i -> "
        "transform(slice(basket, i + 2, size(basket)), b -> named_struct('a', basket[i], 'b', b))))")
    pairs = (baskets.where(F.size("basket") > 1)
             .select(F.explode(pairs_of).alias("p"), "orders")
             .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
             .agg(F.sum("orders").alias("orders_count")))
    out = (pairs
           .join(orders_with.select(F.col("category").alias("category_a"), F.col("n").alias("n_a")),
                 on="category_a", how="inner")
           .join(orders_with.select(F.col("category").alias("category_b"), F.col("n").alias("n_b")),
                 on="category_b", how="inner"))
    def product(a, b):
        return a.cast("decimal(16,0)") * b.cast("decimal(16,0)")

    # Rounded once, half away from zero: whole ten-thousandths of the exact quotient.
    den = product(F.col("n_a"), F.col("n_b")) * 2
    num = product(F.col("orders_count"), n_orders) * 20000 + den / 2
    out = out.withColumn("lift", F.when(den != 0, F.floor((num - num % den) / den + F.lit(0.5)) / F.lit(10000).cast("decimal(5,0)")))
    return shape(out, CATEGORY_PAIR_COOCCURRENCE)


def order_status_funnel(stg_orders: DataFrame) -> DataFrame:
    """Per purchase month, orders per status as one wide row (exact, case-sensitive statuses)."""
    status = F.col("order_status")
    counts = [F.count_if(status == s).alias(s) for s in FUNNEL_STATUSES]
    known = F.coalesce(status.isin(*FUNNEL_STATUSES), F.lit(False))
    out = (stg_orders.groupBy(month_start("order_purchase_timestamp").alias("metric_month"))
           .agg(F.count(F.lit(1)).alias("total_orders"), *counts,
                F.count_if(~known).alias("other_status")))
    return shape(out, ORDER_STATUS_FUNNEL).orderBy("metric_month")


def payment_method_mix(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per month and payment method: rows, orders, amount, share of the month's amount, installments."""
    pays = stg_payments.join(stg_orders.select("order_id", "order_purchase_timestamp"), on="order_id",
                             how="inner")
    mix = pays.groupBy(month_start("order_purchase_timestamp").alias("metric_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.countDistinct("order_id").alias("orders_count"),
        F.sum("payment_value").alias("amount"),
        mean("payment_installments", 2).alias("avg_installments"))
    month_total = F.sum("amount").over(Window.partitionBy("metric_month"))
    return shape(mix.withColumn("amount_share", ratio("amount", month_total, 4)), PAYMENT_METHOD_MIX)


def installment_profile(stg_payments: DataFrame) -> DataFrame:
    """Credit-card payments per number of installments: rows, amount, average and row share."""
    cards = stg_payments.where(F.col("payment_type") == "credit_card")
    total_rows = cards.select(F.count(F.lit(1))).scalar()
    out = cards.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum("payment_value").alias("amount"))
    out = (out.withColumn("avg_amount", ratio("amount", "payment_rows", 2))
              .withColumn("row_share", ratio("payment_rows", total_rows, 4)))
    return shape(out, INSTALLMENT_PROFILE)


def cancellation_by_payment_type(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Cancellation and unavailability of orders per payment method used (no payment: NULL)."""
    methods = stg_payments.select("order_id", "payment_type").distinct()
    status = F.col("order_status")
    # An order sent twice is one order, with every status that its rows have.
    orders = stg_orders.groupBy("order_id").agg(F.max(status == "canceled").alias("canceled"),
                                                F.max(status == "unavailable").alias("unavailable"))
    known = F.col("order_id").isNotNull()
    out = orders.join(methods, on="order_id", how="left").groupBy("payment_type").agg(
        F.count("order_id").alias("orders_count"),
        F.count_if(known & F.col("canceled")).alias("canceled_count"),
        F.count_if(known & F.col("unavailable")).alias("unavailable_count"))
    out = out.withColumn("cancellation_rate", ratio("canceled_count", "orders_count", 4))
    return shape(out, CANCELLATION_BY_PAYMENT_TYPE)


def payment_item_reconciliation(fct_orders: DataFrame) -> DataFrame:
    """Orders whose payments differ from item price plus freight, with the likely reason."""
    diff = fct_orders.where(F.col("order_payment_value") != F.col("order_total_value"))
    reason = (F.when(F.col("payment_types_count") == 0, F.lit("no_payment"))
              .when(F.col("order_items_count") == 0, F.lit("no_items"))
              .otherwise(F.lit("mismatch")))
    out = diff.select("order_id", "order_status", "order_total_value", "order_payment_value",
                      (F.col("order_payment_value") - F.col("order_total_value")).alias("difference"),
                      reason.alias("reason"))
    return shape(out, PAYMENT_ITEM_RECONCILIATION)


def mom_revenue_growth(agg_executive: DataFrame) -> DataFrame:
    """Month-over-month change of delivered GMV and order volume (previous calendar month)."""
    prev = agg_executive.select(F.add_months("metric_month", 1).alias("metric_month"),
                                F.col("total_revenue_gmv").alias("prev_month_gmv"),
                                F.col("total_order_volume").alias("prev_month_orders"))
    out = agg_executive.join(prev, on="metric_month", how="left").withColumn(
        "gmv_growth", ratio(F.col("total_revenue_gmv") - F.col("prev_month_gmv"), "prev_month_gmv", 4))
    return shape(out, MOM_REVENUE_GROWTH).orderBy("metric_month")


def daily_orders_calendar(dim_dates: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Every calendar day with its orders and delivered GMV (zero when there were none)."""
    is_delivered = F.col("order_status") == "delivered"
    daily = fct_orders.groupBy(F.col("order_date_key").alias("date_key")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if(is_delivered).alias("delivered_orders"),
        F.sum(F.when(is_delivered, F.col("order_total_value"))).alias("gmv"))
    out = dim_dates.join(daily, on="date_key", how="left").select(
        "date_key", "date_day", "day_name", "is_weekend",
        F.coalesce("orders_count", F.lit(0)).alias("orders_count"),
        F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"),
        F.coalesce("gmv", F.lit(0)).alias("gmv"))
    return shape(out, DAILY_ORDERS_CALENDAR).orderBy("date_key")


def rolling_28day_gmv(fct_orders: DataFrame, window_days: int = 28) -> DataFrame:
    """Daily delivered GMV and its trailing ``window_days`` sum, every day from first to last.

    The trailing sums are computed without an ordered window: each day's totals are
    copied forward to the ``window_days`` days they count toward and summed per target
    day, which is a plain distributed aggregate.
    """
    daily = (delivered(fct_orders).groupBy(F.to_date("order_purchase_timestamp").alias("order_day"))
             .agg(F.sum("order_total_value").alias("daily_gmv"), F.count(F.lit(1)).alias("daily_orders")))
    bounds = daily.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_day"))
    spread = (daily.select(F.explode(F.sequence(F.col("order_day"),
                                                F.date_add("order_day", window_days - 1))).alias("order_day"),
                           "daily_gmv", "daily_orders")
              .groupBy("order_day").agg(F.sum("daily_gmv").alias("gmv_28d"),
                                        F.sum("daily_orders").alias("orders_28d")))
    out = (days.join(daily, on="order_day", how="left").join(spread, on="order_day", how="left")
           .select("order_day",
                   F.coalesce("daily_gmv", F.lit(0)).alias("daily_gmv"),
                   F.coalesce("daily_orders", F.lit(0)).alias("daily_orders"),
                   F.coalesce("gmv_28d", F.lit(0)).alias("gmv_28d"),
                   F.coalesce("orders_28d", F.lit(0)).alias("orders_28d")))
    return shape(out, ROLLING_28DAY_GMV).orderBy("order_day")


def purchase_weekday_hour_matrix(stg_orders: DataFrame) -> DataFrame:
    """Order counts by weekday (0 Sunday) and hour of purchase, with share of all orders."""
    ts = F.col("order_purchase_timestamp")
    orders = stg_orders.where(ts.isNotNull())
    total = orders.select(F.count(F.lit(1))).scalar()
    out = (orders.groupBy((F.dayofweek(ts) - 1).alias("day_of_week"), F.hour(ts).alias("hour_of_day"))
           .agg(F.count(F.lit(1)).alias("orders_count"))
           .withColumn("share_of_week", ratio("orders_count", total, 6)))
    return shape(out, PURCHASE_WEEKDAY_HOUR_MATRIX).orderBy("day_of_week", "hour_of_day")


def seller_category_mix(fct_order_items: DataFrame) -> DataFrame:
    """Per seller and month: delivered revenue by English category and the seller's main category.

    The main category has the largest revenue in the seller's month (ties to the smallest
    name; untranslated products form a NULL category that can be main).  Shares are of
    the seller's month revenue.  Rows are reduced to one per seller, month and category
    before the per-seller-month window, whose partitions hold at most one row per
    category of the fixed list.
    """
    items = delivered(fct_order_items).withColumn("metric_month", month_start("order_purchase_timestamp"))
    cats = items.groupBy("seller_id", "metric_month", "product_category_name_english").agg(
        F.count(F.lit(1)).alias("items_sold"), F.sum("price").alias("revenue"))
    seller_month = Window.partitionBy("seller_id", "metric_month")
    best = Window.partitionBy("seller_id", "metric_month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_category_name_english").asc_nulls_first())
    out = (cats.withColumn("revenue_share", ratio("revenue", F.sum("revenue").over(seller_month), 4))
           .withColumn("is_main_category", F.row_number().over(best) == 1))
    return shape(out, SELLER_CATEGORY_MIX)
