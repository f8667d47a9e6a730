"""Delivery, geography, catalogue and review-timing analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import days_between, haversine_km, hours_between, mean, month_start, normalize_text_key, pad_zip, ratio, \
    seconds_between
from emporium.operators import nearest_km, open_periods
from emporium.plans.marts import delivered
from emporium.plans.schema import shape

ZIP_PREFIX_CENTROIDS = "zip_prefix string, points bigint, lat double, lng double, city string, state string"
SELLER_CUSTOMER_DISTANCE = ("order_id string, order_item_id int, seller_id string, customer_state string, "
                            "seller_state string, distance_km double, freight_value decimal(18,2), "
                            "delivery_time_days bigint")
SELLER_STATE_FLOWS = ("seller_state string, customer_state string, items_count bigint, orders_count bigint, "
                      "freight_total decimal(28,2), avg_freight decimal(20,2), avg_delivery_time_days decimal(20,2)")
STATE_DELIVERY_PERFORMANCE = ("customer_state string, metric_month date, delivered_orders bigint, "
                              "on_time_rate decimal(10,4), avg_delivery_time_days decimal(20,2), late_orders bigint")
DELIVERY_ESTIMATE_ACCURACY = "days_early int, orders_count bigint, cumulative_share decimal(12,6)"
LATENESS_VS_REVIEW_SCORE = ("delay_bucket string, orders_count bigint, reviewed_orders bigint, "
                            "avg_review_score decimal(20,2), one_star_share decimal(10,4)")
PRODUCT_SIZE_BY_CATEGORY = ("product_category_name_english string, products_count bigint, "
                            "avg_weight_g decimal(20,2), avg_volume_cm3 decimal(30,2), missing_dimensions bigint, "
                            "max_weight_g int")
REVIEW_RESPONSE_TIMES = ("review_month date, reviews_count bigint, answered_count bigint, "
                         "avg_response_hours decimal(20,2), max_response_hours decimal(20,2)")
DUPLICATE_REVIEW_REPORT = ("review_id string, row_count bigint, orders_count bigint, distinct_scores bigint, "
                           "identical_rows boolean")

SELLER_REVIEW_EXPOSURE = ("seller_id string, delivered_orders bigint, reviewed_orders bigint, one_star_orders bigint, "
                          "one_star_share decimal(10,4), avg_review_score decimal(20,2), late_orders bigint")
FREIGHT_BY_DISTANCE_BAND = ("distance_band string, band_order int, items_count bigint, orders_count bigint, "
                            "avg_freight decimal(20,2), freight_per_kg decimal(20,4), "
                            "avg_delivery_time_days decimal(20,2)")

CUSTOMER_STATE_GMV_MONTHLY = ("customer_state string, metric_month date, delivered_orders bigint, "
                              "gmv decimal(38,2), buyers bigint, avg_order_value decimal(20,2)")

SELLER_LEAD_TIME_BY_CATEGORY = ("metric_month date, product_category_name_english string, orders_count bigint, "
                                "avg_lead_time_days decimal(20,2)")
LATE_DELIVERY_CAUSES = ("metric_month date, delivered_orders bigint, late_orders bigint, late_by_seller bigint, "
                        "late_by_carrier bigint, late_unknown bigint")

ORDER_BACKLOG_DAILY = ("backlog_day date, open_orders bigint, in_transit bigint, awaiting_handover bigint, "
                       "overdue_orders bigint")
SELLER_RECRUITMENT_GAPS = ("customer_state string, product_category_name string, items_count bigint, "
                           "avg_distance_km decimal(20,2), avg_nearest_km decimal(20,2)")

# Upper bounds (km, exclusive) of the shipping-distance bands, nearest first.
DISTANCE_BANDS = [(100, "0_100"), (500, "100_500"), (1000, "500_1000"), (2000, "1000_2000")]

# Bounding box of the country's territory; geolocation points outside it are discarded.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -30.0)


def _mode(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Most frequent ``value`` per ``key``; ties go to the smallest value."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias("_b"))
    return best.select(key, F.col("_b.v").alias(alias))


def zip_prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """One point per five-digit zip prefix: mean position, usual city and state.

    Exact repeated rows count once; points outside the country's bounding box are
    ignored.  The result has at most one row per possible prefix (100,000), which is the
    bound that makes it safe to broadcast in lookups.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = (geolocation.distinct()
              .where(lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE))
              .select(pad_zip("geolocation_zip_code_prefix").alias("zip_prefix"), lat.alias("lat"),
                      lng.alias("lng"), normalize_text_key("geolocation_city").alias("city"),
                      F.col("geolocation_state").alias("state")))
    centre = points.groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("points"), F.avg("lat").alias("lat"),
                                              F.avg("lng").alias("lng"))
    out = (centre.join(_mode(points, "zip_prefix", "city", "city"), on="zip_prefix", how="left")
           .join(_mode(points, "zip_prefix", "state", "state"), on="zip_prefix", how="left"))
    return shape(out, ZIP_PREFIX_CENTROIDS)


def seller_customer_distance(stg_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                             stg_sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per delivered item: great-circle distance from seller to customer zip centroid."""
    return shape(item_distances(stg_items, stg_orders, stg_customers, stg_sellers, centroids),
                 SELLER_CUSTOMER_DISTANCE)


def item_distances(stg_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                   stg_sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Delivered items with all their columns, both states and ``distance_km``.

    The centroid table is bounded by the number of possible zip prefixes, so it is
    broadcast to both lookups and the item rows are never shuffled for them.
    """
    orders = delivered(stg_orders).select(
        "order_id", "customer_id",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_time_days"))
    places = F.broadcast(centroids.select("zip_prefix", "lat", "lng"))
    items = (stg_items.join(orders, on="order_id", how="inner")
             .join(stg_customers.select("customer_id", pad_zip("customer_zip_code_prefix").alias("c_zip"),
                                        "customer_state"), on="customer_id", how="left")
             .join(stg_sellers.select("seller_id", pad_zip("seller_zip_code_prefix").alias("s_zip"),
                                      "seller_state"), on="seller_id", how="left")
             .join(places.select(F.col("zip_prefix").alias("c_zip"), F.col("lat").alias("c_lat"),
                                 F.col("lng").alias("c_lng")), on="c_zip", how="left")
             .join(places.select(F.col("zip_prefix").alias("s_zip"), F.col("lat").alias("s_lat"),
                                 F.col("lng").alias("s_lng")), on="s_zip", how="left"))
    return items.withColumn("distance_km", haversine_km("s_lat", "s_lng", "c_lat", "c_lng"))


def seller_state_flows(fct_order_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                       int_orders_enriched: DataFrame) -> DataFrame:
    """Shipping lanes: delivered items, orders, freight and delivery days per seller and customer state.

    Items are reduced to one row per lane and order first; the order's delivery days are
    attached per order, so the lane average runs over distinct orders.
    """
    customer_state = (stg_orders.select("order_id", "customer_id")
                      .join(stg_customers.select("customer_id", "customer_state"), on="customer_id", how="left")
                      .select("order_id", "customer_state"))
    items = delivered(fct_order_items).join(customer_state, on="order_id", how="left")
    per_order = (items.groupBy("seller_state", "customer_state", "order_id")
                 .agg(F.count(F.lit(1)).alias("_items"), F.sum("freight_value").alias("_freight")))
    per_order = per_order.join(int_orders_enriched.select("order_id", "delivery_time_days"), on="order_id",
                               how="left")
    out = per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("_items").alias("items_count"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("_freight").alias("freight_total"),
        mean("delivery_time_days", 2).alias("avg_delivery_time_days"))
    out = out.withColumn("avg_freight", ratio("freight_total", "items_count", 2))
    return shape(out, SELLER_STATE_FLOWS)


def state_delivery_performance(fct_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per customer state and month: delivered orders, on-time rate, delivery days, late orders."""
    orders = delivered(fct_orders).join(stg_customers.select("customer_id", "customer_state"),
                                        on="customer_id", how="left")
    rows = F.count(F.lit(1))
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    out = orders.groupBy("customer_state", month_start("order_purchase_timestamp").alias("metric_month")).agg(
        rows.alias("delivered_orders"),
        ratio(F.count_if("is_on_time"), rows, 4).alias("on_time_rate"),
        mean("delivery_time_days", 2).alias("avg_delivery_time_days"),
        F.count_if(late).alias("late_orders"))
    return shape(out, STATE_DELIVERY_PERFORMANCE)


def delivery_estimate_accuracy(stg_orders: DataFrame) -> DataFrame:
    """How many days before (positive) or after (negative) the estimate delivered orders arrive.

    The cumulative share runs over the distinct day values, a short list bounded by the
    spread of delivery delays, not by the number of orders.
    """
    delivered_at = F.col("order_delivered_customer_date")
    orders = delivered(stg_orders).where(delivered_at.isNotNull())
    counts = (orders.groupBy(F.datediff(F.to_date("order_estimated_delivery_date"),
                                        F.to_date(delivered_at)).alias("days_early"))
              .agg(F.count(F.lit(1)).alias("orders_count")))
    upto = Window.orderBy("days_early").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    out = counts.withColumn("cumulative_share",
                            ratio(F.sum("orders_count").over(upto), F.sum("orders_count").over(everything), 6))
    return shape(out, DELIVERY_ESTIMATE_ACCURACY).orderBy("days_early")


def lateness_vs_review_score(fct_orders: DataFrame) -> DataFrame:
    """Review scores of delivered orders bucketed by calendar days past the estimate."""
    delivered_at = F.col("order_delivered_customer_date")
    orders = delivered(fct_orders).where(delivered_at.isNotNull())
    delay = F.datediff(F.to_date(delivered_at), F.to_date("order_estimated_delivery_date"))
    bucket = (F.when(delay <= 0, "on_or_before").when(delay <= 3, "1_3").when(delay <= 7, "4_7")
              .when(delay <= 14, "8_14").otherwise("15_plus"))
    score = F.col("review_score")
    out = orders.groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count(score).alias("reviewed_orders"),
        mean(score, 2).alias("avg_review_score"),
        ratio(F.count_if(score == 1), F.count(score), 4).alias("one_star_share"))
    return shape(out, LATENESS_VS_REVIEW_SCORE)


def product_size_by_category(dim_products: DataFrame) -> DataFrame:
    """Catalogue profile per English category: products, mean weight and volume, gaps."""
    out = dim_products.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("products_count"),
        mean("product_weight_g", 2).alias("avg_weight_g"),
        ratio(F.sum("product_volume_cm3").cast("decimal(30,0)"), F.count("product_volume_cm3"), 2)
        .alias("avg_volume_cm3"),
        F.count_if(F.col("product_volume_cm3").isNull()).alias("missing_dimensions"),
        F.max("product_weight_g").alias("max_weight_g"))
    return shape(out, PRODUCT_SIZE_BY_CATEGORY)


def review_response_times(stg_reviews: DataFrame) -> DataFrame:
    """Per month of review creation: reviews, answers, mean and longest hours to answer."""
    created, answered = F.col("review_creation_date"), F.col("review_answer_timestamp")
    reviews = stg_reviews.where(created.isNotNull())
    seconds = F.when(answered.isNotNull(), seconds_between(created, answered))
    out = reviews.groupBy(month_start(created).alias("review_month")).agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.count(answered).alias("answered_count"),
        F.sum(seconds).alias("_sec"), F.count(seconds).alias("_n"), F.max(seconds).alias("_max"))
    out = (out.withColumn("avg_response_hours", F.when(F.col("_n") > 0, F.round(
                F.col("_sec") / (F.col("_n").cast("decimal(20,0)") * 3600), 2)))
              .withColumn("max_response_hours", F.round(F.col("_max") / 3600, 2)))
    return shape(out, REVIEW_RESPONSE_TIMES).orderBy("review_month")


def duplicate_review_report(stg_reviews: DataFrame) -> DataFrame:
    """Review ids used by more than one row, with how their rows differ.

    Repeated ids are found from the id column alone; only their rows are then compared.
    Rows are identical when the smallest and largest full row of the id are equal
    (NULLs equal), which needs no extra distinct count.
    """
    repeated = (stg_reviews.where(F.col("review_id").isNotNull()).groupBy("review_id").count()
                .where("count > 1").select("review_id"))
    whole = F.struct(*[F.col(c) for c in stg_reviews.columns])
    out = (stg_reviews.join(repeated, on="review_id", how="left_semi").groupBy("review_id")
           .agg(F.count(F.lit(1)).alias("row_count"),
                F.countDistinct("order_id").alias("orders_count"),
                F.countDistinct("review_score").alias("distinct_scores"),
                F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
           .withColumn("identical_rows", F.col("_lo").eqNullSafe(F.col("_hi"))))
    return shape(out, DUPLICATE_REVIEW_REPORT)



def seller_review_exposure(fct_order_items: DataFrame, int_orders_enriched: DataFrame) -> DataFrame:
    """Per seller: delivered orders, how many drew a one-star latest review, and lateness.

    A seller's orders are its distinct delivered orders; an order shared by several
    sellers counts for each of them.  Items are reduced to (seller, order) pairs first,
    so a seller with a large share of all items is spread over many tasks.
    """
    pairs = delivered(fct_order_items).select("seller_id", "order_id").distinct()
    outcome = int_orders_enriched.select(
        "order_id", "review_score",
        F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
        .alias("late"))
    score = F.col("review_score")
    out = (pairs.join(outcome, on="order_id", how="left").groupBy("seller_id")
           .agg(F.count(F.lit(1)).alias("delivered_orders"),
                F.count(score).alias("reviewed_orders"),
                F.count_if(score == 1).alias("one_star_orders"),
                ratio(F.count_if(score == 1), F.count(score), 4).alias("one_star_share"),
                mean(score, 2).alias("avg_review_score"),
                F.count_if("late").alias("late_orders")))
    return shape(out, SELLER_REVIEW_EXPOSURE)


def freight_by_distance_band(distances: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Freight per item and per kilogram of product weight by seller-to-customer distance band.

    ``distances`` is the per-item output of ``item_distances``; items without a distance are
    left out.  Weights come from the product dimension (a product listed under two
    translations is counted once).
    """
    weight = dim_products.groupBy("product_id").agg(F.max("product_weight_g").alias("w"))
    items = distances.where(F.col("distance_km").isNotNull()).join(weight, on="product_id", how="left")
    band = F.lit("2000_plus")
    order = F.lit(len(DISTANCE_BANDS))
    for i, (upper, label) in reversed(list(enumerate(DISTANCE_BANDS))):
        band = F.when(F.col("distance_km") < upper, F.lit(label)).otherwise(band)
        order = F.when(F.col("distance_km") < upper, F.lit(i)).otherwise(order)
    weighed = F.col("w").isNotNull()
    out = (items.groupBy(band.alias("distance_band"), order.alias("band_order"))
           .agg(F.count(F.lit(1)).alias("items_count"),
                F.countDistinct("order_id").alias("orders_count"),
                mean("freight_value", 2).alias("avg_freight"),
                F.sum(F.when(weighed, F.col("freight_value"))).alias("_f"),
                F.sum(F.when(weighed, F.col("w"))).alias("_w"),
                mean("delivery_time_days", 2).alias("avg_delivery_time_days"))
           .withColumn("freight_per_kg", ratio(F.col("_f") * 1000, "_w", 4)))
    return shape(out, FREIGHT_BY_DISTANCE_BAND).orderBy("band_order")


def customer_state_gmv_monthly(fct_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Delivered GMV, orders and distinct buyers per customer state and purchase month.

    The state is that of the order's own customer record (NULL forms a group).
    """
    orders = delivered(fct_orders).join(stg_customers.select("customer_id", "customer_state"),
                                        on="customer_id", how="left")
    gmv = F.sum("order_total_value")
    rows = F.count(F.lit(1))
    out = orders.groupBy("customer_state", month_start("order_purchase_timestamp").alias("metric_month")).agg(
        rows.alias("delivered_orders"), gmv.alias("gmv"),
        F.countDistinct("customer_unique_id").alias("buyers"),
        ratio(gmv, rows, 2).alias("avg_order_value"))
    return shape(out, CUSTOMER_STATE_GMV_MONTHLY)


def seller_lead_time_by_category(stg_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Days from approval to carrier handover of delivered orders, per purchase month and category sold.

    An order counts once in each of its categories.  Products without an English category
    and unknown products form one NULL group.
    """
    sold = (stg_items.select("order_id", "product_id").distinct()
            .join(stg_products.select("product_id", "product_category_name_english"), on="product_id", how="left")
            .select("order_id", "product_category_name_english").distinct())
    orders = delivered(stg_orders).select(
        "order_id", month_start("order_purchase_timestamp").alias("metric_month"),
        hours_between("order_approved_at", "order_delivered_carrier_date").alias("hours")).distinct()
    out = orders.join(sold, on="order_id", how="inner").groupBy("metric_month", "product_category_name_english").agg(
        F.countDistinct("order_id").alias("orders_count"),
        ratio(F.sum("hours"), F.count("hours") * 24, 2).alias("avg_lead_time_days"))
    return shape(out, SELLER_LEAD_TIME_BY_CATEGORY)


def late_delivery_causes(stg_orders: DataFrame, int_order_items: DataFrame) -> DataFrame:
    """Late deliveries per purchase month, split by whether the seller met the handover deadline.

    The deadline is the latest shipping limit among the order's items.  Late orders without
    a handover time or without items have an unknown cause.
    """
    orders = delivered(stg_orders).join(int_order_items.select("order_id", "latest_shipping_limit"), on="order_id",
                                        how="left")
    late = F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    missed = F.col("order_delivered_carrier_date") > F.col("latest_shipping_limit")
    out = orders.groupBy(month_start("order_purchase_timestamp").alias("metric_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders"),
        F.count_if(late & missed).alias("late_by_seller"), F.count_if(late & ~missed).alias("late_by_carrier"),
        F.count_if(late & missed.isNull()).alias("late_unknown"))
    return shape(out, LATE_DELIVERY_CAUSES).orderBy("metric_month")


def order_backlog_daily(stg_orders: DataFrame) -> DataFrame:
    """Open orders on every day from the first purchase to the last: in transit or awaiting handover, and overdue.

    An order is open from its purchase date until the day it is delivered. Cancelled and unavailable orders never
    count, nor do those marked delivered without a delivery time.
    """
    day = {name: F.to_date(column) for name, column in (
        ("bought", "order_purchase_timestamp"), ("handed", "order_delivered_carrier_date"),
        ("delivered", "order_delivered_customer_date"), ("due", "order_estimated_delivery_date"))}
    dates = stg_orders.select("order_status", *[column.alias(name) for name, column in day.items()])
    calendar = dates.agg(F.min("bought").alias("first"), F.max("bought").alias("last")) \
        .select(F.explode(F.sequence("first", "last")).alias("backlog_day"))
    lost = F.col("order_status").isin("canceled", "unavailable") | ((F.col("order_status") == "delivered") & F.col("delivered").isNull())
    counted = dates.where(F.col("bought").isNotNull() & ~F.coalesce(lost, F.lit(False)))
    bought, end = F.col("bought"), F.col("delivered")

    def since(name: str):
        return F.when(F.col(name).isNotNull(), F.greatest(bought, name))

    found = open_periods(counted, calendar, {"open_orders": (bought, end), "in_transit": (since("handed"), end),
                                             "overdue_orders": (since("due"), end)}, "backlog_day")
    out = found.withColumn("awaiting_handover", F.col("open_orders") - F.col("in_transit"))
    return shape(out, ORDER_BACKLOG_DAILY).orderBy("backlog_day")


def seller_recruitment_gaps(distances: DataFrame, products: DataFrame) -> DataFrame:
    """How far items travelled per customer state and category, and how near the nearest seller of the category is.

    ``distances`` are rows of ``item_distances``. A large gap shows customers who are served from afar though a
    seller is near; a large nearest distance shows where sellers are missing.
    """
    category = "product_category_name"
    items = (distances.where(F.col("distance_km").isNotNull())
             .join(products.where(F.col(category).isNotNull()).select("product_id", category), on="product_id", how="inner")
             .select("customer_state", category, "distance_km", "c_lat", "c_lng", "s_lat", "s_lng"))
    # Zip centroids repeat, so items are first summed up per place.
    places = items.groupBy("customer_state", category, F.col("c_lat").alias("lat"), F.col("c_lng").alias("lng")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("distance_km").alias("km"))
    sellers = items.select(category, F.col("s_lat").alias("lat"), F.col("s_lng").alias("lng"))
    out = nearest_km(places, sellers, category).groupBy("customer_state", category).agg(
        F.sum("n").alias("items_count"), F.round(F.sum("km") / F.sum("n"), 2).alias("avg_distance_km"),
        F.round(F.sum(F.col("nearest_km") * F.col("n")) / F.sum("n"), 2).alias("avg_nearest_km"))
    return shape(out, SELLER_RECRUITMENT_GAPS)
