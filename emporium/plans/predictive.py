"""Predictive jobs on Spark ML: low-review risk, late-delivery risk, repeat propensity, segments.

Feature tables are built with DataFrame expressions from the star schema, restricted to
what is known at the moment the prediction would be made.  Training runs on Spark ML's
distributed estimators; every fitted pipeline is saved so later batches can be scored
without retraining.  Held-out examples are chosen by the last character of the id
(``0`` or ``1``, about a fifth of ids), so the split is stable across runs and scales.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import hours_between, seconds_between
from emporium.plans.marts import delivered
from emporium.plans.schema import shape
from emporium.session import checkpoint_dir

REVIEW_SCORE_PREDICTOR = "order_id string, actual_low boolean, low_probability double"
LATE_DELIVERY_RISK_MODEL = "order_id string, actual_late boolean, late_probability double"
REPEAT_PURCHASE_PROPENSITY = ("customer_unique_id string, first_order_id string, actual_repeat boolean, "
                              "repeat_probability double")
CUSTOMER_SEGMENTS = ("customer_unique_id string, segment int, recency_days int, frequency bigint, "
                     "monetary decimal(38,2), avg_review_score double, low_review_share double")

REPEAT_WINDOW_DAYS = 180


def held_out(id_col: str) -> Column:
    """Examples kept out of training: ids ending in 0 or 1."""
    return F.substring(F.col(id_col), -1, 1).isin("0", "1")


def _computed_once(df: DataFrame) -> DataFrame:
    """``df`` kept in the checkpoint folder: indexing, training and scoring each read their rows again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _classifier_pipeline(numeric: list[str], categorical: list[str], label: str, seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}__idx" for c in categorical], outputCol="features",
                                handleInvalid="keep")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=40, maxDepth=5, maxBins=64,
                        stepSize=0.1, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[*indexers, assembler, gbt])


def _fill(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Numeric features as doubles, NULL replaced by -1 plus a missing-value indicator."""
    out = df
    for c in numeric:
        out = out.withColumn(f"{c}__missing", F.col(c).isNull().cast("double")) \
                 .withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(-1.0)))
    return out


def _fit_and_score(examples: DataFrame, id_col: str, label: str, numeric: list[str], categorical: list[str],
                   model_path: str | None) -> DataFrame:
    data = _fill(examples.withColumn(label, F.col(label).cast("double")), numeric)
    features = numeric + [f"{c}__missing" for c in numeric]
    for c in categorical:
        data = data.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("unknown")))
    train = data.where(~held_out(id_col))
    test = data.where(held_out(id_col))
    model = _classifier_pipeline(features, categorical, label).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    return scored.select(id_col, F.col(label).cast("boolean").alias(f"actual_{label}"),
                         vector_to_array("probability")[1].alias("probability"))


def score_saved(model_path: str, features: DataFrame) -> DataFrame:
    """Score new examples with a saved pipeline (columns as in training)."""
    return PipelineModel.load(model_path).transform(features)


def review_score_predictor(fct_orders: DataFrame, stg_customers: DataFrame,
                           model_path: str | None = None) -> DataFrame:
    """Probability that a delivered order gets a low review (score 2 or less), from delivery-time facts."""
    orders = (delivered(fct_orders).where(F.col("review_score").isNotNull())
              .join(stg_customers.select("customer_id", "customer_state"), on="customer_id", how="left"))
    est, done = F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")
    examples = _computed_once(orders.select(
        "order_id", (F.col("review_score") <= 2).alias("low"),
        "approval_time_hours", "processing_time_hours", "shipping_time_hours", "delivery_time_days",
        (seconds_between(est, done) / 3600).alias("hours_past_estimate"),
        hours_between("order_purchase_timestamp", est).alias("promised_hours"),
        "order_items_value", "order_freight_value", "order_payment_value", "order_items_count",
        "unique_products_count", "unique_sellers_count", "payment_types_count",
        "primary_payment_type", "customer_state"))
    numeric = ["approval_time_hours", "processing_time_hours", "shipping_time_hours", "delivery_time_days",
               "hours_past_estimate", "promised_hours", "order_items_value", "order_freight_value",
               "order_payment_value", "order_items_count", "unique_products_count", "unique_sellers_count",
               "payment_types_count"]
    scored = _fit_and_score(examples, "order_id", "low", numeric, ["primary_payment_type", "customer_state"],
                            model_path)
    return shape(scored.withColumnRenamed("probability", "low_probability"), REVIEW_SCORE_PREDICTOR)


def late_delivery_risk_model(stg_orders: DataFrame, stg_customers: DataFrame, stg_items: DataFrame,
                             stg_sellers: DataFrame, model_path: str | None = None) -> DataFrame:
    """Probability that a delivered order arrives after its estimate, from purchase-time facts."""
    ts, est = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    done = F.col("order_delivered_customer_date")
    orders = (delivered(stg_orders).where(done.isNotNull())
              .join(stg_customers.select("customer_id", "customer_state", "customer_zip_code_prefix"),
                    on="customer_id", how="left"))
    basket = (stg_items.join(stg_sellers.select("seller_id", "seller_state"), on="seller_id", how="left")
              .groupBy("order_id").agg(
                  F.sum("price").alias("items_price"), F.sum("freight_value").alias("items_freight"),
                  F.count(F.lit(1)).alias("items"), F.countDistinct("seller_id").alias("sellers"),
                  F.min("seller_state").alias("seller_state"),
                  F.countDistinct("seller_state").alias("seller_states")))
    examples = _computed_once(orders.join(basket, on="order_id", how="left").select(
        "order_id", (done > est).alias("late"),
        hours_between(ts, est).alias("promised_hours"),
        F.hour(ts).alias("purchase_hour"), (F.dayofweek(ts) - 1).alias("purchase_weekday"),
        F.month(ts).alias("purchase_month"), F.year(ts).alias("purchase_year"),
        F.substring(F.lpad("customer_zip_code_prefix", 5, "0"), 1, 2).cast("int").alias("zip_region"),
        "items_price", "items_freight", "items", "sellers", "seller_states",
        (F.col("seller_state") == F.col("customer_state")).cast("int").alias("same_state"),
        "customer_state", "seller_state"))
    numeric = ["promised_hours", "purchase_hour", "purchase_weekday", "purchase_month", "purchase_year",
               "zip_region", "items_price", "items_freight", "items", "sellers", "seller_states", "same_state"]
    scored = _fit_and_score(examples, "order_id", "late", numeric, ["customer_state", "seller_state"], model_path)
    return shape(scored.withColumnRenamed("probability", "late_probability"), LATE_DELIVERY_RISK_MODEL)


def repeat_purchase_propensity(fct_orders: DataFrame, model_path: str | None = None,
                               window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Probability that a first-time buyer orders again within ``window_days`` of the first order.

    Each person's first order (earliest purchase, then smallest id) is one example.  Only
    people whose first purchase lies at least ``window_days`` before the latest purchase
    in the data are used, so every label is fully observed.  The features are known when
    the first order is placed.  Held out: people whose id ends in 0 or 1.
    """
    ts = F.col("order_purchase_timestamp")
    orders = _computed_once(fct_orders.where(ts.isNotNull()).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "order_estimated_delivery_date", "order_total_value",
        "order_freight_value", "order_items_count", "unique_products_count", "unique_sellers_count", "payment_types_count",
        "primary_payment_type"))
    first = (orders.groupBy("customer_unique_id")
             .agg(F.min(F.struct(ts.alias("t"), F.col("order_id").alias("id"))).alias("f"))
             .select("customer_unique_id", F.col("f.t").alias("first_ts"), F.col("f.id").alias("first_order_id")))
    later = (orders.select("customer_unique_id", "order_id", ts.alias("t"))
             .join(first, on="customer_unique_id", how="inner")
             .where((F.col("order_id") != F.col("first_order_id")) & (F.col("t") >= F.col("first_ts"))
                    & (F.datediff(F.to_date("t"), F.to_date("first_ts")) <= window_days))
             .select("customer_unique_id").distinct().withColumn("repeat", F.lit(True)))
    horizon = orders.select(F.date_sub(F.to_date(F.max(ts)), window_days)).scalar()
    firsts = (orders.join(first.select(F.col("first_order_id").alias("order_id"), "first_ts"), on="order_id",
                          how="inner")
              .where(F.to_date("first_ts") <= horizon)
              .join(later, on="customer_unique_id", how="left"))
    examples = _computed_once(firsts.select(
        "customer_unique_id", F.col("order_id").alias("first_order_id"),
        F.coalesce("repeat", F.lit(False)).alias("repeat"),
        "order_total_value", "order_freight_value", "order_items_count", "unique_products_count",
        "unique_sellers_count", "payment_types_count",
        hours_between(ts, "order_estimated_delivery_date").alias("promised_hours"),
        F.month(ts).alias("purchase_month"), "primary_payment_type"))
    numeric = ["order_total_value", "order_freight_value", "order_items_count", "unique_products_count",
               "unique_sellers_count", "payment_types_count", "promised_hours", "purchase_month"]
    scored = _fit_and_score(examples, "customer_unique_id", "repeat", numeric, ["primary_payment_type"],
                            model_path)
    out = scored.join(examples.select("customer_unique_id", "first_order_id"), on="customer_unique_id",
                      how="inner").withColumnRenamed("probability", "repeat_probability")
    return shape(out, REPEAT_PURCHASE_PROPENSITY)


def customer_features(fct_orders: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and review behaviour per person, as of the last purchase."""
    ts = F.col("order_purchase_timestamp")
    score = F.col("review_score")
    people = _computed_once(fct_orders.groupBy("customer_unique_id").agg(
        F.to_date(F.max(ts)).alias("last_day"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("order_total_value").alias("monetary"),
        F.avg(score).alias("avg_review_score"),
        F.try_divide(F.count_if(score <= 2), F.count(score)).alias("low_review_share")))
    as_of = people.select(F.max("last_day")).scalar()
    return people.withColumn("last_day", F.datediff(as_of, "last_day")).withColumnRenamed("last_day", "recency_days")


def customer_segments_kmeans(fct_orders: DataFrame, k: int = 5, seed: int = 11,
                             model_path: str | None = None) -> DataFrame:
    """Behavioural segments of people by k-means on standardized RFM and review features.

    People without a review get the usual review values and a feature that says so.
    """
    feats = customer_features(fct_orders)
    reviews = ["avg_review_score", "low_review_share"]
    usual = feats.select(F.struct(*[F.avg(c).alias(c) for c in reviews])).scalar()
    prepared = feats.select(
        "*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}__x")
               for c in ("recency_days", "frequency", "monetary")],
        *[F.coalesce(F.col(c), usual.getField(c), F.lit(0.0)).alias(f"{c}__x") for c in reviews],
        F.col("avg_review_score").isNull().cast("double").alias("no_review__x"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[c for c in prepared.columns if c.endswith("__x")], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(prepared)
    if model_path:
        model.write().overwrite().save(model_path)
    return shape(model.transform(prepared), CUSTOMER_SEGMENTS)
