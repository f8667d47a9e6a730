"""What each seller is owed, and what was known about a seller when a sale was made."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import flag, ratio
from emporium.operators import running_totals
from emporium.plans.marts import delivered
from emporium.plans.schema import shape

SELLER_SETTLEMENT = "order_id string, seller_id string, sold_value decimal(38,2), paid_share decimal(38,2)"
SELLER_RECORD_AT_PURCHASE = ("order_id string, seller_id string, prior_orders bigint, prior_deliveries bigint, prior_late bigint, "
                             "prior_reviews bigint, prior_avg_score decimal(20,2)")


def _cents(amount: str) -> Column:
    return (F.coalesce(F.col(amount), F.lit(0)) * 100).cast("decimal(38,0)")


def seller_settlement(stg_orders: DataFrame, stg_items: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """The payments of each delivered order, split among its sellers in proportion to what they sold.

    Rows that were sent twice count once. Shares are rounded down to the cent, and the cents left over go to the
    sellers who lost the largest fractions, so an order's shares add up to exactly what was paid. If everything
    in an order was free, its sellers get equal parts. The payment for an order without items has no seller.
    """
    worth = F.greatest("price", F.lit(0)) + F.greatest("freight_value", F.lit(0))
    sold = stg_items.distinct().groupBy("order_id", "seller_id").agg(F.sum(worth).alias("sold_value"))
    paid = stg_payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    orders = delivered(stg_orders).select("order_id").distinct()
    order = Window.partitionBy("order_id")
    rows = (orders.join(sold, "order_id", "left").join(paid, "order_id", "left")
            .select("order_id", "seller_id", F.coalesce("sold_value", F.lit(0)).alias("sold_value"),
                    _cents("sold_value").alias("_sold"), _cents("paid").alias("_paid"))
            .withColumns({"_total": F.sum("_sold").over(order), "_sellers": F.count(F.lit(1)).over(order)}))
    # Whole numbers throughout, so that fractions of a cent are compared exactly.
    is_free = F.col("_total") == 0
    rows = (rows.withColumns({"_parts": F.when(is_free, 1).otherwise(F.col("_sold")).cast("decimal(38,0)"),
                              "_whole": F.when(is_free, F.col("_sellers")).otherwise(F.col("_total")).cast("decimal(38,0)")})
            .withColumn("_fraction", F.pmod(F.col("_paid") * F.col("_parts"), F.col("_whole")))
            .withColumn("_share", F.expr("(_paid * _parts - _fraction) DIV _whole"))
            .withColumn("_left", F.col("_paid") - F.sum("_share").over(order))
            .withColumn("_turn", F.row_number().over(order.orderBy(F.col("_fraction").desc(), "seller_id"))))
    cents = F.col("_share") + F.when(F.col("_turn") <= F.col("_left"), 1).otherwise(0)
    return shape(rows.withColumn("paid_share", cents.cast("decimal(36,0)") * F.lit(Decimal("0.01"))), SELLER_SETTLEMENT)


_COUNTED = ("prior_orders", "prior_deliveries", "prior_late", "prior_reviews", "score_total")


def _event(at: Column, **counts: Column) -> Column:
    """Something that became known at a moment, and what it adds to a seller's record."""
    return F.struct(at.alias("at"), *[counts.get(name, F.lit(0)).cast("long").alias(name) for name in _COUNTED])


def _sum_before(events: str, moment: str, name: str) -> Column:
    earlier = F.filter(events, lambda e: e["at"] < F.col(moment))
    return F.aggregate(earlier, F.lit(0).cast("long"), lambda total, e: total + e[name])


def seller_record_at_purchase(stg_orders: DataFrame, stg_items: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Per order and seller: the seller's other orders, deliveries and reviews up to just before the purchase.

    Each order adds events to the record of its sellers: its purchase, its delivery and its reviews. The purchase is also
    the moment at which the record is asked for, and this question stands before all events of the same moment. The
    answer is the running total there, less what the order itself had added by then.
    """
    one, bought, arrived = F.lit(1), F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    # Reviews are summed by moment first, so an order has few of them, however often its rows were sent.
    reviews = (stg_reviews.where(F.col("review_score").isNotNull() & F.col("review_creation_date").isNotNull())
               .groupBy("order_id", "review_creation_date").agg(F.count(one).alias("n"), F.sum("review_score").alias("total"))
               .groupBy("order_id").agg(F.collect_list(_event(
                   F.col("review_creation_date"), prior_reviews=F.col("n"), score_total=F.col("total"))).alias("_reviews")))
    was_late = flag(arrived > F.col("order_estimated_delivery_date")).cast("long")
    delivery = F.when(arrived.isNotNull(), _event(arrived, prior_deliveries=one, prior_late=was_late))
    events = F.array_compact(F.concat(F.array(_event(bought, prior_orders=one), delivery), F.coalesce("_reviews", F.array())))
    orders = stg_orders.join(reviews, "order_id", "left").select("order_id", bought.alias("_bought"), events.alias("_events"))
    own = F.struct(*[_sum_before("_events", "_bought", name).alias(name) for name in _COUNTED])
    question = F.struct(F.lit(0).alias("place"), own.alias("own"), _event(F.col("_bought")).alias("event"))
    answers = F.transform("_events", lambda e: F.struct(F.lit(1).alias("place"), F.lit(None).cast(
        "struct<" + ",".join(f"{name}:bigint" for name in _COUNTED) + ">").alias("own"), e.alias("event")))
    record = (orders.select("order_id", F.explode(F.concat(F.array(question), answers)).alias("_row"))
              .select("order_id", "_row.place", "_row.own", "_row.event.*")
              .join(stg_items.select("order_id", "seller_id").distinct(), "order_id"))
    known = running_totals(record, "seller_id", F.to_date("at"), ["at", "place"], _COUNTED).where("place = 0")
    prior = known.withColumns({name: F.col(name) - F.col(f"own.{name}") for name in _COUNTED})
    return shape(prior.withColumn("prior_avg_score", ratio("score_total", "prior_reviews", 2)), SELLER_RECORD_AT_PURCHASE)
