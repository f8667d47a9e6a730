"""Staging models: one relation per raw table, rows unchanged.

Staging only selects, renames and (for the review score) converts.  No row is dropped,
repaired or deduplicated here; repeated raw rows flow on and are counted by every later
total, exactly as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium.functions import score_to_int
from emporium.plans.schema import shape

STG_CUSTOMERS = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                 "customer_city string, customer_state string")
STG_ORDERS = ("order_id string, customer_id string, order_status string, "
              "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
              "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
              "order_estimated_delivery_date timestamp_ntz")
STG_ITEMS = ("order_id string, order_item_id int, product_id string, seller_id string, "
             "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)")
STG_PAYMENTS = ("order_id string, payment_sequential int, payment_type string, "
                "payment_installments int, payment_value decimal(18,2)")
STG_REVIEWS = ("review_id string, order_id string, review_score int, review_comment_title string, "
               "review_comment_message string, review_creation_date timestamp_ntz, "
               "review_answer_timestamp timestamp_ntz")
STG_SELLERS = "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
STG_PRODUCTS = ("product_id string, product_category_name string, product_category_name_english string, "
                "product_name_length int, product_description_length int, product_photos_qty int, "
                "product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int")


def stg_customers(shoppers: DataFrame) -> DataFrame:
    return shape(shoppers, STG_CUSTOMERS)


def stg_orders(purchases: DataFrame) -> DataFrame:
    return shape(purchases, STG_ORDERS)


def stg_items(order_items: DataFrame) -> DataFrame:
    return shape(order_items, STG_ITEMS)


def stg_payments(payments: DataFrame) -> DataFrame:
    return shape(payments, STG_PAYMENTS)


def stg_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with the text score read as a number and rounded to an integer."""
    return shape(reviews.withColumn("review_score", score_to_int("review_score")), STG_REVIEWS)


def stg_sellers(merchants: DataFrame) -> DataFrame:
    return shape(merchants, STG_SELLERS)


def stg_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products with the English category looked up and the misspelt size columns renamed.

    The lookup is an exact-match left join: a product whose category appears k times in
    the translation list yields k rows, an untranslated or NULL category one row with a
    NULL English name.  The translation list is a fixed small table; the planner sees its
    size and broadcasts it, so the product table is not shuffled for the lookup.
    """
    joined = products.join(category_translation, on="product_category_name", how="left")
    return shape(
        joined.withColumnRenamed("product_name_lenght", "product_name_length")
              .withColumnRenamed("product_description_lenght", "product_description_length"),
        STG_PRODUCTS)
