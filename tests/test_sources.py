import pytest
from pyspark.sql import functions as F

from emporium.sources import RAW_TABLES, SCHEMAS, load_sources, read_source
from emporium.sources.raw import SourceSchemaError


def test_load_report_counts_every_table(spark, odd_dir):
    rows = {r.source_name: r for r in load_sources(spark, odd_dir).collect()}
    assert set(rows) == set(RAW_TABLES)
    for name, r in rows.items():
        assert r.column_count == len(SCHEMAS[name].fields)
        assert r.row_count == spark.read.parquet(f"{odd_dir}/{name}.parquet").count()
    assert spark.table("raw_purchases").count() == rows["purchases"].row_count


def test_declared_types_and_order(spark, sf001):
    df = read_source(spark, sf001, "products")
    assert df.schema == SCHEMAS["products"]


def test_missing_column_fails(spark, scratch_dir):
    spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string").write.parquet(
        f"{scratch_dir}/purchases.parquet")
    with pytest.raises(SourceSchemaError, match="order_status"):
        read_source(spark, scratch_dir, "purchases")


def test_unreadable_value_fails(spark, scratch_dir):
    # Made-up row whose line number is text that is not a number.
    spark.createDataFrame([("o1", "first", "p1", "s1")],
                          "order_id string, order_item_id string, product_id string, seller_id string") \
        .selectExpr("*", "timestamp_ntz'2017-01-01 00:00:00' as shipping_limit_date",
                    "cast(1 as decimal(18,2)) as price", "cast(1 as decimal(18,2)) as freight_value") \
        .write.parquet(f"{scratch_dir}/order_items.parquet")
    with pytest.raises(Exception):
        read_source(spark, scratch_dir, "order_items").collect()


def test_convertible_types_are_cast(spark, scratch_dir):
    spark.createDataFrame([("m1", 1234, "city", "SP")],
                          "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string") \
        .write.parquet(f"{scratch_dir}/merchants.parquet")
    row = read_source(spark, scratch_dir, "merchants").first()
    assert row.seller_zip_code_prefix == "1234"


def test_load_sources_fails_on_values_that_cannot_be_read(spark, sf001, tmp_path):
    for table in RAW_TABLES:
        rows = spark.read.parquet(f"{sf001}/{table}.parquet").limit(5)
        if table == "order_items":
            # Made-up damage: text in a money column.
            rows = rows.withColumn("price", F.lit("ten"))
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_sources(spark, str(tmp_path)).collect()
