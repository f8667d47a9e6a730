"""Splitting raw items, payments and reviews into clean tables and a quarantine with reasons.

Every raw row gets one outcome: ``repeat`` for all but one of the rows that are equal in every column;
``unknown_order`` if no order has its id; ``bad_score`` for reviews whose score isn't a number from 1 to 5; ``accepted``
for the rest. Rows are stored once, in a folder per outcome, so the clean tables have exactly the raw columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.schema import quoted, shape
from emporium.sources import SCHEMAS, RawTables, storage

QUARANTINE_SOURCES = "source_name string, outcome string, row_count bigint"
JUDGED = ("order_items", "payments", "reviews")
# Copies of one row that are written out from one array.
COPIES_AT_ONCE = 10_000


def judge(rows: DataFrame, purchases: DataFrame, with_score: bool = False) -> DataFrame:
    """Every row of ``rows`` with its ``outcome``.

    Equal rows are counted before they travel, so a file that was sent again doesn't pile up anywhere.
    """
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    known = purchases.select(F.col("order_id").alias("_known")).distinct()
    reason = F.when(F.col("_known").isNull(), "unknown_order")
    if with_score:
        # The score is read like that of the staged reviews, but text that is no number gives NULL.
        score = F.col("review_score").try_cast("decimal(38,0)")
        reason = reason.when(~F.coalesce(score.between(1, 5), F.lit(False)), "bad_score")
    judged = groups.join(known, F.col("order_id") == F.col("_known"), "left").withColumn("_reason", reason.otherwise("accepted"))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE).cast("long")))
    stop = F.least(F.col("_start") + COPIES_AT_ONCE, "_copies") - 1
    copies = judged.withColumn("_start", start).withColumn("_copy", F.explode(F.sequence("_start", stop)))
    return copies.select(*rows.columns, F.when(F.col("_copy") > 0, "repeat").otherwise(F.col("_reason")).alias("outcome"))


def store_judged(judged: DataFrame, name: str, root: str) -> DataFrame:
    """Store rows by outcome and show them as ``clean.<name>`` and ``quarantine.<name>``; returns what was stored."""
    spark, folder = judged.sparkSession, f"{root}/{name}/{uuid.uuid4().hex}"
    judged.write.partitionBy("outcome").parquet(folder)
    stored = spark.read.schema(judged.schema).parquet(folder)
    columns = ", ".join(quoted(c) for c in judged.columns if c != "outcome")
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in judged.schema)
    # Without any row there is no file that a view could take its columns from.
    source = f"parquet.`{folder}`" if stored.take(1) else f"(SELECT {nothing} WHERE false)"
    for space, wanted, test in (("clean", columns, "="), ("quarantine", f"{columns}, outcome AS reason", "<>")):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {space}")
        spark.sql(f"CREATE OR REPLACE VIEW {space}.{name} AS SELECT {wanted} FROM {source} WHERE outcome {test} 'accepted'")
    return stored


def quarantine_sources(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Judge and store all rows of the three tables; one report row per table and outcome."""
    raw, root = RawTables(spark, source_dir), root or f"{storage.output_root(spark)}/judged"
    counts = []
    for name in JUDGED:
        rows = raw[name].select(*(f.name for f in SCHEMAS[name].fields))
        stored = store_judged(judge(rows, raw.purchases, name == "reviews"), name, root)
        counts.append(stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count")).withColumn("source_name", F.lit(name)))
    return shape(counts[0].unionByName(counts[1]).unionByName(counts[2]), QUARANTINE_SOURCES)
