"""Runs of equal values in ordered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_runs(df: DataFrame, key: str, segment: Column, order_by: Sequence[str], value: Column,
                name: str = "version") -> DataFrame:
    """``df`` with ``name``: within each ``key``, rows in order share a number from 1 on until ``value`` changes.

    ``segment`` must never decrease along the order, such as the day of a timestamp. Rows are compared within a
    segment first; then only the ends of the segments are, one row for each. So a key with a
    large share of all rows is spread over its segments.
    """
    within = Window.partitionBy(key, "_segment").orderBy(*order_by)
    # A struct around the value tells "no row before" from "a null before".
    rows = (df.withColumns({"_segment": segment, "_value": F.struct(value.alias("v"))})
            .withColumn("_before", F.lag("_value").over(within))
            .withColumn("_change", (F.col("_before").isNotNull() & ~F.col("_value").eqNullSafe(F.col("_before"))).cast("int"))
            .withColumn("_changes", F.sum("_change").over(within)))
    place = F.struct(*order_by)
    ends = rows.groupBy(key, "_segment").agg(F.min_by("_value", place).alias("_first"), F.max_by("_value", place).alias("_last"),
                                             F.max("_changes").alias("_inside"))
    along = Window.partitionBy(key).orderBy("_segment")
    starts = (ends.withColumn("_new", (~F.col("_first").eqNullSafe(F.lag("_last").over(along))).cast("int"))
              .withColumn("_offset", F.sum(F.col("_new") + F.col("_inside")).over(along) - F.col("_inside"))
              .select(F.col(key).alias("_key"), F.col("_segment").alias("_at"), "_offset"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_segment").eqNullSafe(F.col("_at"))
    return (rows.join(starts, same).withColumn(name, (F.col("_offset") + F.col("_changes")).cast("int"))
            .select(*df.columns, name))
