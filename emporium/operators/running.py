"""Running totals over ordered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, key: str, segment: Column, order_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``df`` with every column of ``values`` summed over the row itself and all rows before it in its ``key``.

    ``segment`` must never decrease along the order, such as the day of a timestamp, and neither it nor ``key`` may be
    NULL. Rows are run up within their segment, and the sums of whole segments are run up apart, one row
    for each. So a key with a large share of all rows is spread over its segments.
    """
    rows = df.withColumn("_segment", segment)
    whole = rows.groupBy(key, "_segment").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = whole.select(key, "_segment", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}_before") for v in values])
    within = Window.partitionBy(key, "_segment").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumns({v: F.sum(v).over(within) for v in values})
    return inside.join(starts, [key, "_segment"]).withColumns({v: F.col(v) + F.col(f"_{v}_before") for v in values}).select(df.columns)
