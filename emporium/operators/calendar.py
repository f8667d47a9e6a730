"""Calendar generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
               column: str = "date_day") -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``; empty if ``end <= start``.

    Generated by ``spark.range`` so the days are produced in parallel on the executors.
    """
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = max((e - s).days, 0)
    return spark.range(0, days).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias(column))


def open_periods(df: DataFrame, days: DataFrame, periods: dict[str, tuple[Column, Column]], day: str = "date_day") -> DataFrame:
    """For every day of ``days``, how many rows of ``df`` have each of the named periods open.

    A period runs from its first date up to but excluding its second; without a second date it never
    ends, without a first one it never begins. Each adds one at its opening and takes one away at its closing.
    These events are summed per day before they travel, and only the daily sums are run up in order, so
    the work doesn't grow with the length of the periods.
    """
    events = []
    for name, (begin, end) in periods.items():
        is_open = begin.isNotNull() & (end.isNull() | (end > begin))
        for when, step in ((begin, 1), (end, -1)):
            change = [F.lit(step if other == name else 0).cast("long").alias(other) for other in periods]
            events.append(F.when(is_open & when.isNotNull(), F.struct(when.alias(day), *change)))
    changes = (df.select(F.explode(F.array_compact(F.array(*events))).alias("_event")).select("_event.*")
               .groupBy(day).agg(*[F.sum(name).alias(name) for name in periods]))
    # Periods that opened before the first day count on it, so events are run up before days are picked.
    dates = days.select(F.col(day), F.lit(True).alias("_wanted")).join(changes, on=day, how="full")
    along = Window.orderBy(day)
    running = [F.coalesce(F.sum(name).over(along), F.lit(0)).alias(name) for name in periods]
    return dates.select(day, "_wanted", *running).where("_wanted").drop("_wanted")
