"""Ranking operators: latest row per key, top rows per group, top-share of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is greatest on ``order_by`` (compared left to right).

    NULLs in an ordering column lose to any value, so "latest date first, NULL dates last"
    is ``order_by=[date, ...tie-breaks]``.  The winner is found with a ``max`` over a
    struct of the ordering columns followed by the payload, which is an ordinary
    aggregate: Spark computes it partially before the shuffle, so a key holding a large
    share of the rows is reduced on the map side instead of landing in one task, and all
    returned columns come from the same input row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = list(order_by) + [c for c in payload if c not in order_by and c not in keys]
    winner = F.max(F.struct(*[F.col(c) for c in carried])).alias("_winner")
    out = df.groupBy(*keys).agg(winner)
    wanted = [c for c in payload if c not in keys]
    return out.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in wanted])


def top_n_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank_in_group") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n in ``rank_col``.

    ``order`` must make the order total (end with a unique tie-break).  Spark plans this
    as a per-partition group limit ahead of the shuffle, so at most ``n`` rows per group
    and input partition are moved, however large a group is.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


# Value ranges that each group is ranked in.
RANGES = 64


def _value_ranges(levels: DataFrame, group: str, value: str) -> DataFrame:
    """``levels`` with ``_bucket``, the number of its value's range within the group; NULL has the highest.

    The ranges are cut at estimated quantiles of the group, so they hold about equally many values
    however close together these lie. The estimate only decides which task ranks a value.
    """
    cuts = levels.groupBy(group).agg(
        F.percentile_approx(value, [n / RANGES for n in range(1, RANGES)], 1000).alias("_cuts"))
    below = F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))
    return (levels.join(cuts, on=group, how="inner")
            .withColumn("_bucket", F.when(F.col(value).isNull(), F.lit(RANGES)).otherwise(below)).drop("_cuts"))


def top_share(df: DataFrame, group: str, value: str, cutoff: float = 0.10,
              scale: int = 4) -> DataFrame:
    """Share of each group's total ``value`` held by its top-ranked entities.

    ``df`` holds one row per entity and group.  Entities are ranked by ``value``
    descending with NULL first and ties sharing the lower rank; an entity is "top" when
    its percent rank ``(rank - 1) / (n - 1)`` is at most ``cutoff``.  The result has one
    row per group: ``group`` and ``top_share`` = value of top entities / group total,
    rounded half away from zero, NULL when either is NULL or the total is 0.

    The rank needs, for each distinct value, the number of entities with a greater one.
    Entities are first collapsed to distinct value levels, and the levels are split into
    value ranges: a small window over each group's bucket rows counts the entities
    in higher buckets, and ranking within a bucket only orders that bucket's levels.  A
    group with very many entities is thereby ranked by many tasks, not one.
    """
    from emporium.functions import ratio

    levels = _value_ranges(df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_entities"), F.sum(value).alias("_level_sum")),
                           group, value)
    buckets = levels.groupBy(group, "_bucket").agg(F.sum("_entities").alias("_in_bucket"))
    higher = (Window.partitionBy(group).orderBy(F.col("_bucket").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(
        group, "_bucket",
        F.coalesce(F.sum("_in_bucket").over(higher), F.lit(0)).alias("_ahead_of_bucket"),
        F.sum("_in_bucket").over(Window.partitionBy(group)).alias("_n"))
    within = (Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (levels
              .withColumn("_ahead_in_bucket", F.coalesce(F.sum("_entities").over(within), F.lit(0)))
              .join(buckets, on=[group, "_bucket"], how="inner")
              .withColumn("_ahead", F.col("_ahead_of_bucket") + F.col("_ahead_in_bucket"))
              .withColumn("_pct", F.when(F.col("_n") > 1, F.col("_ahead") / (F.col("_n") - 1))
                          .otherwise(F.lit(0.0))))
    return (ranked.groupBy(group)
            .agg(F.sum(F.when(F.col("_pct") <= cutoff, F.col("_level_sum"))).alias("_top"),
                 F.sum("_level_sum").alias("_total"))
            .select(group, ratio("_top", "_total", scale).alias("top_share")))
