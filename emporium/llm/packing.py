"""Packing texts into padded batches whose length buckets waste the least padding.

Texts are cut into pieces of at most ``max_tokens`` tokens (white-space separated words).
The histogram of piece lengths over all texts has at most ``max_tokens`` rows, so it fits
the driver, where dynamic programming finds the bucket boundaries with the least total
padding. Inside each bucket, pieces fill batches of up to ``batch_tokens`` padded tokens.

Defined cases: a null or blank text yields one row without bucket and batch; repeated rows
are packed once each; an empty table gives an empty result; the result has fixed columns,
so other input columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.common import NOT_WHITE_SPACE, text_or_empty

ROWS_PER_SHARD = 1000


def best_boundaries(lengths: list[int], counts: list[int], n_buckets: int) -> list[int]:
    """Upper bucket lengths, ascending, that minimise padding; ``lengths`` must ascend.

    ``waste[j]`` is the least padding of the lengths up to ``j`` with the buckets so far;
    every round allows one bucket more.
    """
    if not lengths:
        return []
    size = np.asarray(lengths, dtype=np.float64)
    rows = np.concatenate([[0.0], np.cumsum(np.asarray(counts, dtype=np.float64))])
    tokens = np.concatenate([[0.0], np.cumsum(size * np.asarray(counts, dtype=np.float64))])
    # padding[i, j]: lengths i..j share one bucket of length size[j]
    padding = (rows[None, 1:] - rows[:-1, None]) * size[None, :] - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(len(size), -1)] = np.inf
    waste, starts = padding[0], []
    for _ in range(min(n_buckets, len(size)) - 1):
        before = np.concatenate([[0.0], waste[:-1]])
        total = before[:, None] + padding
        starts.append(total.argmin(axis=0))
        waste = total.min(axis=0)
    bounds, last = [], len(size) - 1
    for start in reversed(starts):
        bounds.append(lengths[last])
        last = int(start[last]) - 1
        if last < 0:
            break
    else:
        bounds.append(lengths[last])
    return bounds[::-1]


def pack(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_tokens: int = 2048,
         n_buckets: int = 16, batch_tokens: int = 65536) -> DataFrame:
    """One row per piece: id, ``piece``, ``n_tokens``, ``bucket_tokens``, ``batch``, ``text``.

    A batch is identified by ``bucket_tokens`` and ``batch`` together.
    """
    counted = docs.select(F.regexp_count(text_or_empty(text_column), F.lit(NOT_WHITE_SPACE)).alias("n"))
    histogram = (counted
                 .select(F.explode(F.array(
                     F.struct(F.lit(max_tokens).alias("n"), F.expr(f"n div {max_tokens}").alias("rows")),
                     F.struct((F.col("n") % max_tokens).alias("n"), F.lit(1).cast("long").alias("rows")))).alias("p"))
                 .select("p.*").filter("n > 0 and rows > 0")
                 .groupBy("n").agg(F.sum("rows").alias("rows")).orderBy("n").collect())
    bounds = best_boundaries([r["n"] for r in histogram], [r["rows"] for r in histogram], n_buckets)

    words = docs.select(F.col(id_column).alias("id"),
                        F.regexp_extract_all(text_or_empty(text_column), F.lit(NOT_WHITE_SPACE), F.lit(0)).alias("w"))
    pieces = words.select("id", F.posexplode(F.expr(
        f"transform(sequence(0, greatest(size(w) - 1, 0) div {max_tokens}), "
        f"i -> slice(w, i * {max_tokens} + 1, {max_tokens}))")).alias("piece", "w"))
    pieces = pieces.select("id", "piece", F.size("w").alias("n_tokens"), F.array_join("w", " ").alias("text"))
    # The bucket sizes are known, so each bucket is dealt to enough shards for small sort groups.
    bucket, shards = F.lit(None).cast("int"), F.lit(1)
    for low, high in reversed(list(zip([0, *bounds], bounds, strict=False))):
        inside = F.col("n_tokens").between(low + 1, high)
        rows = sum(r["rows"] for r in histogram if low < r["n"] <= high)
        bucket = F.when(inside, F.lit(high)).otherwise(bucket)
        shards = F.when(inside, F.lit(-(-rows // ROWS_PER_SHARD))).otherwise(shards)
    dealt = pieces.withColumn("bucket_tokens", bucket).withColumn(
        "shard", F.pmod(F.xxhash64("id", "piece", F.length("text")), shards))
    full = dealt.filter("n_tokens > 0")
    before = (full.groupBy("bucket_tokens", "shard").count()
              .withColumn("offset", F.sum("count").over(
                  Window.partitionBy("bucket_tokens").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)))
              .select("bucket_tokens", "shard", F.coalesce("offset", F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("bucket_tokens", "shard").orderBy("id", "piece", "text")) - 1
    capacity = F.greatest(F.lit(1), F.expr(f"{batch_tokens} div bucket_tokens"))
    batched = (full.withColumn("place", place).join(before, ["bucket_tokens", "shard"])
               .withColumn("batch", F.floor((F.col("offset") + F.col("place")) / capacity)))
    empty = dealt.filter("n_tokens = 0").withColumn("batch", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_column), "piece", "n_tokens", "bucket_tokens", "batch", "text"]
    return batched.select(*columns).unionByName(empty.select(*columns))
