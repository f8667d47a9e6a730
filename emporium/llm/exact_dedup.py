"""Exact duplicates by progressive refinement: length, then a hash of the head, then the whole text.

Texts count as equal when they are identical after every run of ASCII white space becomes
one space. Length and head hash come from the same scan and are counted in one narrow
aggregation. Only rows whose length and head occur more than once have their whole text
hashed. Everything is built from Spark's own functions.

Defined cases: a null text equals the empty text; among rows with equal texts the smallest
id stays and a null id only if there is no other; of rows that repeat id and text one
stays; an empty table gives an empty result; other
columns, whatever their names, are carried along by ``drop_copies`` and ignored by
``copy_groups``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import WHITE_SPACE, free_name, text_or_empty
from emporium.session import checkpoint_dir

HEAD_CHARS = 256


def normalised_text(text: str) -> Column:
    return F.regexp_replace(text_or_empty(text), WHITE_SPACE, " ")


def _levels(text: str, length: str, head: str) -> dict[str, Column]:
    body = normalised_text(text)
    return {length: F.length(body), head: F.xxhash64(F.substring(body, 1, HEAD_CHARS))}


def _refine(measured: DataFrame, whole: Column, length: str, head: str, full: str) -> DataFrame:
    """``measured`` with ``full``: ``whole`` where length and head occur more than once, else null."""
    rivals = (measured.groupBy(length, head).count().filter("count > 1")
              .select(length, head, F.lit(True).alias(full)))
    return measured.join(rivals, [length, head], "left").withColumn(full, F.when(F.col(full), whole))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``text_sha256`` is the digest of the normalised text. Every row reports it, so it is taken in
    the one scan that reads the texts, and only digests travel. It groups only the rows that the first
    two levels leave in doubt.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    measured = (rows.withColumns(_levels("body", "length", "head"))
                .select("id", "length", "head", F.sha2(normalised_text("body"), 256).alias("text_sha256"),
                        F.monotonically_increasing_id().alias("row")).checkpoint())
    refined = _refine(measured, F.col("text_sha256"), "length", "head", "full").select("id", "row", "full", "text_sha256")
    groups = (refined.filter("full is not null").groupBy(F.col("full").alias("text_sha256"))
              .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
                   F.count("*").alias("members")))
    # Rows without a full hash are alone in their group; joining by the digest spreads them evenly.
    alone = F.col("full").isNull()
    return refined.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_column), F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"), (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    length, head, full, row = (free_name(docs, f"_{n}") for n in ("length", "head", "full", "row"))
    refined = _refine(docs.withColumns(_levels(text_column, length, head)),
                      F.sha2(normalised_text(text_column), 256), length, head, full)
    unique = refined.filter(F.col(full).isNull()).select(*docs.columns)
    ident = F.col(id_column)
    first = (refined.filter(F.col(full).isNotNull())
             .groupBy(full)
             .agg(F.min_by(F.struct(*docs.columns), F.struct(ident.isNull(), ident)).alias(row))
             .select(f"{row}.*"))
    return unique.unionByName(first)
