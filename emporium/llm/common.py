"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def exact_ids(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``text``, the id written as text: pandas would turn whole numbers with gaps into floats."""
    return docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))


def with_id_type(found: DataFrame, docs: DataFrame, id_column: str) -> DataFrame:
    """``found`` with its ``id`` named and typed like the id of ``docs`` again."""
    kind = docs.schema[id_column].dataType
    return found.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_column)


def learning_row(id_column: str) -> Column:
    """True for rows that models may learn from: two thirds of the ids, chosen by CRC-32.

    The remaining third is held out for measuring. A null id counts as held out.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 != 1, F.lit(False))
