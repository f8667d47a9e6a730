"""From raw documents to padded training batches, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes every stage's
result as Parquet under the shared checkpoint folder and reads it back for the next one, so
a lost executor never repeats an earlier stage. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import exact_dedup, jobs, packing, simhash, substring_dedup, toxicity
from emporium.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity grammar rejects go."""
    return toxicity.drop_toxic(docs, jobs.learned_insults(spark, docs, source_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each distinct text stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Passages that an earlier document has are taken out of the texts."""
    return substring_dedup.drop_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """What is left is cut and packed into padded batches."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    docs = jobs.read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
