"""What a new build changes in the stored tables, row by row."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import packed_id, unpacked_id
from emporium.plans.live import CUTOFF, STORED, LiveModels, split_at
from emporium.plans.models import Models
from emporium.plans.schema import shape
from emporium.sources import RawTables, storage

COMPARE_BUILDS = "relation string, kept_rows bigint, removed_rows bigint, added_rows bigint"


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that differ in number between two tables with the same columns.

    Each has all its columns, ``change`` (``removed`` or ``added``) and ``copies``, the number of such rows. NULLs equal
    each other. Rows are counted before they travel, so many equal ones don't pile up anywhere; their ids travel packed.
    """
    ids = [name for name, kind in old.dtypes if kind == "string" and name.endswith(("_id", "_key"))]
    sides = (old.withColumn("_more", F.lit(-1)).unionByName(new.withColumn("_more", F.lit(1)))
             .withColumns({name: packed_id(name) for name in ids}))
    more = sides.groupBy(*old.columns).agg(F.sum("_more").alias("_more")).where("_more <> 0")
    more = more.withColumns({name: unpacked_id(name) for name in ids})
    return more.select(*old.columns, F.abs("_more").alias("copies"), F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change"))


def compare_tables(old: DataFrame, new: DataFrame, folder: str) -> DataFrame:
    """Store the changed rows of a table in ``folder`` and count them; one row with the kept ones beside them."""
    changes = changed_rows(old, new)
    changes.write.partitionBy("change").parquet(folder)
    stored = old.sparkSession.read.schema(changes.schema).parquet(folder)
    removed, added = (F.coalesce(F.sum(F.when(F.col("change") == kind, F.col("copies"))), F.lit(0)) for kind in ("removed", "added"))
    before = old.select(F.count(F.lit(1))).scalar()
    return stored.agg(removed.alias("removed_rows"), added.alias("added_rows")).withColumn("kept_rows", before - F.col("removed_rows"))


def compare_builds(spark: SparkSession, source_dir: str, root: str | None = None, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Build the stored tables from the rows known at ``cutoff`` and from all rows, and compare the two builds.

    The builds are stored as ``{root}/old`` and ``{root}/new``, and the changed rows of each table as ``{root}/changes/<table>``.
    """
    root = root or f"{storage.output_root(spark)}/comparisons/{uuid.uuid4().hex}"
    raw = RawTables(spark, source_dir)
    old, new = LiveModels(spark, source_dir, f"{root}/old"), LiveModels(spark, source_dir, f"{root}/new")
    early = split_at(raw, cutoff)[0]
    # Items and payments are only ever looked up by order, so those of later orders stay out by themselves.
    old.build(Models(spark, raw=RawTables(spark, source_dir, {name: early[name] for name in ("purchases", "reviews")})))
    new.build(Models(spark, raw=raw))
    report = None
    for name in STORED:
        row = compare_tables(old.tables[name].read(), new.tables[name].read(), f"{root}/changes/{name}").withColumn("relation", F.lit(name))
        report = report.unionByName(row) if report else row
    return shape(report, COMPARE_BUILDS)
