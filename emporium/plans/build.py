"""Publishing the models: staging and intermediate as views, the rest as stored tables.

Every stored table is written to a new folder, ``{root}/{layer}/{model}/{version}``; only when
that is complete does the catalog entry ``<layer>.<model>`` move to it. Readers of the version
before are never disturbed, and a write that fails leaves nothing that anybody reads. Later
models read the stored tables back, which cuts the lineage. Versions that are no longer needed
are left for the owner of the warehouse to remove.

``full_build`` computes everything afresh. ``resume_build`` keeps tables that a stopped build
completed, if every raw file still has the same path, size and modification time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import marts, quality, star
from emporium.plans.models import MODEL_LAYERS, Models
from emporium.plans.schema import shape
from emporium.sources import RAW_TABLES, storage
from emporium.sources.raw import source_path

BUILD_REPORT = "relation string, layer string, materialization string, row_count bigint"

# Tables of one level depend only on earlier levels and are written concurrently.
TABLE_LEVELS: list[list[str]] = [
    ["dim_customers", "dim_products", "dim_sellers", "dim_dates"],
    ["fct_orders", "fct_order_items"],
    ["agg_executive", "agg_operations", "agg_commercial", "agg_cx"],
]

# Stored models and the stored models each one reads (views are rebuilt from raw tables).
TABLE_INPUTS: dict[str, list[str]] = {
    "dim_customers": [],
    "dim_products": [],
    "dim_sellers": [],
    "dim_dates": [],
    "fct_orders": ["dim_customers"],
    "fct_order_items": ["dim_products", "dim_sellers"],
    "agg_executive": ["fct_orders"],
    "agg_operations": ["fct_orders"],
    "agg_commercial": ["fct_order_items"],
    "agg_cx": ["fct_orders", "dim_customers"],
}


class BuildInterrupted(RuntimeError):
    """Raised by ``full_build(stop_after=...)`` to simulate a build stopped partway."""


def _marker_path(root: str, model: str) -> str:
    return f"{root.rstrip('/')}/_build/tables/{model}"


def table_path(spark: SparkSession, root: str, model: str) -> str | None:
    """The folder of the current version of ``model``, or None when it was never completed."""
    marker = storage.read_text(spark, _marker_path(root, model))
    return marker.split("\n", 1)[0] if marker else None


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a model as a temporary view without storing it."""
    df.createOrReplaceTempView(name)


def publish_table(spark: SparkSession, df: DataFrame, name: str, layer: str, root: str,
                  namespace_prefix: str = "", inputs: str = "") -> DataFrame:
    """Store ``df`` as the new version of the table ``name`` and return it read back from storage."""
    path = f"{root.rstrip('/')}/{layer}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=storage.COMPRESSION)
    register_table(spark, name, layer, path, root, namespace_prefix)
    storage.write_text(spark, _marker_path(root, name), f"{path}\n{inputs}")
    return spark.read.parquet(path)


def register_table(spark: SparkSession, name: str, layer: str, path: str, root: str,
                   namespace_prefix: str = "") -> None:
    """Point the catalog entry ``<layer>.<name>`` at the folder ``path``."""
    db = f"{namespace_prefix}{layer}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root.rstrip('/')}/{layer}'")
    if spark.catalog.tableExists(f"{db}.{name}"):
        spark.sql(f"ALTER TABLE {db}.{name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{db}.{name}")
    else:
        spark.sql(f"CREATE TABLE {db}.{name} USING parquet LOCATION '{path}'")


def publish_model(spark: SparkSession, source_dir: str, name: str, root: str | None = None) -> DataFrame:
    """Compute one dimension, fact or mart from the raw tables, store it and return the stored rows."""
    stored = publish_table(spark, Models(spark, source_dir).get(name), name, MODEL_LAYERS[name][0],
                           root or storage.output_root(spark))
    return stored.orderBy("metric_month") if "metric_month" in stored.columns else stored


def input_fingerprint(spark: SparkSession, source_dir: str, calendar_start=star.CALENDAR_START,
                      calendar_end=star.CALENDAR_END) -> str:
    """Identity of the raw files (names, sizes, modification times) and calendar a build uses."""
    text = storage.fingerprint(spark, [source_path(source_dir, t) for t in RAW_TABLES if t != "geolocation"])
    return "\n".join(sorted((text + f"\ncalendar:{calendar_start}:{calendar_end}").split("\n")))


def is_current(spark: SparkSession, root: str, model: str, inputs: str) -> bool:
    """True when the stored table of ``model`` is complete and was built from ``inputs``."""
    marker = storage.read_text(spark, _marker_path(root, model))
    return marker is not None and marker.partition("\n")[2] == inputs


def _run(spark: SparkSession, source_dir: str, root: str, resume: bool, stop_after: int | None,
         namespace_prefix: str, calendar_start, calendar_end, views: bool = True) -> Models:
    models = Models(spark, source_dir, calendar_start=calendar_start, calendar_end=calendar_end)
    # Namespaces are created here, before any concurrent write registers a table in one.
    for layer in sorted({MODEL_LAYERS[name][0] for name in TABLE_INPUTS}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace_prefix}{layer} LOCATION '{root.rstrip('/')}/{layer}'")
    if views:
        for name, (layer, kind) in MODEL_LAYERS.items():
            if kind == "view":
                publish_view(models.get(name), name)

    # Tables may only be kept when they were built from exactly these raw files.
    inputs = input_fingerprint(spark, source_dir, calendar_start, calendar_end)

    rebuilt: set[str] = set()
    written = 0
    for level in TABLE_LEVELS:
        todo = []
        for name in level:
            keep = (resume and is_current(spark, root, name, inputs)
                    and not any(dep in rebuilt for dep in TABLE_INPUTS[name]))
            if keep:
                path = table_path(spark, root, name)
                register_table(spark, name, MODEL_LAYERS[name][0], path, root, namespace_prefix)
                models.use(name, spark.read.parquet(path))
            else:
                todo.append(name)
        if stop_after is not None and written + len(todo) > stop_after:
            todo = todo[:max(stop_after - written, 0)]
            _write_level(spark, models, todo, root, namespace_prefix, inputs)
            raise BuildInterrupted(f"stopped after {stop_after} tables")
        _write_level(spark, models, todo, root, namespace_prefix, inputs)
        rebuilt.update(todo)
        written += len(todo)
    return models


def _write_level(spark: SparkSession, models: Models, names: list[str], root: str, namespace_prefix: str,
                 inputs: str) -> None:
    """Write the given tables concurrently (independent Spark jobs), then serve them from storage."""
    if not names:
        return
    plans = {name: models.get(name) for name in names}
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(publish_table, spark, df, name, MODEL_LAYERS[name][0], root, namespace_prefix,
                                     inputs)
                   for name, df in plans.items()}
        stored = {name: f.result() for name, f in futures.items()}
    for name, df in stored.items():
        models.use(name, df)


def _report(spark: SparkSession, models: Models, root: str) -> DataFrame:
    counts = [models.get(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("relation"), F.lit(layer).alias("layer"),
                      F.lit(kind).alias("materialization"), "row_count")
              for name, (layer, kind) in MODEL_LAYERS.items()]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return publish_table(spark, shape(report, BUILD_REPORT).coalesce(1), "build_report", "reports", root)


def full_build(spark: SparkSession, source_dir: str, root: str | None = None, *,
               stop_after: int | None = None, namespace_prefix: str = "",
               calendar_start: dt.date | str = star.CALENDAR_START,
               calendar_end: dt.date | str = star.CALENDAR_END) -> DataFrame:
    """Build all 22 models from the raw tables; one report row per model with its row count.

    ``stop_after`` stops the build after that many tables were written (for testing
    restarts).
    """
    root = root or storage.output_root(spark)
    models = _run(spark, source_dir, root, False, stop_after, namespace_prefix, calendar_start, calendar_end)
    return _report(spark, models, root)


def resume_build(spark: SparkSession, source_dir: str, root: str | None = None, *,
                 namespace_prefix: str = "", calendar_start: dt.date | str = star.CALENDAR_START,
                 calendar_end: dt.date | str = star.CALENDAR_END) -> DataFrame:
    """Finish a build that stopped partway: keep committed tables, rebuild the others."""
    root = root or storage.output_root(spark)
    models = _run(spark, source_dir, root, True, None, namespace_prefix, calendar_start, calendar_end)
    return _report(spark, models, root)


def build_quality_report(spark: SparkSession, source_dir: str, root: str | None = None, *,
                         namespace_prefix: str = "") -> DataFrame:
    """Build all models, run the 51 data tests on them and store the report as ``reports.quality_report``."""
    root = root or storage.output_root(spark)
    models = _run(spark, source_dir, root, False, None, namespace_prefix, star.CALENDAR_START, star.CALENDAR_END)
    return publish_table(spark, quality.quality_report(models.get).coalesce(1), "quality_report", "reports", root,
                         namespace_prefix)


def build_scorecard(spark: SparkSession, source_dir: str, root: str | None = None, *,
                    namespace_prefix: str = "") -> DataFrame:
    """Build all tables, join the four marts and store the result as ``dashboards.monthly_kpi_scorecard``."""
    root = root or storage.output_root(spark)
    models = _run(spark, source_dir, root, False, None, namespace_prefix, star.CALENDAR_START, star.CALENDAR_END,
                  views=False)
    card = marts.monthly_kpi_scorecard(models.get("agg_executive"), models.get("agg_operations"),
                                       models.get("agg_commercial"), models.get("agg_cx"))
    return publish_table(spark, card.coalesce(1), "monthly_kpi_scorecard", "dashboards", root,
                         namespace_prefix).orderBy("metric_month")
