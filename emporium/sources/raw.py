"""Declared schemas of the nine raw marketplace tables and their readers.

Each raw table lives at ``{source_dir}/{name}.parquet``.  It is read with its declared
column names and types, every field nullable.  A file that lacks a declared column or
holds a value that cannot be read as the declared type fails the job instead of loading
partially: missing columns are caught from the file footer before any data is read, and
type changes go through ANSI casts, which raise on the first unreadable value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Source name -> declared schema.  Names are the raw tables as exported.
SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S)),
    "purchases": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY)),
    "payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _MONEY)),
    "reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _S), ("review_comment_title", _S),
        ("review_comment_message", _S), ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
        ("product_description_lenght", _I), ("product_photos_qty", _I), ("product_weight_g", _I),
        ("product_length_cm", _I), ("product_height_cm", _I), ("product_width_cm", _I)),
    "category_translation": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
    "merchants": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D), ("geolocation_lng", _D),
        ("geolocation_city", _S), ("geolocation_state", _S)),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)


class SourceSchemaError(ValueError):
    """A raw file does not carry the columns its declared schema needs."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "source") -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types.

    Columns the schema does not declare are dropped; a missing declared column raises.
    Columns whose stored type differs are cast under ANSI rules, so an unreadable value
    raises when the data is read rather than turning into NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceSchemaError(f"{name}: missing declared column(s) {', '.join(missing)}")
    exprs = []
    for f in schema.fields:
        name = "`" + f.name.replace("`", "``") + "`"
        same = present[f.name] == f.dataType
        exprs.append(name if same else f"CAST({name} AS {f.dataType.simpleString()}) AS {name}")
    return df.selectExpr(*exprs)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (S1)."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown source table {name!r}; known: {', '.join(RAW_TABLES)}")
    raw = spark.read.parquet(source_path(source_dir, name))
    return conform(raw, SCHEMAS[name], name)


@dataclass
class RawTables:
    """The raw tables of one source folder, read lazily and once per instance."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all nine raw tables and report one row per source.

    ``row_count`` counts rows as read (repeats included), ``column_count`` the declared
    columns and ``null_first_column`` the rows whose first declared column is NULL.  Each
    table is also published as a temporary view ``raw_<name>`` with its rows unchanged.
    The nine counts are computed by one aggregate per table and combined with a union,
    so the report is a single Spark job over the nine scans.
    """
    parts = []
    for name in RAW_TABLES:
        df = read_source(spark, source_dir, name)
        df.createOrReplaceTempView(f"raw_{name}")
        first = SCHEMAS[name].fields[0].name
        # Counting a column that is cast makes Spark read it, so a value that does not fit fails the job.
        stored = {f.name: f.dataType for f in spark.read.parquet(source_path(source_dir, name)).schema}
        cast = [F.count(f.name) for f in SCHEMAS[name].fields if stored[f.name] != f.dataType]
        rows = F.count(F.lit(1))
        parts.append(
            df.agg((F.greatest(rows, *cast) if cast else rows).alias("row_count"),
                   F.count_if(F.col(first).isNull()).alias("null_first_column"))
            .select(F.lit(name).alias("source_name"), "row_count",
                    F.lit(len(SCHEMAS[name].fields)).cast("int").alias("column_count"),
                    "null_first_column"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
