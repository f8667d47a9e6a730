"""Pinning a model's output to its declared columns and types."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@lru_cache(maxsize=None)
def parse_columns(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def shape(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Casting only narrows representation where the declaration says so (for example a
    rounded ratio to ``decimal(10,4)``); values that do not fit raise under ANSI rules.
    The projection is sent to Spark as one expression list.
    """
    current = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for f in parse_columns(ddl).fields:
        if current.get(f.name) == f.dataType:
            exprs.append(quoted(f.name))
        else:
            exprs.append(f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}")
    return df.selectExpr(*exprs)
