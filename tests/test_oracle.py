"""Each job with an SQL statement in emporium/sql must return exactly what DuckDB returns for it."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from emporium import jobs
from emporium.oracle import ORACLE_SQL
from emporium.sources import RAW_TABLES


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, float):
        return f"{value:.6g}"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def rows(records):
    return Counter(tuple(norm(v) for v in r) for r in records)


def duck(folder, sql):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    got = rows(getattr(jobs, name)(spark, source).collect())
    want = rows(duck(source, ORACLE_SQL[name]))
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
