import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.functions import (date_key, days_between, hours_between, normalize_text_key, packed_id, ratio, score_to_int,
                                seconds_between, surrogate_key, unpacked_id)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_hour_and_day_boundaries(spark):
    df = spark.createDataFrame(
        [(ts("2017-01-10 10:59:00"), ts("2017-01-10 11:01:00")),
         (ts("2017-01-10 11:01:00"), ts("2017-01-10 10:59:00")),
         (ts("2017-01-10 23:59:00"), ts("2017-01-11 00:01:00")),
         (ts("2017-01-10 23:59:00"), None)],
        "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(hours_between("a", "b").alias("h"), days_between("a", "b").alias("d")).collect()
    assert [(r.h, r.d) for r in rows] == [(1, 0), (-1, 0), (1, 1), (None, None)]


def test_time_arithmetic_ignores_session_zone(spark):
    df = spark.createDataFrame([(ts("2017-10-15 00:30:00"), ts("2017-10-15 02:10:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = df.select(hours_between("a", "b").alias("h"), seconds_between("a", "b").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == 2
    assert row.s == Decimal("6000.000000")


def test_ratio_rounds_half_away_from_zero(spark):
    row = spark.range(1).select(
        ratio(F.lit(57), F.lit(800), 4).alias("a"), ratio(F.lit(201), F.lit(200), 2).alias("b"),
        ratio(F.lit(1), F.lit(0), 4).alias("c"), ratio(F.lit(-1), F.lit(8), 2).alias("d")).first()
    assert row.a == Decimal("0.0713") and row.b == Decimal("1.01") and row.c is None
    assert row.d == Decimal("-0.13")


def test_score_text_to_int(spark):
    df = spark.createDataFrame([("4",), ("4.0",), ("4.5",), (None,), ("0",)], "s string")
    assert [r.v for r in df.select(score_to_int("s").alias("v")).collect()] == [4, 4, 5, None, 0]
    with pytest.raises(Exception):
        spark.createDataFrame([("x",)], "s string").select(score_to_int("s")).collect()


def test_surrogate_key_and_date_key(spark):
    row = spark.range(1).select(surrogate_key(F.lit("a")).alias("k"),
                                date_key(F.lit(ts("2016-01-03 23:00:00")).cast("timestamp_ntz")).alias("d")).first()
    assert row.k == "0cc175b9c0f1b6a831c399e269772661"
    assert row.d == 20160103


def test_city_key_ignores_case_accents_and_spacing(spark):
    names = ["São Paulo", "SAO PAULO", "  sao   paulo ", "São Paulo", "são\tpaulo"]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    keys = {r.k for r in df.select(normalize_text_key("c").alias("k")).collect()}
    assert keys == {"sao paulo"}


def test_distance_to_an_unknown_place_is_unknown(spark):
    from emporium.functions import haversine_km

    rows = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 180.0), (2, 0.0, 0.0, 0.0, 0.0), (3, 0.0, None, 0.0, 1.0), (4, 0.0, 0.0, None, None)],
                                 "id int, a double, b double, c double, d double")
    got = {r.id: r.km for r in rows.select("id", haversine_km("a", "b", "c", "d").alias("km")).collect()}
    assert got == {1: pytest.approx(20015.0868), 2: 0.0, 3: None, 4: None}


def test_packed_ids_keep_every_text(spark):
    # Made-up ids: hexadecimal ones, and others that come close to them in text or packed length.
    ids = ["0" * 32, "a1" * 16, "A1" * 16, "a1" * 16 + "\n", "0" * 31, "x" * 16, "é" * 8, "", "c1", None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("p"))
    rows = packed.select("id", unpacked_id("p").alias("back"), F.length("p").alias("n")).collect()
    assert all(r.id == r.back for r in rows) and [r.id for r in rows if r.n == 16] == ids[:2]
    assert packed.select("p").distinct().count() == len(ids)
