from decimal import Decimal

from pyspark.sql import functions as F

from emporium.operators import date_spine, latest_per_key, top_n_per_group, top_share


def test_top_share_ranks_with_ties(spark):
    rows = [("m", f"s{i}", Decimal(i)) for i in range(1, 12)]
    rows += [("t", "a", Decimal(40)), ("t", "b", Decimal(40)), ("t", "c", Decimal(20))]
    rows += [("one", "x", Decimal(5))]
    df = spark.createDataFrame(rows, "g string, e string, v decimal(28,2)")
    got = {r.g: r.top_share for r in top_share(df, "g", "v").collect()}
    assert got == {"m": Decimal("0.3182"), "t": Decimal("0.8000"), "one": Decimal("1.0000")}


def test_top_share_selects_like_percent_rank(spark):
    for n, expected in [(1, 1), (10, 1), (11, 2), (20, 2), (21, 3)]:
        df = spark.createDataFrame([("g", f"s{i}", Decimal(1000 - i)) for i in range(n)],
                                   "g string, e string, v decimal(28,2)")
        top = sum(1000 - i for i in range(expected))
        total = sum(1000 - i for i in range(n))
        got = top_share(df, "g", "v", scale=6).first().top_share
        assert got == (Decimal(top) / Decimal(total)).quantize(Decimal("0.000001")), n


def test_top_share_null_value_ranks_first(spark):
    df = spark.createDataFrame([("g", "a", None), ("g", "b", Decimal(10))] +
                               [("g", f"s{i}", Decimal(1)) for i in range(9)],
                               "g string, e string, v decimal(28,2)")
    # 11 entities: the NULL one takes rank 1, the 10 takes rank 2 (percent rank 0.1).
    assert top_share(df, "g", "v").first().top_share == Decimal("0.5263")


def test_latest_per_key_prefers_values_over_null_and_keeps_rows_whole(spark):
    df = spark.createDataFrame(
        [("o1", None, "a", 1), ("o1", 5, "b", 2), ("o1", 5, "c", 3), ("o2", None, "d", 4), (None, 9, "e", 5)],
        "k string, t int, id string, v int")
    got = {r.k: (r.t, r.id, r.v) for r in latest_per_key(df, "k", ["t", "id"], ["k", "t", "id", "v"]).collect()}
    assert got == {"o1": (5, "c", 3), "o2": (None, "d", 4), None: (9, "e", 5)}


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("a", i) for i in range(30)] + [("b", 1)], "g string, v int")
    out = top_n_per_group(df, "g", [F.col("v").desc()], 3, "r").collect()
    assert sorted((r.g, r.v, r.r) for r in out) == [("a", 27, 3), ("a", 28, 2), ("a", 29, 1), ("b", 1, 1)]


def test_date_spine_excludes_end(spark):
    assert date_spine(spark, "2016-01-01", "2019-01-01").count() == 1096
    assert date_spine(spark, "2019-01-01", "2016-01-01").count() == 0


def test_top_share_matches_percent_rank_across_magnitudes(spark):
    import random

    from pyspark.sql import Window
    rnd = random.Random(5)
    # Made-up revenues spanning zero, negatives, NULLs, ties and several orders of magnitude.
    values = [None, None, Decimal(0), Decimal("-3.50"), Decimal("-120.00")]
    values += [Decimal(rnd.choice([1, 7, 7, 15, 99, 240, 1000, 5000, 123456])) for _ in range(60)]
    values += [Decimal(str(round(rnd.uniform(0.01, 900000), 2))) for _ in range(140)]
    df = spark.createDataFrame([("g", f"e{i}", v) for i, v in enumerate(values)], "g string, e string, v decimal(28,2)")
    pr = df.withColumn("pr", F.percent_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())))
    want = pr.agg((F.sum(F.when(F.col("pr") <= 0.10, F.col("v"))) / F.sum("v")).alias("s")).first().s
    got = top_share(df, "g", "v", scale=6).first().top_share
    assert got == Decimal(want).quantize(Decimal("0.000001"))


def test_values_in_a_narrow_band_are_ranked_by_several_tasks(spark):
    from emporium.operators.ranking import _value_ranges

    df = spark.range(5000).select(F.lit("g").alias("g"), (F.lit(100000) + F.col("id") / 100).cast("decimal(28,2)").alias("v"))
    sizes = {r._bucket: r["count"] for r in _value_ranges(df, "g", "v").groupBy("_bucket").count().collect()}
    assert len(sizes) > 50 and max(sizes.values()) < 200
    # The dearest tenth of 5,000 nearly equal values: ranks 0 to 499.
    top = sum(100000 + n / 100 for n in range(4500, 5000))
    assert float(top_share(df, "g", "v", scale=6).first().top_share) == round(top / sum(100000 + n / 100 for n in range(5000)), 6)
