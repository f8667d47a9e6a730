from decimal import Decimal
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from emporium import streaming
from emporium.plans.models import Models


def split_into_files(spark, source, table, folder, parts=4):
    """Write the raw table as several files, as a feed that arrives in pieces."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, piece in enumerate(pieces):
        path = f"{folder}/part-{i}"
        piece.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def feed(spark, paths, folder, upto):
    """Move the first ``upto`` pieces into the watched folder (copies made by the test)."""
    for i, path in enumerate(paths[:upto]):
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(folder)


def test_payment_totals_survive_restart(spark, odd_dir, scratch_dir):
    paths = split_into_files(spark, odd_dir, "payments", f"{scratch_dir}/pieces")
    watched, log, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    feed(spark, paths, watched, 2)
    streaming.run_order_payment_totals(spark, watched, log, ckpt).awaitTermination()
    for p in paths[2:]:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(watched)
    streaming.run_order_payment_totals(spark, watched, log, ckpt).awaitTermination()
    # A third run with nothing new must not change anything.
    streaming.run_order_payment_totals(spark, watched, log, ckpt).awaitTermination()
    got = streaming.order_payment_totals_table(spark, log)
    want = Models(spark, odd_dir).int_order_payments.drop("primary_payment_type")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_review_never_replaced_by_older_late_arrival(spark, odd_dir, scratch_dir):
    paths = split_into_files(spark, odd_dir, "reviews", f"{scratch_dir}/pieces")
    watched, log, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    for i, p in enumerate(paths):
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(watched)
        streaming.run_latest_review_per_order(spark, watched, log, ckpt).awaitTermination()
    got = streaming.latest_review_table(spark, log)
    m = Models(spark, odd_dir)
    want = (m.int_orders_enriched.where(F.col("review_id").isNotNull())
            .select("order_id", "review_id", "review_score", "review_creation_date"))
    known = got.join(m.stg_orders.select("order_id"), "order_id", "left_semi").drop("review_answer_timestamp")
    assert known.exceptAll(want).count() == 0 and want.exceptAll(known).count() == 0


def test_daily_orders_equal_batch(spark, sf001, scratch_dir):
    paths = split_into_files(spark, sf001, "purchases", f"{scratch_dir}/pieces", parts=3)
    watched, log, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    m = Models(spark, sf001)
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(watched)
        streaming.run_daily_orders(spark, watched, log, ckpt).awaitTermination()
    got = streaming.daily_orders_table(spark, log, m.stg_items)
    orders = m.stg_orders.where(F.col("order_purchase_timestamp").isNotNull())
    want = (orders.join(m.int_order_items, "order_id", "left")
            .groupBy(F.to_date("order_purchase_timestamp").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
                 (F.coalesce(F.sum("total_items_price"), F.lit(0))
                  + F.coalesce(F.sum("total_freight_value"), F.lit(0))).cast("decimal(38,2)").alias("items_value")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("name", ["stream_daily_orders", "stream_latest_review_per_order", "stream_order_payment_totals"])
def test_jobs_stream_single_files_and_folders_alike(spark, sf001, tmp_path, name):
    from emporium import jobs

    for table in ("purchases", "reviews", "payments", "order_items"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    one, many = (getattr(jobs, name)(spark, source) for source in (sf001, str(tmp_path)))
    assert one.count() > 0
    assert one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_a_stream_that_stops_while_it_writes_loses_nothing(spark, scratch_dir, monkeypatch):
    from emporium.sources.changes import ChangingTable
    from emporium.sources.raw import SCHEMAS

    watched, log, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"

    def arrive(rows):  # payments made up for the test
        spark.createDataFrame([(o, n, "voucher", 1, Decimal(v)) for o, n, v in rows], SCHEMAS["payments"]) \
            .coalesce(1).write.mode("append").parquet(watched)
        streaming.run_order_payment_totals(spark, watched, log, ckpt).awaitTermination()

    def totals():
        return {r.order_id: int(r.total_payment_value) for r in streaming.order_payment_totals_table(spark, log).collect()}

    arrive([("a", 1, "5"), ("b", 1, "7")])
    save = ChangingTable._save

    def stop(self, rows, number, kind):
        # Half of the rows are on disk, and the folder has no mark of completion.
        save(self, rows.limit(1), number, kind)
        folder = max(Path(log).iterdir(), key=lambda f: f.stat().st_mtime)
        (folder / "_SUCCESS").rename(folder / "_stopped")
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ChangingTable, "_save", stop)
        with pytest.raises(Exception, match="stopped"):
            arrive([("a", 2, "1"), ("c", 1, "2")])
    assert totals() == {"a": 5, "b": 7}
    streaming.run_order_payment_totals(spark, watched, log, ckpt).awaitTermination()
    assert totals() == {"a": 6, "b": 7, "c": 2}
