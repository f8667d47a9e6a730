"""Tables that take changes as plain Parquet."""

import pytest

from emporium.sources import storage
from emporium.sources.changes import ChangingTable

SCHEMA = "k string, v long"


def rows(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def make(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_batch_of_a_key_counts(spark, scratch_dir):
    table = ChangingTable(spark, f"{scratch_dir}/t", SCHEMA, "k")
    assert rows(table) == [] and table.last_batch() == -1
    table.write(make(spark, [("a", 1), ("b", 1), ("b", 1), (None, 1)]), 0, whole=True)
    table.write(make(spark, [("b", 2), ("c", 2), ("c", 3)]), 1)
    before = table.read()
    assert rows(table) == [("a", 1), ("b", 2), ("c", 2), ("c", 3), (None, 1)]
    table.write(make(spark, [("c", 4), (None, 4)]), 2)
    table.write(make(spark, [("c", 9)]), 2)  # the batch is known
    assert rows(table) == [("a", 1), ("b", 2), ("c", 4), (None, 4)]
    assert before.count() == 5


def test_without_a_key_rows_are_added(spark, scratch_dir):
    table = ChangingTable(spark, f"{scratch_dir}/t", SCHEMA)
    for number in range(3):
        table.write(make(spark, [("a", number), ("a", 7)]), number)
    assert rows(table) == [("a", 0), ("a", 1), ("a", 2), ("a", 7), ("a", 7), ("a", 7)]


def test_a_small_change_writes_little_and_large_ones_are_folded_in(spark, scratch_dir):
    table = ChangingTable(spark, f"{scratch_dir}/t", SCHEMA, "k", small_bytes=0)
    table.write(spark.range(200_000).selectExpr("cast(id as string) k", "id * id v"), 0, whole=True)
    whole = table.folders()
    table.write(make(spark, [("7", -1)]), 1)
    assert table.folders()[:1] == whole and len(table.folders()) == 2
    assert storage.total_bytes(spark, f"{table.path}/{table.folders()[1]}") < 10_000
    table.write(spark.range(100_000).selectExpr("cast(id as string) k", "-id v"), 2)
    assert len(table.folders()) == 1 and table.last_batch() == 2
    assert table.read().count() == 200_000 and table.read().where("k = '7'").first().v == -7
    few = ChangingTable(spark, table.path, SCHEMA, "k", max_changes=2)
    for number in (3, 4, 5):
        few.write(make(spark, [(str(number), 0)]), number)
    assert len(few.folders()) == 1 and few.read().where("v = 0").count() == 4


def test_a_batch_that_stops_halfway_stays_unseen(spark, scratch_dir):
    table = ChangingTable(spark, f"{scratch_dir}/t", SCHEMA, "k")
    table.write(make(spark, [("a", 1), ("b", 1)]), 0)
    with pytest.raises(Exception, match="(?i)stopped"):
        table.write(make(spark, [("a", 2), ("b", 2)]).repartition(2, "k").selectExpr(
            "k", "if(k = 'b', cast(raise_error('stopped') as bigint), v) v"), 1)
    # What a lost job leaves behind: files, but no mark of completion.
    make(spark, [("a", 3)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{table.path}/000000000001-change-lost")
    assert rows(table) == [("a", 1), ("b", 1)] and table.last_batch() == 0
    table.write(make(spark, [("a", 2), ("b", 2)]), 1)
    assert rows(table) == [("a", 2), ("b", 2)]


def test_other_sessions_read_a_published_table(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS changes_test")
    table = ChangingTable(spark, f"{scratch_dir}/t", SCHEMA, "k")
    table.write(make(spark, [("a", 1), ("b", 1)]), 0, whole=True)
    table.write(make(spark, [("a", 2)]), 1)
    table.publish("changes_test.t")
    assert sorted(map(tuple, spark.newSession().table("changes_test.t").collect())) == [("a", 2), ("b", 1)]


def test_stored_ids_take_little_more_than_half_their_length(spark, scratch_dir):
    table = ChangingTable(spark, f"{scratch_dir}/t", SCHEMA, "k")
    table.write(spark.range(20_000).selectExpr("md5(string(id)) AS k", "0L AS v"), 0, whole=True)
    assert storage.total_bytes(spark, table.path) < 20_000 * 32 * 0.7


def test_added_rows_are_not_copied_however_many(spark, scratch_dir):
    table = ChangingTable(spark, f"{scratch_dir}/t", SCHEMA, small_bytes=0)
    table.write(make(spark, [("a", 0)]), 0, whole=True)
    table.write(spark.range(5_000).selectExpr("cast(id as string) k", "id v"), 1)
    assert len(table.folders()) == 2 and table.read().count() == 5_001
    assert table.batch(1).count() == 5_000 and table.batch(2) is None


def test_a_single_change_is_read_as_it_is(spark, scratch_dir):
    table = ChangingTable(spark, f"{scratch_dir}/t", SCHEMA, "k")
    table.write(make(spark, [("a", 1), ("b", 1)]), 0, whole=True)
    table.write(make(spark, [("b", 2), ("b", 3), (None, 4)]), 1)
    assert "LeftSemi" not in table.read()._jdf.queryExecution().optimizedPlan().toString()
    assert rows(table) == [("a", 1), ("b", 2), ("b", 3), (None, 4)]
