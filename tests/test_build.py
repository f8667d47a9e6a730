import pytest

from emporium import jobs
from emporium.plans.build import BuildInterrupted, full_build, resume_build, table_path
from emporium.plans.incremental import incremental_customer_merge
from emporium.plans.models import MODEL_LAYERS


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_build_publishes_views_and_tables(spark, sf001, scratch_dir):
    report = {r.relation: r for r in full_build(spark, sf001, f"{scratch_dir}/out").collect()}
    assert set(report) == set(MODEL_LAYERS)
    assert report["stg_orders"].materialization == "view" and report["fct_orders"].layer == "facts"
    assert report["agg_cx"].layer == "cx" and report["dim_dates"].row_count == 1096
    assert spark.table("facts.fct_orders").count() == report["fct_orders"].row_count
    assert spark.table("stg_orders").count() == report["stg_orders"].row_count


def test_rerun_is_identical_and_resume_matches_clean_build(spark, sf001, scratch_dir):
    clean = f"{scratch_dir}/clean"
    full_build(spark, sf001, clean)
    before = spark.read.parquet(table_path(spark, clean, "agg_commercial")).collect()
    full_build(spark, sf001, clean)
    assert spark.read.parquet(table_path(spark, clean, "agg_commercial")).collect() == before

    broken = f"{scratch_dir}/broken"
    with pytest.raises(BuildInterrupted):
        full_build(spark, sf001, broken, stop_after=5)
    resume_build(spark, sf001, broken)
    for name, (_, kind) in MODEL_LAYERS.items():
        if kind == "table":
            assert same_rows(spark.read.parquet(table_path(spark, clean, name)),
                             spark.read.parquet(table_path(spark, broken, name))), name


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_incremental_merge_equals_full_rebuild(spark, folder, scratch_dir, request):
    source = request.getfixturevalue(folder)
    merged = incremental_customer_merge(spark, source, f"{scratch_dir}/inc")
    full = jobs.dim_customers(spark, source)
    assert merged.count() == full.count() == merged.select("customer_unique_id").distinct().count()
    assert same_rows(merged, full)


def test_results_follow_the_raw_files_and_outlive_later_builds(spark, tmp_path):
    from emporium.sources.raw import SCHEMAS
    from tests.golden import ORDERS, write_tables

    folder = write_tables(spark, str(tmp_path / "raw"))
    full_build(spark, folder)
    before = jobs.agg_executive(spark, folder)
    rows = before.collect()

    # One made-up order is dropped.
    spark.createDataFrame([o for o in ORDERS if o[0] != "o2"], SCHEMAS["purchases"]).coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/purchases.parquet")
    after = jobs.agg_executive(spark, folder).collect()
    assert after != rows
    assert before.collect() == rows
    assert spark.table("executive.agg_executive").orderBy("metric_month").collect() == after
