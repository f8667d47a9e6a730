"""Results must not depend on how rows are partitioned or on the session time zone."""

import pytest

from emporium import jobs

JOBS = ["agg_executive", "agg_operations", "agg_commercial", "int_orders_enriched", "seller_monthly_performance",
        "repeat_purchase_gaps", "review_response_times", "approx_delivery_time_quantiles"]


def snapshot(spark, name, source):
    return sorted(tuple(r) for r in getattr(jobs, name)(spark, source).collect())


@pytest.mark.parametrize("name", JOBS)
def test_partitioning_and_zone_do_not_change_results(spark, odd_dir, name):
    base = snapshot(spark, name, odd_dir)
    parts, zone = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert snapshot(spark, name, odd_dir) == base
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert snapshot(spark, name, odd_dir) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.session.timeZone", zone)
