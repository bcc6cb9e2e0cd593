"""Physical plans: pushdown, pruning, no Python in the data path, bounded shuffles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans import jobs

LOADED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.delivered_orders(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,delivered)]" in plan


def test_fact_scans_only_needed_columns_and_runs_no_python(spark, sf001):
    plan = _plan(jobs.sales_daily(spark, sf001))
    daily = _plan(jobs._daily(spark, sf001))
    assert "ReadSchema: struct<order_id:string,quantity:bigint,discount_percentage:double" in daily
    for p in (plan, daily):
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_top_k_windows_limit_groups_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(jobs.top_products_monthly(spark, sf001))
    assert "WindowGroupLimit" in _plan(jobs.daily_order_cap(spark, sf001))
    assert "WindowGroupLimit" in _plan(jobs.fetch_day_responses(spark, sf001))


def test_responses_are_parsed_once(spark, sf001):
    plan = _plan(jobs.order_headers(spark, sf001))
    assert plan.count("from_json(ArrayType(StructType(StructField(orders") == 1


def test_no_join_to_the_date_dimension(spark, sf001):
    plan = _plan(jobs.fact_with_calendar(spark, sf001))
    assert plan.count("Join") == 1


def test_hot_order_id_is_split_by_the_skew_join(spark):
    from salesmart.operators import star

    # Made-up rows: one order id carries most lines and was staged twice.
    hot_lines = spark.range(60_000).selectExpr("'ORD-HOT' AS order_id", "sha2(CAST(id AS STRING), 256) AS item_id")
    cold_lines = spark.range(4_000).selectExpr("concat('ORD-', id) AS order_id", "'1' AS item_id")
    headers = spark.range(4_000).selectExpr("concat('ORD-', id) AS order_id", "id AS total").unionByName(
        spark.range(2).selectExpr("'ORD-HOT' AS order_id", "id AS total")
    )
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = star.lines_join_orders(hot_lines.unionByName(cold_lines), headers)
        counted = joined.agg(F.count(F.lit(1)).alias("n"), F.max("item_id").alias("any_item"))
        assert counted.collect()[0]["n"] == 60_000 * 2 + 4_000
        final = _plan(counted)
        assert "isFinalPlan=true" in final and "SortMergeJoin(skew=true)" in final
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
