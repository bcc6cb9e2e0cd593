"""Sketch-based distinct counts against the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.plans import jobs


def _within(est, exact, tolerance):
    return abs(est - exact) <= tolerance * exact


def test_daily_estimates_are_exact_when_small_and_close_otherwise(spark, sf01):
    exact = jobs.daily_distinct_counts(spark, sf01)
    est = jobs.approx_daily_distinct_counts(spark, sf01)
    rows = exact.join(est, exact["order_date"].eqNullSafe(est["order_date"])).collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        for e, x in (("order_count_est", "order_count"), ("customers_est", "unique_customers")):
            if r[x] <= 100:
                assert r[e] == r[x]
            else:
                assert _within(r[e], r[x], 0.10)


def test_monthly_estimates_count_customers_once_per_month(spark, sf01):
    fact = jobs._fact(spark, sf01)
    d = F.col("order_date")
    exact = fact.groupBy(F.year(d).cast("bigint").alias("year"), F.month(d).cast("bigint").alias("month")).agg(
        F.count_distinct("customer_id").alias("exact")
    )
    est = jobs.approx_monthly_customers(spark, sf01)
    on = exact["year"].eqNullSafe(est["year"]) & exact["month"].eqNullSafe(est["month"])
    rows = exact.join(est, on, "full_outer").collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        if r["exact"] <= 100:
            assert r["customers_est"] == r["exact"]
        else:
            assert _within(r["customers_est"], r["exact"], 0.20)
