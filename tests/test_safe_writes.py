"""Writes that stop half-way, late responses, and jobs that keep their record; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from salesmart.config import new_run_dir
from salesmart.operators import metrics, reruns, star
from salesmart.plans import jobs
from salesmart.plans.warehouse import WAREHOUSE_TABLES, Warehouse, build_warehouse
from tests import orders_fixture as fx

D15, D16, D17, D18 = (dt.date(2025, 11, day) for day in (15, 16, 17, 18))
CHECKED = dt.datetime(2025, 11, 20)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _failing(spark, columns):
    """Rows of the given shape that cannot be computed."""
    return spark.range(1).select(*[F.raise_error(F.lit("stopped")).cast(kind).alias(name) for name, kind in columns])


def test_a_failed_refresh_keeps_the_old_table(spark):
    wh = Warehouse.fresh(spark, "safe_refresh")
    wh.save(spark.range(3), "numbers")
    for failing in (_failing(spark, [("id", "bigint")]), _failing(spark, [("other", "string")])):
        with pytest.raises(Exception, match="stopped"):
            wh.save(failing, "numbers")
        assert _rows(wh.table("numbers"), "id") == [(0,), (1,), (2,)]
    wh.save(wh.table("numbers").where("id > 0"), "numbers")  # a table may be replaced by a query on itself
    assert _rows(wh.table("numbers"), "id") == [(1,), (2,)]
    wh.save(spark.range(2).select(F.col("id").cast("string").alias("name")), "numbers")
    assert _rows(wh.table("numbers"), "name") == [("0",), ("1",)]


def _arriving(spark, number, source, hour=12):
    """A made-up response of one source for the 15th."""
    rows = fx.batches_rows({"2025-11-15": fx.worked_orders()["2025-11-15"]}, number, dt.datetime(2025, 11, 16, hour))
    return fx.batches(spark, rows).withColumn("source", F.lit(source))


def _stored_files(root):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def test_named_jobs_keep_their_record_and_target(spark, sf001):
    root = new_run_dir(spark, "kept-catchup")
    assert jobs.catchup_missing_days(spark, sf001, root=root).count() > 0
    assert jobs.catchup_missing_days(spark, sf001, root=root).count() == 0
    target = Warehouse.fresh(spark, "kept").database
    for _ in range(2):
        counts = jobs.build_warehouse(spark, sf001, database=target)
    assert {t.name for t in spark.catalog.listTables(target) if not t.isTemporary} == set(WAREHOUSE_TABLES) == {r["table_name"] for r in counts.collect()}


def test_trend_compares_weeks_a_year_apart(spark):
    first = dt.date(2024, 1, 1)
    on = lambda day: first + dt.timedelta(days=day)
    daily = spark.createDataFrame([(on(0), 10.1), (on(6), 0.2), (on(8), 5.0), (on(371), 20.6), (None, 9.0)], "order_date date, revenue double")
    rows = {r["order_date"]: tuple(r)[1:] for r in metrics.sales_trend(daily).collect()}
    assert sorted(rows) == [on(day) for day in range(372)]
    assert rows[on(0)] == (10.1, None, None, None) and rows[on(1)] == (0.0, None, None, None)
    assert rows[on(6)] == (0.2, 10.3, None, None) and rows[on(8)] == (5.0, 5.2, None, None) and rows[on(20)] == (0.0, 0.0, None, None)
    assert rows[on(370)] == (0.0, 0.0, 10.3, 0.0) and rows[on(371)] == (20.6, 20.6, 0.2, 103.0)
    assert metrics.sales_trend(daily.where("order_date is null")).count() == 0


def test_gaps_are_days_without_a_valid_response(spark):
    at = lambda hour: dt.datetime(2025, 11, 20, hour)
    rows = [
        (1, "a", D15, at(1), 200, '{"orders": []}'), (2, "a", D15, at(2), 503, "{}"), (3, "a", D17, at(1), 200, "{"), (4, "a", D17, at(2), 503, "{}"),
        (4, "a", D17, at(2), 503, "{}"), (5, "b", D17, at(1), 200, '{"orders": []}'),
    ]
    history = spark.createDataFrame([(D16, "success"), (D16, "failed"), (D17, "running")], "logical_date date, state string")
    found = _rows(reruns.fetch_gaps(fx.batches(spark, rows), history), "source", "run_date", "attempts", "last_reason", "run_succeeded")
    assert found == [("a", D16, 0, None, True), ("a", D17, 2, "http_status", False), ("b", D15, 0, None, False), ("b", D16, 0, None, True)]
    assert reruns.fetch_gaps(fx.batches(spark, rows), history, D18, D18).count() == 2


FACT = "order_date date, order_id string, customer_id string, product_code string, product_name string, province string, quantity bigint, line_total double"


def test_summaries_of_a_few_sales(spark):
    fact = spark.createDataFrame(
        [
            (D15, "A", "C1", "P1", "Mate", "CABA", 1, 10.0), (D15, "A", "C1", "P2", "Yerba", "CABA", 2, 5.5), (D15, "B", None, "P1", "Mate", "Salta", 1, 10.0),
            (D17, "C", "C1", "P2", "Yerba", None, 4, 11.0), (None, "D", "C2", "P1", "Mate", "CABA", 1, 1.0),
        ],
        FACT,
    )
    counts = {r["order_date"]: (r["order_count"], r["unique_customers"]) for r in metrics.daily_distinct_counts(fact).collect()}
    assert counts == {D15: (2, 1), D17: (1, 1), None: (1, 1)}
    dated = star.fact_with_calendar(fact.where("order_id = 'C'").withColumn("sale_key", F.lit("k"))).first()
    assert (dated["year"], dated["month"], dated["quarter"], dated["month_name"], dated["weekday_name"]) == (2025, 11, 4, "Noviembre", "Lunes")
    daily = spark.createDataFrame([(D15, 2025, 11, 25.5), (D17, 2025, 11, 11.01), (None, None, None, 1.0)], "order_date date, year bigint, month bigint, revenue double")
    rates = {r["month"]: (r["sales_days"], r["revenue"], r["avg_daily_revenue"]) for r in metrics.monthly_run_rate(daily).collect()}
    assert rates == {11: (2, 36.51, 18.26), None: (0, 1.0, None)}
    regions = {(r["month"], r["region"]): r["revenue"] for r in metrics.sales_by_region_monthly(fact).collect()}
    assert regions[(11, "Centro")] == 15.5 and sum(regions.values()) == 37.5
