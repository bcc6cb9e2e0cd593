"""Jobs on small made-up inputs, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from salesmart.functions import expressions as X
from salesmart.operators import orders as O
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import order_service, responses
from salesmart.sources.tables import read_or_empty
from tests import orders_fixture as fx

DAY = dt.date(2025, 11, 15)
LATER = dt.datetime(2025, 11, 16, 2, 0)


def _order(number, status="delivered"):
    line = fx.item("1", "PRD-1", "Mate", 2, 10.5, 0, 0, 21, 0, 21)
    return fx.order(f"ORD-{number}", "CUST-1", "2025-11-15", status, "CABA", "Palermo", "1425", 100, 0, 21, 0, 121, 1, [line])


def test_daily_order_cap_takes_null_ids_last(spark):
    rows = [(DAY, None, 1.0), (DAY, None, 2.0)] + [(DAY, f"ORD-{n:02}", float(n)) for n in range(25)]
    capped = O.daily_order_cap(spark.createDataFrame(rows, "run_date date, order_id string, total_amount double")).collect()
    assert sorted(r["order_id"] for r in capped) == [f"ORD-{n:02}" for n in range(20)]


def test_calendar_names(spark):
    row = spark.range(1).select(
        X.weekday_name(X.F.lit(dt.date(2024, 2, 29))).alias("weekday"), X.month_name(X.F.lit(dt.date(2024, 2, 29))).alias("month"),
        X.day_type(X.F.lit(dt.date(2024, 3, 2))).alias("kind"), X.province_region(X.F.lit("Mendoza")).alias("region"),
    ).first()
    assert tuple(row) == ("Jueves", "Febrero", "Fin de semana", "Cuyo")


def test_a_repeated_key_is_json_and_copies_count_once(spark):
    text = json.dumps({"orders": [_order(1)]})
    twice = text.replace('"status": "delivered"', '"status": "pending", "status": "delivered"')
    rows = [(1, fx.SOURCE, DAY, LATER, 200, twice)] * 2 + [(2, fx.SOURCE, DAY, LATER, 200, '[{"orders": []}]'), (3, fx.SOURCE, DAY, LATER, 200, text[:-9])]
    found = sorted((r["response_id"], r["reason"]) for r in responses.checked_responses(fx.batches(spark, rows)).collect())
    assert found == [(1, None), (2, "missing_orders"), (3, "malformed_json")]


def test_a_limited_answer_that_may_be_cut_fails(tmp_path):
    (tmp_path / "day").write_text(json.dumps({"orders": [_order(n) for n in range(3)]}))
    request = order_service.DayRequest(f"file://{tmp_path}", DAY)
    fetch = lambda limit: list(order_service._Fetcher({"url": "{base}/day", "limit": limit}).fetch(request))
    assert len(fetch("4")) == len(fetch("")) == 1
    with pytest.raises(RuntimeError):
        fetch("3")


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path), "a int").count()


def test_temporary_views_are_no_warehouse_tables(spark):
    spark.range(1).createOrReplaceTempView("by_hand_view")
    warehouse = Warehouse.fresh(spark, "by_hand")
    warehouse.save(spark.range(3), "numbers")
    assert [tuple(r) for r in warehouse.row_counts().collect()] == [("numbers", 3)]
    spark.catalog.dropTempView("by_hand_view")
