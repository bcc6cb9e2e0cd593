"""A hand-computed case from responses to monthly sales, and its variations."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from salesmart.operators import metrics, orders as O
from salesmart.plans.warehouse import table_plans
from salesmart.sources import responses
from tests import orders_fixture as fx

LOADED_AT = dt.datetime(2025, 11, 19, 3, 0, tzinfo=dt.timezone.utc)
D15, D17, D18 = dt.date(2025, 11, 15), dt.date(2025, 11, 17), dt.date(2025, 11, 18)


def _tables(area):
    plans = table_plans(area.headers(), area.lines(), LOADED_AT)
    return {name: plan() for name, plan in plans.items()}


def test_rejection_reasons_in_order(spark):
    good = fx.worked_orders()["2025-11-15"][0]
    bad_type = dict(good, subtotal="100")
    bad_count = dict(good, items_count=1.5)
    no_items = dict(good, items=None)
    item_missing = dict(good, items=[{"item_id": "1"}])
    rows = [
        (1, fx.SOURCE, D15, dt.datetime(2025, 11, 16), 503, '{"detail": "upstream timeout"}'),
        (2, fx.SOURCE, D15, dt.datetime(2025, 11, 16), 200, '{"orders": [{"order_id": "A"'),
        (3, fx.SOURCE, D15, dt.datetime(2025, 11, 16), 200, '{"detail": "x"}'),
        (4, fx.SOURCE, D15, dt.datetime(2025, 11, 16), 200, json.dumps({"orders": [item_missing]})),
        (5, fx.SOURCE, D15, dt.datetime(2025, 11, 16), 200, json.dumps({"orders": [no_items]})),
        (6, fx.SOURCE, D15, dt.datetime(2025, 11, 16), 200, json.dumps({"orders": [bad_type]})),
        (7, fx.SOURCE, D15, dt.datetime(2025, 11, 16), 200, json.dumps({"orders": [bad_count]})),
        (8, fx.SOURCE, D15, dt.datetime(2025, 11, 16), 200, json.dumps({"orders": [good], "coupon": 1})),
        (8, fx.SOURCE, D15, dt.datetime(2025, 11, 16), 200, json.dumps({"orders": [good], "coupon": 1})),
    ]
    reasons = {r["response_id"]: r["reason"] for r in responses.rejected_responses(fx.batches(spark, rows)).collect()}
    assert reasons == {1: "http_status", 2: "malformed_json", 3: "missing_orders", 4: "missing_key",
                       5: "items_not_array", 6: "bad_type", 7: "bad_type"}


def test_latest_valid_response_wins(spark):
    days = fx.worked_orders()
    first = fx.batches_rows({"2025-11-15": days["2025-11-15"]}, first_id=1, fetched=dt.datetime(2025, 11, 16))
    later = fx.batches_rows({"2025-11-15": days["2025-11-15"][:1]}, first_id=2, fetched=dt.datetime(2025, 11, 17))
    broken = [(3, fx.SOURCE, D15, dt.datetime(2025, 11, 18), 200, '{"orders": [')]
    b = fx.batches(spark, first + later + broken + later)
    chosen = [r["response_id"] for r in responses.effective_responses(b).collect()]
    assert chosen == [2]


def test_enrichment_of_a_header_without_address_or_amounts(spark):
    rows = [("A", "2024-02-29", "Mitre 5", 80.0, 6.0, 33.335, 3), ("B", None, None, 0.0, 0.0, 12.5, 0)]
    headers = spark.createDataFrame(
        rows, "order_id string, order_date string, shipping_address string, subtotal double, discount_total double, "
        "total_amount double, items_count bigint",
    )
    a, b = sorted(O.enrich_orders(headers).collect(), key=lambda r: r["order_id"])
    assert (a["order_date"], a["discount_pct"], a["avg_item_price"], a["shipping_address"]) == (dt.date(2024, 2, 29), 7.5, 11.11, "Mitre 5")
    assert (b["order_date"], b["shipping_address"]) == (None, "Sin dirección")


def test_kpis_of_no_orders(spark):
    none = spark.createDataFrame([], "total_amount double, items_count bigint, discount_total double")
    k = metrics.order_kpis(none).first()
    assert (k["revenue"], k["order_count"], k["avg_ticket"]) == (0.0, 0, None)
