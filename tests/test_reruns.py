"""Rerun audit and per-source daily sales on hand-built responses.

All orders, ids and services here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from salesmart.operators import metrics, reruns
from salesmart.sources import responses
from tests import orders_fixture as fx

DAY = dt.date(2025, 11, 15)
OTHER = "https://other.test.example/api"


def _o(order_id, status, items=()):
    return fx.order(order_id, "C1", "2025-11-15", status, "CABA", "Palermo", "1425", 100, 0, 0, 0, 100,
                    len(items), list(items))


def _row(rid, hours, orders, source=fx.SOURCE, day=DAY, status=200, body=None):
    body = body if body is not None else json.dumps({"orders": orders})
    return (rid, source, day, dt.datetime(2025, 11, 16, hours, 0), status, body)


def _changes(spark, rows):
    out = reruns.response_changes(fx.batches(spark, rows)).collect()
    return {(r["source"], r["run_date"]): r.asDict() for r in out}


def test_rerun_counts_added_dropped_and_changed(spark):
    first = [_o("A", "pending"), _o("B", "delivered"), _o(None, "delivered"), _o("C", None)]
    second = [_o("A", "delivered"), _o("A", "cancelled"), _o(None, "delivered"), _o("C", "shipped"), _o("D", "x")]
    rows = [
        _row(1, 2, first),
        _row(2, 5, second), _row(2, 5, second),          # stored twice: one response
        _row(3, 9, [], status=503),                       # a later failed fetch does not count
        _row(4, 10, None, body='{"orders": [{"order_id"'),  # nor does a cut-off body
        _row(5, 3, [_o("Z", "delivered")], source=OTHER),  # fetched once: no rerun
    ]
    got = _changes(spark, rows)
    assert set(got) == {(fx.SOURCE, DAY)}
    r = got[(fx.SOURCE, DAY)]
    assert (r["previous_response_id"], r["effective_response_id"]) == (1, 2)
    # A changes status (judged by its first position); B dropped; D added; the null id stays
    # delivered; C goes from null to shipped.
    assert (r["previous_orders"], r["effective_orders"]) == (4, 4)
    assert (r["orders_added"], r["orders_dropped"], r["status_changes"]) == (1, 1, 2)


def test_only_the_two_latest_responses_are_compared(spark):
    rows = [
        _row(1, 1, [_o("A", "pending")]),
        _row(2, 2, [_o("A", "delivered"), _o("B", "delivered")]),
        _row(3, 3, [_o("A", "delivered"), _o("B", "delivered")]),
    ]
    r = _changes(spark, rows)[(fx.SOURCE, DAY)]
    assert (r["previous_response_id"], r["effective_response_id"]) == (2, 3)
    assert (r["orders_added"], r["orders_dropped"], r["status_changes"]) == (0, 0, 0)


def test_rerun_with_an_empty_answer_drops_everything(spark):
    rows = [_row(1, 1, [_o("A", "delivered"), _o("B", "delivered")]), _row(7, 4, [])]
    r = _changes(spark, rows)[(fx.SOURCE, DAY)]
    assert (r["previous_orders"], r["effective_orders"], r["orders_dropped"]) == (2, 0, 2)


def test_ties_in_fetch_time_go_to_the_larger_id(spark):
    rows = [_row(9, 1, [_o("A", "delivered")]), _row(4, 1, [_o("A", "pending")])]
    r = _changes(spark, rows)[(fx.SOURCE, DAY)]
    assert (r["previous_response_id"], r["effective_response_id"], r["status_changes"]) == (4, 9, 1)


def test_sales_by_source_uses_each_effective_response(spark):
    line = fx.item("1", "X", "Kettle", 2, 50, 0, 0, 100, 0, 100.005)
    no_qty = fx.item("2", "Y", "Mug", None, 50, 0, 0, 50, 0, 50)
    rows = [
        _row(1, 1, [_o("A", "delivered", [line])]),
        _row(2, 2, [_o("A", "delivered", [line, no_qty]), _o("B", "pending", [line])]),
        _row(3, 1, [_o("Q", "cancelled", [line])], source=OTHER),
    ]
    effective = responses.effective_responses(fx.batches(spark, rows))
    got = {r["source"]: r.asDict() for r in metrics.sales_by_source(responses.response_orders(effective)).collect()}
    main = got[fx.SOURCE]
    assert (main["orders"], main["delivered_orders"], main["delivered_lines"], main["units_sold"]) == (2, 1, 2, 2)
    assert main["revenue"] == 150.01 and main["order_total"] == 100.0
    other = got[OTHER]
    assert (other["orders"], other["delivered_orders"], other["delivered_lines"]) == (1, 0, 0)
    assert other["units_sold"] is None and other["revenue"] is None
