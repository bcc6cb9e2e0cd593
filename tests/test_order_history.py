"""Daily run, cleaning and customer reports on small inputs made up for the tests, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import current, customers, quality, reruns
from salesmart.sources import responses
from tests import orders_fixture as fx

D = [dt.date(2025, 11, day) for day in range(1, 10)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def _headers(spark, *rows):
    """Staged headers from (run day, order id, customer, order date, total, status)."""
    names = ("run_date", "order_id", "customer_id", "order_date", "total_amount", "status")
    filled = [tuple(dict(zip(names, row)).get(c) for c in schemas.STAGED_HEADERS.fieldNames()) for row in rows]
    return spark.createDataFrame(filled, schemas.STAGED_HEADERS)


def _lines(spark, *rows):
    """Staged lines from (run day, order id, item id, total)."""
    names = ("run_date", "order_id", "item_id", "total")
    filled = [tuple(dict(zip(names, row)).get(c) for c in schemas.STAGED_LINES.fieldNames()) for row in rows]
    return spark.createDataFrame(filled, schemas.STAGED_LINES)


def _response(number, orders, day, hour=2, source=fx.SOURCE):
    return (number, source, day, dt.datetime(2025, 11, 20, hour), 200, json.dumps({"orders": orders}))


def _order(order_id, status="delivered", customer="C1"):
    line = fx.item("1", "P1", "Mate", 1, 10, 0, 0, 10, 0, 10)
    return fx.order(order_id, customer, "2025-11-01", status, "CABA", "Palermo", "1425", 10, 0, 0, 0, 10, 1, [line])


def test_cleaning_keeps_distinct_rows_of_the_latest_run(spark):
    headers = _headers(
        spark, (D[0], "A", "C", D[0], 1.0, None), (D[1], "A", "C", D[0], 1.0, None), (D[1], "A", "C", D[0], 1.0, None),
        (D[1], "A", "C", D[0], 2.0, None), (D[0], None, "C", D[0], 1.0, None), (D[0], None, "C", D[0], 1.0, None),
    )
    lines = _lines(spark, (D[2], "A", "1", 5.0), (D[1], "A", "1", 7.0), (D[0], "B", "1", 3.0), (D[2], "B", "1", None), (D[2], "B", "1", None))
    latest = current.latest_runs(headers, lines)
    kept = current.current_rows(headers, latest), current.current_rows(lines, latest)
    assert kept[0].where("order_id IS NULL").count() == 2
    assert _rows(current.cleaning_report(latest, *kept)) == [("A", D[1], 2, 1, 2, 1, 7.0), ("B", D[2], 0, 1, 0, 2, 0.0)]
    again = current.latest_runs(*kept)
    assert _rows(current.current_rows(kept[0], again)) == _rows(kept[0])


def test_customer_scores_follow_the_share_with_smaller_values(spark):
    bought = {f"C{n}": n % 7 for n in range(23)}
    headers = _headers(spark, *[(D[0], f"O-{c}", c, D[v] if v else None, v * 1.5, "delivered") for c, v in bought.items()])
    below = {v: sum(other < v for other in bought.values()) for v in bought.values()}
    expected = {c: 1 + 5 * below[v] // len(bought) for c, v in bought.items()}
    found = customers.customer_value(headers).collect()
    assert {r["customer_id"]: r["recency_score"] for r in found} == expected
    assert {r["customer_id"]: r["revenue_score"] for r in found} == expected
    assert {r["frequency_score"] for r in found} == {1}
    assert customers.customer_value(headers.limit(0)).count() == 0


def test_cohorts_follow_customers_from_their_first_month(spark):
    next_year = dt.date(2026, 1, 31)
    headers = _headers(
        spark, (D[0], "1", "A", D[0], 10.0, "delivered"), (D[0], "2", "B", D[1], 5.0, "delivered"),
        (D[0], "3", "A", next_year, None, "delivered"), (D[0], "4", "C", next_year, 1.0, "delivered"),
        (D[0], "5", "B", next_year, 1.0, "pending"), (D[0], "6", "B", None, 1.0, "delivered"),
    )
    november, january = dt.date(2025, 11, 1), dt.date(2026, 1, 1)
    assert _rows(customers.customer_cohorts(headers)) == [
        (november, 0, 2, 2, 2, 15.0, 1.0), (november, 2, 2, 1, 1, 0.0, 0.5), (january, 0, 1, 1, 1, 1.0, 1.0),
    ]


def test_status_periods_skip_responses_without_the_order(spark):
    answers = [["pending"], [], ["pending"], ["shipped", "delivered"], [None], ["pending"]]
    rows = [_response(n, [_order("A", status) for status in listed], D[0], hour=n) for n, listed in enumerate(answers)]
    orders = responses.response_orders(responses.valid_responses(fx.batches(spark, rows + rows[:1])))
    at = [row[3] for row in rows]
    found = reruns.order_status_history(orders).orderBy("period").collect()
    assert [tuple(r)[2:] for r in found] == [
        (1, "pending", at[0], at[3], 2), (2, "delivered", at[3], at[4], 1), (3, None, at[4], at[5], 1), (4, "pending", at[5], None, 1),
    ]


def test_star_integrity_counts_matches_per_fact_row(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "k string")
    table = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,)], "k string")
    assert _rows(quality.star_integrity(fact, [("k", "t", table)])) == [("k", "t", 1, 1, 1, 2, 7)]
