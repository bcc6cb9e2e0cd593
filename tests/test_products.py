"""Product history, demand forecast, reconciliation and restatements on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from salesmart import schemas
from salesmart.operators import current, products, reruns
from tests import orders_fixture as fx

D = [dt.date(2025, 11, day) for day in range(1, 10)]
DAILY = "product_code string, sale_date date, units bigint"


def _staged(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def _line(day, code, name, category="Hogar", quantity=1, total=1.0, order_id="A"):
    return dict(run_date=day, order_id=order_id, product_code=code, product_name=name, category=category, quantity=quantity, total=total)


def test_a_version_starts_where_the_usual_description_changes(spark):
    lines = _staged(
        spark, schemas.STAGED_LINES,
        _line(D[0], "P", "Mate"), _line(D[0], "P", "Mate"), _line(D[0], "P", "MATE"),  # the more frequent name counts
        _line(D[2], "P", "Mate", quantity=None, total=None),
        _line(D[3], "P", "Yerba"), _line(D[3], "P", "Mate"),                           # a tie goes to the smaller name
        _line(D[4], "P", None, quantity=4, total=0.125),
        _line(D[5], "P", "Mate"), _line(D[5], None, "Mate"),
    )
    rows = [tuple(r) for r in products.product_history(lines).orderBy("version").collect()]
    assert rows == [
        ("P", 1, "Mate", "Hogar", D[0], D[4], 6, 5, 5.0),
        ("P", 2, None, "Hogar", D[4], D[5], 1, 4, 0.13),
        ("P", 3, "Mate", "Hogar", D[5], None, 1, 1, 1.0),
    ]


def test_forecast_follows_lasting_changes_and_ignores_later_sales(spark):
    first = dt.date(2025, 1, 1)
    days = [first + dt.timedelta(days=n) for n in range(40 * 28)]
    steady = [("steady", day, 10) for day in days]
    grown = [("grown", day, 10 if n < 28 * 28 else 30) for n, day in enumerate(days)]
    late = [("late", days[-1], 5)]  # first sold within the forecast period
    start = days[-28]

    def forecast(rows):
        return {r["product_code"]: r for r in products.demand_forecast(spark.createDataFrame(rows, DAILY), start).collect()}

    found = forecast(steady + grown + late)
    assert set(found) == {"steady", "grown"}
    assert found["steady"]["sold_units"] == 280
    assert found["steady"]["expected_units"] == pytest.approx(280, rel=0.05)
    mean = sum(units for _, day, units in grown if day < start) / 39
    assert mean * 1.2 < found["grown"]["expected_units"] < 28 * 30
    unsold = forecast([row for row in steady + grown if row[1] < start])
    assert unsold["grown"]["expected_units"] == pytest.approx(found["grown"]["expected_units"])
    assert unsold["grown"]["sold_units"] == 0


@pytest.mark.parametrize("rows", [[], [("P", D[0], 0)], [("P", D[0], -3), ("P", D[1], 1)]])
def test_forecast_without_usual_sales(spark, rows):
    found = products.demand_forecast(spark.createDataFrame(rows, DAILY), D[5]).collect()
    assert [r["expected_units"] for r in found] == [0.0] * len({row[0] for row in rows})


def test_orders_that_disagree_with_their_lines(spark):
    amounts = dict(subtotal=10.0, discount_total=0.0, tax_total=0.0, items_count=1)
    header = lambda order_id, **values: dict(run_date=D[0], order_id=order_id, total_amount=15.0, shipping_cost=5.0) | amounts | values
    line = lambda order_id, **values: _line(D[0], "P", "Mate", order_id=order_id, total=10.0) | dict(subtotal=10.0, tax_amount=0.0) | values
    headers = _staged(
        spark, schemas.STAGED_HEADERS, header("agrees"), header("agrees"), header("cent", total_amount=15.01), header("unknown", tax_total=None),
        header("free shipping", shipping_cost=None, total_amount=10.0), header("no lines"), header(None),
    )
    lines = _staged(
        spark, schemas.STAGED_LINES, *[line(o) for o in ("agrees", "cent", "unknown", "free shipping", "no header", None)],
        _line(D[1], "P", "Mate", order_id="agrees"),  # of a run that staged no header: not current
    )
    found = {r[0]: tuple(r)[1:] for r in current.reconcile_orders(headers, lines).collect()}
    assert found == {
        "cent": (D[0], True, 0, 0.0, 0.0, 0.0, 0.01),
        "unknown": (D[0], True, 0, 0.0, 0.0, None, 0.0),
        "no lines": (D[0], True, 1, 10.0, 0.0, 0.0, 10.0),
        "no header": (D[0], False, None, None, None, None, None),
    }


def test_restated_sales_follow_the_responses_known_each_day(spark):
    def response(number, day, fetched, *orders):
        body = json.dumps({"orders": [
            fx.order(f"O{n}", "C", date, status, "CABA", "Palermo", "1425", 1, 0, 0, 0, 1, 1, [fx.item("1", "P", "Mate", units, 1, 0, 0, 1, 0, total)])
            for n, (date, status, units, total) in enumerate(orders)
        ]})
        return (number, fx.SOURCE, day, fetched, 200, body)

    at = lambda day, hour: dt.datetime(2025, 11, day, hour)
    rows = [
        response(1, D[0], at(2, 1), ("2025-11-01", "delivered", 2, 20.0), ("2025-11-01", "pending", 9, 90.0)),
        response(2, D[0], at(2, 9), ("2025-11-01", "delivered", 3, 30.0)),      # replaces the first on the same day
        response(3, D[1], at(3, 1), ("2025-11-01", "delivered", 1, 0.1), ("2025-11-02", "delivered", 1, 5.0)),  # a late order
        response(4, D[0], at(4, 1), ("2025-11-01", "delivered", 3, 30.0)),      # the same again: no change
        response(5, D[1], at(5, 1)),                                            # an empty rerun takes everything back
        (6, fx.SOURCE, D[0], at(6, 1), 503, "{}"),
    ]
    found = reruns.sales_restatements(fx.batches(spark, [*rows, rows[2]])).orderBy("order_date", "known_on")
    assert [tuple(r) for r in found.collect()] == [
        (D[0], D[1], 3, 30.0, 30.0), (D[0], D[2], 4, 30.1, 0.1), (D[0], D[4], 3, 30.0, -0.1),
        (D[1], D[2], 1, 5.0, 5.0), (D[1], D[4], 0, 0.0, -5.0),
    ]
