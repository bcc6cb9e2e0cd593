"""The strict response check against its SQL statement, on randomly damaged responses.

Every response here is made up for the test: valid orders from the test
builders, then keys dropped, values retyped, arrays broken and bodies cut.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import duckdb
import pandas as pd

from salesmart import schemas
from salesmart.plans.reference_sql import CHECKED_RESPONSES_CTE
from salesmart.sources import responses
from tests import orders_fixture as fx

WRONG = {"number": 7, "text": "7", "bool": True, "object": {"a": 1}, "array": [1], "null": None}


def _item(rng: random.Random) -> dict:
    it = fx.item(str(rng.randint(1, 5)), "PRD-1", "Mate", 2, 10.5, 0, 0, 21, 0, 21)
    roll = rng.random()
    if roll < 0.08:
        del it[rng.choice(schemas.ITEM_FIELDS)]
    elif roll < 0.16:
        it["item_id"] = rng.choice([3, 3.5, True, None, {"x": 1}])
    elif roll < 0.24:
        it[rng.choice(schemas.ITEM_TEXT_FIELDS)] = WRONG[rng.choice(["number", "bool", "object", "null"])]
    elif roll < 0.32:
        it[rng.choice(("quantity",) + schemas.ITEM_NUMBER_FIELDS)] = WRONG[rng.choice(["text", "bool", "array", "null"])]
    elif roll < 0.36:
        return rng.choice([5, "item", None])
    return it


def _order(rng: random.Random, n: int) -> dict:
    o = fx.order(f"ORD-{n}", "CUST-1", "2025-11-15", "delivered", "CABA", "Palermo", "1425", 100, 0, 21, 0, 121,
                 1, [_item(rng) for _ in range(rng.randint(0, 3))])
    roll = rng.random()
    if roll < 0.06:
        del o[rng.choice(schemas.ORDER_KEYS)]
    elif roll < 0.14:
        o[rng.choice(schemas.HEADER_TEXT_FIELDS)] = WRONG[rng.choice(["number", "bool", "object", "array", "null"])]
    elif roll < 0.22:
        o[rng.choice(schemas.HEADER_NUMBER_FIELDS)] = WRONG[rng.choice(["text", "bool", "object", "null"])]
    elif roll < 0.28:
        o["items_count"] = rng.choice([1.5, "2", None, 3, -1])
    elif roll < 0.34:
        o["items"] = rng.choice([None, "none", {"item_id": "1"}, 4])
    elif roll < 0.38:
        o["coupon_code"] = "PROMO"
    return o


def _body(rng: random.Random, k: int) -> tuple[int, str]:
    roll = rng.random()
    if roll < 0.05:
        return 503, json.dumps({"error": "unavailable"})
    if roll < 0.10:
        return 200, rng.choice(["[]", '{"orders": null}', '{"orders": {}}', '{"data": []}', "null", '"x"'])
    orders = [_order(rng, k * 10 + i) for i in range(rng.randint(0, 4))]
    if roll < 0.14:
        orders.append(rng.choice([1, "order", None]))
    text = json.dumps({"orders": orders})
    if roll < 0.20:
        text = text[: rng.randint(1, max(1, len(text) - 1))]
    return 200, text


def test_reasons_match_the_sql_statement_on_damaged_responses(spark):
    rng = random.Random(20251115)
    rows = []
    for k in range(400):
        status, body = _body(rng, k)
        rows.append((k, fx.SOURCE, dt.date(2025, 11, 15), dt.datetime(2025, 11, 16, 2, 0), status, body))
    got = {r["response_id"]: r["reason"] for r in responses.checked_responses(fx.batches(spark, rows)).collect()}

    con = duckdb.connect()
    con.register("order_batches", pd.DataFrame(rows, columns=[f.name for f in schemas.ORDER_BATCHES.fields]))
    want = dict(con.sql(f"WITH {CHECKED_RESPONSES_CTE} SELECT response_id, reason FROM checked").fetchall())

    assert got == want
    # The damage reaches every outcome.
    assert set(want.values()) == {None, "http_status", "malformed_json", "missing_orders", "missing_key",
                                  "items_not_array", "bad_type"}


def test_a_body_must_be_one_json_document(spark):
    # Made-up bodies: text around a document, several documents, and ones that try to close the array they are read in.
    reasons = {
        '{"orders": []}': None,
        ' {"orders": []}\n': None,
        '{"orders": []} xyz': "malformed_json",
        '{"orders": []}{"orders": []}': "malformed_json",
        '{"orders": []}, {"orders": []}': "malformed_json",
        "{'orders': []}": "malformed_json",
        '{"orders": []}]': "malformed_json",
        '{"orders": []}, {"end": "1"}]': "malformed_json",
        '{"orders": [NaN]}': "malformed_json",
        "": "malformed_json",
        "null": "missing_orders",
        "[]": "missing_orders",
        "3": "missing_orders",
        '{"orders": {}}': "missing_orders",
    }
    stamp = dt.datetime(2025, 1, 2)
    rows = [(i, "s", dt.date(2025, 1, 1), stamp, 200, body) for i, body in enumerate(reasons)]
    checked = responses.checked_responses(spark.createDataFrame(rows, schemas.ORDER_BATCHES)).collect()
    assert {r["response_id"]: r["reason"] for r in checked} == dict(enumerate(reasons.values()))
