"""Builders of small order-service responses for the tests.

All names, amounts and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from salesmart import schemas

SOURCE = "https://orders.test.example/api"


def order(order_id, customer, date, status, province, city, postal, subtotal, discount, tax, shipping, total,
          items_count, items, address="Calle 1"):
    return {
        "order_id": order_id, "customer_id": customer, "order_date": date, "order_timestamp": f"{date}T10:00:00",
        "status": status, "payment_method": "credit_card", "shipping_street": "Calle 1", "shipping_city": city,
        "shipping_province": province, "shipping_postal_code": postal, "shipping_address": address,
        "subtotal": subtotal, "discount_total": discount, "tax_total": tax, "shipping_cost": shipping,
        "total_amount": total, "items_count": items_count, "items": items,
    }


def item(item_id, product, name, quantity, unit_price, pct, discount, subtotal, tax, total, category="Hogar"):
    return {
        "item_id": item_id, "product_code": product, "product_name": name, "category": category,
        "quantity": quantity, "unit_price": unit_price, "discount_percentage": pct, "discount_amount": discount,
        "subtotal": subtotal, "tax_amount": tax, "total": total,
    }


def worked_orders(d_status="delivered"):
    """Five orders over three days; see the expected figures in the end-to-end tests."""
    a = order("A", "C1", "2025-11-15", "delivered", "CABA", "Palermo", "1425", 100, 10, 18.9, 50, 158.9, 1,
              [item("1", "X", "Kettle", 1, 100, 10, 10, 100, 18.9, 108.9)])
    b = order("B", "C2", "2025-11-15", "delivered", "Santa Fe", "Rosario", "2000", 200, 40, 33.6, 100, 293.6, 2,
              [item("1", "X", "Kettle", 1, 100, 20, 20, 100, 16.8, 96.8),
               item("2", "Y", "Mug", 2, 50, 20, 20, 100, 16.8, 96.8)])
    c = order("C", "C3", "2025-11-15", "pending", "Salta", "Salta", "4400", 50, 0, 0, 0, 50, 1,
              [item("1", "Y", "Mug", 1, 50, 0, 0, 50, 0, 50)])
    d = order("D", "C1", "2025-11-17", d_status, "Córdoba", "Capital", None, 800, 1, 0, 0, 799, 1,
              [item(1, "Y", "Large mug", 16, 50, 0.125, 1, 800, 0, 799)])
    e = order("E", "C4", "2025-11-18", "delivered", "Mendoza", "Maipu", "5515", 0, 0, 0, 50, 50, 0, [],
              address=None)
    return {"2025-11-15": [a, b, c], "2025-11-17": [d], "2025-11-18": [e]}


def batches_rows(orders_by_day, first_id=1, fetched=dt.datetime(2025, 11, 19, 2, 0)):
    rows = []
    for i, (day, orders) in enumerate(sorted(orders_by_day.items())):
        body = json.dumps({"orders": orders})
        rows.append((first_id + i, SOURCE, dt.date.fromisoformat(day), fetched, 200, body))
    return rows


def batches(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_BATCHES)
