"""Order enrichment and the filters applied when a day is staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import (
    DEFAULT_ADDRESS,
    parse_order_date,
    round_half_even,
    safe_divide,
)

DELIVERED = "delivered"


def discount_pct(discount_total="discount_total", subtotal="subtotal"):
    """Discount as a percentage of the subtotal: divide, then multiply by 100, then round half even.

    Null on a zero or null subtotal or a null discount.
    """
    return round_half_even(safe_divide(discount_total, subtotal) * F.lit(100.0))


def avg_item_price(total_amount="total_amount", items_count="items_count"):
    """Grand total (not the subtotal) per reported item, rounded half even; null on 0 or null items."""
    return round_half_even(safe_divide(total_amount, items_count))


def address_default(shipping_address="shipping_address"):
    """A null address becomes the default text; empty or blank strings are kept."""
    return F.coalesce(F.col(shipping_address), F.lit(DEFAULT_ADDRESS))


def enrich_orders(headers: DataFrame) -> DataFrame:
    """Parse the order date, add the two ratios and default the address, in one projection."""
    return headers.withColumns(
        {
            "order_date": parse_order_date("order_date"),
            "shipping_address": address_default(),
            "discount_pct": discount_pct(),
            "avg_item_price": avg_item_price(),
        }
    )


def is_delivered(status="status"):
    """Exact, case- and space-sensitive match; a null status is not delivered."""
    return F.coalesce(F.col(status) == F.lit(DELIVERED), F.lit(False))


def delivered_orders(headers: DataFrame) -> DataFrame:
    """Headers whose status is exactly ``delivered``; the filter reaches the Parquet scan."""
    return headers.where(F.col("status") == F.lit(DELIVERED))


def delivered_items(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines whose order has a delivered header staged in the same run.

    A left semi join keeps each line once however many headers match; the
    header keys are deduplicated first (combined map-side), so an order
    staged many times ships one key per task.
    """
    kept = delivered_orders(headers).select("run_date", "order_id").distinct()
    return lines.join(kept, ["run_date", "order_id"], "left_semi")


def daily_order_cap(headers: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows per run_date: lowest order_id, then lowest total_amount (nulls last in both).

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so even a run date holding most rows ships at most ``n`` rows
    per task.
    """
    w = Window.partitionBy("run_date").orderBy(F.col("order_id").asc_nulls_last(), F.col("total_amount").asc_nulls_last())
    return (
        headers.select("run_date", "order_id", "total_amount")
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )
