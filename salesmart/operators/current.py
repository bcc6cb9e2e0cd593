"""The current state of orders that were staged more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expressions import cents, sum_of_cents


def latest_runs(headers: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per order id, the last run that staged its header (or its lines, if it has no header) and the rows staged."""

    def per_order(rows: DataFrame, kind: str) -> DataFrame:
        return rows.where("order_id IS NOT NULL").groupBy("order_id").agg(
            F.max("run_date").alias(f"{kind}_run"), F.count(F.lit(1)).alias(f"{kind}_rows")
        )

    latest = per_order(headers, "header")
    if lines is None:
        return latest.withColumnRenamed("header_run", "run_date")
    return latest.join(per_order(lines, "line"), "order_id", "full_outer").select(
        "order_id", F.coalesce("header_run", "line_run").alias("run_date"),
        F.coalesce("header_rows", F.lit(0)).alias("header_rows"), F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
    )


def current_rows(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """The distinct rows of each order's latest run; rows without an order id all stay."""
    named = rows.where("order_id IS NOT NULL").distinct()
    kept = named.join(latest.select("order_id", "run_date"), ["order_id", "run_date"], "left_semi")
    return kept.select(*rows.columns).unionByName(rows.where("order_id IS NULL"))


def cleaning_report(latest: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order, the rows that stayed in the cleaned tables, those removed, and the revenue of the lines."""
    kept_headers = headers.groupBy("order_id").agg(F.count(F.lit(1)).alias("_headers"))
    kept_lines = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"), sum_of_cents("total").alias("_revenue"))
    n_headers, n_lines = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_headers", "_lines"))
    return latest.join(kept_headers, "order_id", "left").join(kept_lines, "order_id", "left").select(
        "order_id", "run_date", n_headers.alias("headers"), n_lines.alias("lines"),
        (F.col("header_rows") - n_headers).alias("headers_removed"), (F.col("line_rows") - n_lines).alias("lines_removed"),
        F.coalesce("_revenue", F.lit(0.0)).alias("revenue"),
    )


def reconcile_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders whose header disagrees with their lines, or that have lines and no header.

    Differences are header minus lines, exact to the cent. A null header value (but for shipping) makes its difference null,
    which is reported too. Lines are summed per order before they meet the headers.
    """
    latest = latest_runs(headers, lines)
    summed = {"subtotal_diff": "subtotal", "discount_diff": "discount_amount", "tax_diff": "tax_amount", "total_diff": "total"}
    by_order = current_rows(lines, latest).where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.max("run_date").alias("line_run"), F.count(F.lit(1)).alias("items_diff_lines"),
        *[F.sum(cents(c)).alias(f"{diff}_lines") for diff, c in summed.items()],
    )
    stated = {
        "items_diff": F.col("items_count"),
        "subtotal_diff": cents("subtotal"),
        "discount_diff": cents("discount_total"),
        "tax_diff": cents("tax_total"),
        "total_diff": cents("total_amount") - F.coalesce(cents("shipping_cost"), F.lit(0)),
    }
    compared = (
        current_rows(headers, latest).where("order_id IS NOT NULL")
        .select("order_id", "run_date", F.lit(True).alias("has_header"), *[c.alias(diff) for diff, c in stated.items()])
        .join(by_order, "order_id", "full_outer")
        .select(
            "order_id", F.coalesce("run_date", "line_run").alias("run_date"), F.coalesce("has_header", F.lit(False)).alias("has_header"),
            *[(F.col(diff) - F.coalesce(f"{diff}_lines", F.lit(0))).alias(diff) for diff in stated],
        )
    )
    agrees = F.lit(True)
    for diff in stated:
        agrees = agrees & F.col(diff).eqNullSafe(F.lit(0))
    return compared.where(~agrees).select(
        "order_id", "run_date", "has_header", "items_diff", *[(F.col(diff).cast("double") / F.lit(100.0)).alias(diff) for diff in summed]
    )
