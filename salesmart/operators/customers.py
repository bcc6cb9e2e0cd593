"""What customers buy over time: scores per customer and cohorts of new customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import sum_of_cents
from salesmart.operators.current import current_rows, latest_runs
from salesmart.operators.orders import DELIVERED

#: Ranges of values that are ranked side by side.
RANGES = 200


def bought_orders(headers: DataFrame) -> DataFrame:
    """Delivered orders with a known customer, as their latest run staged them."""
    current = current_rows(headers, latest_runs(headers))
    return current.where((F.col("status") == DELIVERED) & F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())


def _revenue() -> Column:
    return F.coalesce(sum_of_cents("total_amount"), F.lit(0.0)).alias("revenue")


def _scores(customers: DataFrame, value: str, score: str) -> DataFrame:
    """Per distinct value, 1 to 5 by the share of customers with a smaller one.

    Approximate quantiles cut the values into ranges, and an exact running count within
    each range, on top of the totals of the ranges before it, gives the share.
    """
    counts = customers.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    cuts = counts.agg(F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 10_000)).first()[0] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<double>")
    ranged = counts.withColumn("_range", F.size(F.filter(bounds, lambda bound: bound < F.col(value))))
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_total"))  # at most one row per range
    every = Window.orderBy("_range")
    totals = totals.select(
        "_range", (F.sum("_total").over(every) - F.col("_total")).alias("_before"),
        F.sum("_total").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
    )
    inside = F.sum("_n").over(Window.partitionBy("_range").orderBy(value)) - F.col("_n")
    smaller = F.col("_before") + F.col("_inside")
    return ranged.withColumn("_inside", inside).join(totals, "_range").select(
        value, (1 + F.floor(5 * smaller / F.col("_all"))).cast("int").alias(score)
    )


def customer_value(headers: DataFrame) -> DataFrame:
    """Per customer the last order date, number of orders and revenue, each also scored from 1 to 5.

    Equal values get equal scores. An unknown date counts as older than any other.
    """
    customers = bought_orders(headers).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_id").alias("order_count"), _revenue()
    )
    customers = customers.withColumns({
        "_recency": F.coalesce(F.unix_date("last_order_date"), F.lit(-(2**31))).cast("double"),
        "_frequency": F.col("order_count").cast("double"),
    })
    scored = customers
    for value, score in (("_recency", "recency_score"), ("_frequency", "frequency_score"), ("revenue", "revenue_score")):
        scored = scored.join(_scores(customers, value, score), value)
    return scored.select(
        "customer_id", "last_order_date", "order_count", "revenue", "recency_score", "frequency_score", "revenue_score"
    )


def customer_cohorts(headers: DataFrame) -> DataFrame:
    """Per month of first purchase and month of purchase: customers who bought, their orders and revenue."""
    bought = bought_orders(headers).where("order_date IS NOT NULL")
    first = bought.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    later = (F.year("order_date") - F.year("cohort_month")) * 12 + F.month("order_date") - F.month("cohort_month")
    return (
        bought.join(first, "customer_id")
        .groupBy("cohort_month", later.cast("int").alias("month_number"))
        .agg(F.count_distinct("customer_id").alias("customers"), F.count_distinct("order_id").alias("orders"), _revenue())
        .join(sizes, "cohort_month")
        .select(
            "cohort_month", "month_number", "cohort_size", "customers", "orders", "revenue",
            (F.col("customers") / F.col("cohort_size")).alias("retention"),
        )
    )
