"""Headline figures and the daily and monthly sales summaries.

Money is summed as integer cents (see ``sum_of_cents`` / ``mean_of_cents``)
so results do not depend on how partitions are combined.

The daily summary aggregates the fact by date first and attaches the
calendar afterwards (the calendar is a function of the date), so the
9-column grouping of a join-then-group plan is never shuffled.  The two
exact distinct counts are planned by Spark as one expand + two-level
aggregation whose partial steps remove duplicate (date, order) and
(date, customer) pairs inside each map task, so a hot date or a hot
customer never lands whole in one task.

Two behaviours are kept on purpose because they define the published
figures:

* header amounts (order total, shipping) repeat on every line of an order
  in the fact and are averaged / summed per line, so a three-line order
  counts its shipping three times;
* the monthly summary re-aggregates the rounded daily rows: customers are
  summed per day of purchase and the means are unweighted means of daily
  means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import (
    calendar_parts,
    cents,
    mean_of_cents,
    province_region,
    sum_of_cents,
)
from salesmart.operators.orders import DELIVERED


def _hundred() -> Column:
    # A double literal, so money arithmetic stays in doubles rather than decimals.
    return F.lit(100.0)


DAILY_COLUMNS = (
    "order_date", "year", "month", "month_name", "day", "weekday_name", "day_type", "iso_week", "quarter",
    "order_count", "unique_customers", "units_sold", "revenue", "avg_ticket", "discount_total",
    "avg_discount_pct", "shipping_total", "loaded_at",
)

MONTHLY_COLUMNS = (
    "year", "month", "month_name", "quarter", "order_count", "customer_days", "units_sold", "revenue",
    "avg_ticket", "discount_total", "avg_discount_pct", "sales_days", "avg_daily_revenue", "loaded_at",
)


def _stamp(loaded_at) -> Column:
    return F.lit(loaded_at).cast("timestamp").alias("loaded_at")


def _exact_sum(c: str) -> Column:
    # Decimal addition is exact and associative, unlike double addition.
    return F.sum(F.col(c).cast("decimal(38,10)"))


def order_kpis(headers: DataFrame) -> DataFrame:
    """Five headline figures over all header rows, repeated rows each counted.

    Sums are exact (decimal) and 0 on no values; the mean ticket is
    unrounded and null on no values.
    """
    total = _exact_sum("total_amount")
    return headers.agg(
        F.coalesce(total.cast("double"), F.lit(0.0)).alias("revenue"),
        (total / F.count("total_amount")).cast("double").alias("avg_ticket"),
        F.coalesce(F.sum("items_count"), F.lit(0)).cast("bigint").alias("items_sold"),
        F.coalesce(_exact_sum("discount_total").cast("double"), F.lit(0.0)).alias("discount_total"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    )


def daily_distinct_counts(fact: DataFrame) -> DataFrame:
    """Exact distinct orders and distinct non-null customers per order date (null date one row)."""
    return fact.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def _daily_measures(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        sum_of_cents("line_total").alias("revenue"),
        mean_of_cents("order_total").alias("avg_ticket"),
        sum_of_cents("discount_amount").alias("discount_total"),
        mean_of_cents("discount_percentage").alias("avg_discount_pct"),
        sum_of_cents("shipping_cost").alias("shipping_total"),
    )


def sales_daily(fact: DataFrame, loaded_at) -> DataFrame:
    """One row per order date with fact rows: calendar attributes and eight measures."""
    d = F.col("order_date")
    cal = calendar_parts(d)
    measures = _daily_measures(fact)
    return measures.select(
        "order_date",
        *[F.when(d.isNotNull(), cal[c]).alias(c) for c in DAILY_COLUMNS[1:9]],
        *DAILY_COLUMNS[9:17],
        _stamp(loaded_at),
    )


def sales_monthly(daily: DataFrame, loaded_at) -> DataFrame:
    """Re-aggregate the rounded daily rows per month (the null-date row is its own group)."""
    rev = cents("revenue")
    sales_days = F.count_distinct("order_date")
    return daily.groupBy("year", "month", "month_name", "quarter").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("unique_customers").cast("bigint").alias("customer_days"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        sum_of_cents("revenue").alias("revenue"),
        mean_of_cents("avg_ticket").alias("avg_ticket"),
        sum_of_cents("discount_total").alias("discount_total"),
        mean_of_cents("avg_discount_pct").alias("avg_discount_pct"),
        sales_days.alias("sales_days"),
        (F.round(F.try_divide(F.sum(rev).cast("double"), sales_days.cast("double")), 0) / _hundred())
        .alias("avg_daily_revenue"),
    ).select(*MONTHLY_COLUMNS[:-1], _stamp(loaded_at))


def monthly_run_rate(daily: DataFrame) -> DataFrame:
    """Days with sales per month and revenue per such day, from the daily rows."""
    rev = cents("revenue")
    sales_days = F.count_distinct("order_date")
    return daily.groupBy("year", "month").agg(
        sales_days.alias("sales_days"),
        sum_of_cents("revenue").alias("revenue"),
        (F.round(F.try_divide(F.sum(rev).cast("double"), sales_days.cast("double")), 0) / _hundred())
        .alias("avg_daily_revenue"),
    )


def sales_trend(daily: DataFrame) -> DataFrame:
    """Revenue of every calendar day, its seven-day total, and that total against the one 364 days before.

    Days without sales count as 0. The total is null on the first six days, and the comparison where the earlier
    total is null or 0. Each day adds its revenue to the seven totals it belongs to, so no task sees all days.
    """
    sold = daily.where(F.col("order_date").isNotNull()).select("order_date", cents("revenue").alias("day_cents"))
    span = sold.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = span.select("first", F.explode(F.sequence("first", "last")).alias("order_date"))
    weeks = (
        sold.select(F.explode(F.sequence("order_date", F.date_add("order_date", 6))).alias("order_date"), "day_cents")
        .groupBy("order_date").agg(F.sum("day_cents").alias("total"))
    )
    whole_week = F.col("order_date") >= F.date_add("first", 6)
    trend = days.join(sold, "order_date", "left").join(weeks, "order_date", "left").select(
        "order_date", F.coalesce("day_cents", F.lit(0)).alias("day_cents"), F.when(whole_week, F.coalesce("total", F.lit(0))).alias("week_cents")
    )
    before = trend.select(F.date_add("order_date", 364).alias("order_date"), F.col("week_cents").alias("before_cents"))
    pesos = lambda name: F.col(name).cast("double") / _hundred()
    return trend.join(before, "order_date", "left").select(
        "order_date", pesos("day_cents").alias("revenue"), pesos("week_cents").alias("revenue_7d"), pesos("before_cents").alias("year_before_7d"),
        F.when(F.col("before_cents") != 0, pesos("week_cents") / pesos("before_cents")).alias("year_ratio"),
    )


def daily_sorted(daily: DataFrame) -> DataFrame:
    """Daily rows by order date, the null date last (a range-partitioned global sort)."""
    return daily.orderBy(F.col("order_date").asc_nulls_last())


def monthly_sorted(monthly: DataFrame) -> DataFrame:
    """Monthly rows by year then month, nulls last."""
    return monthly.orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def table_preview(df: DataFrame, order_by: list[Column], n: int = 10) -> DataFrame:
    """First ``n`` rows in a total order; planned as a top-k, so only ``n`` rows per task move."""
    return df.orderBy(*order_by).limit(n)


def sales_by_region_monthly(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per (year, month, sales region) of the fact."""
    d = F.col("order_date")
    return (
        fact.select(
            F.year(d).cast("bigint").alias("year"),
            F.month(d).cast("bigint").alias("month"),
            province_region("province").alias("region"),
            "line_total", "order_id", "quantity",
        )
        .groupBy("year", "month", "region")
        .agg(
            sum_of_cents("line_total").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
        )
    )


def top_products_monthly(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per month, ties by product code.

    Revenue is aggregated per (month, product) with map-side combining
    first; the ranking window then carries a group limit that Spark applies
    before its shuffle.
    """
    d = F.col("order_date")
    per_product = (
        fact.where(F.col("product_code").isNotNull() & d.isNotNull())
        .groupBy(
            F.year(d).cast("bigint").alias("year"), F.month(d).cast("bigint").alias("month"), "product_code"
        )
        .agg(F.sum(cents("line_total")).alias("_cents"), F.sum("quantity").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("_cents").desc(), F.col("product_code").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "year", "month", F.col("rank").cast("int"), "product_code",
            (F.col("_cents").cast("double") / _hundred()).alias("revenue"), "units",
        )
    )


# lgConfigK of the HLL sketches: relative standard error about 1.04 / sqrt(2^12) = 1.6%.
SKETCH_LG_K = 12


def approx_daily_distinct_counts(fact: DataFrame) -> DataFrame:
    """Estimated distinct orders and customers per order date from mergeable HLL sketches.

    Sketch buffers are fixed-size, so memory per group is bounded whatever
    the history holds; small counts are kept exactly by the sketch's
    coupon list.
    """
    return fact.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", SKETCH_LG_K)).alias("order_count_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).alias("customers_est"),
    )


def daily_customer_sketches(fact: DataFrame) -> DataFrame:
    """One HLL sketch of customer ids per order date, ready to be merged over any period."""
    return fact.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", SKETCH_LG_K).alias("customers_sketch"))


def approx_monthly_customers(fact: DataFrame) -> DataFrame:
    """Estimated truly distinct customers per month, by merging the daily sketches."""
    daily = daily_customer_sketches(fact)
    d = F.col("order_date")
    return (
        daily.groupBy(F.year(d).cast("bigint").alias("year"), F.month(d).cast("bigint").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers_sketch")).alias("customers_est"))
    )


def _item_sum(items: Column, field: str, spark_type: str, value) -> Column:
    """Sum of ``value(item.field)`` over an order's items, null when no item has a value.

    Row-local (a higher-order fold), so per-order line sums need no explode
    and no shuffle; summing these per-order partials again gives the SQL
    ``SUM`` over all lines.
    """
    values = F.filter(
        F.transform(items, lambda i: value(F.variant_get(i, f"$.{field}", spark_type))), lambda v: v.isNotNull()
    )
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v))


def sales_by_source(orders: DataFrame) -> DataFrame:
    """Per (source, run_date): what each order service reported for that day.

    ``orders`` holds one row per order of the effective response of each
    (source, run_date) with its raw ``order`` value.  Counted are all
    orders, the delivered ones, and over delivered orders their lines,
    units, line revenue and order totals (money as exact cent sums).
    Aggregation is a single grouping on (source, run_date) with map-side
    combining, so a service or day holding most orders is pre-summed in
    every map task.
    """
    o = F.col("order")
    items = F.variant_get(o, "$.items", "array<variant>")
    delivered = F.variant_get(o, "$.status", "string") == F.lit(DELIVERED)
    per_order = orders.select(
        "source", "run_date",
        F.coalesce(delivered, F.lit(False)).alias("_delivered"),
        cents(F.variant_get(o, "$.total_amount", "double")).alias("_order_cents"),
        F.size(items).cast("bigint").alias("_lines"),
        _item_sum(items, "quantity", "bigint", lambda v: v).alias("_units"),
        _item_sum(items, "total", "double", cents).alias("_line_cents"),
    )
    kept = F.col("_delivered")
    return per_order.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count(F.when(kept, F.lit(1))).cast("bigint").alias("delivered_orders"),
        F.coalesce(F.sum(F.when(kept, F.col("_lines"))), F.lit(0)).cast("bigint").alias("delivered_lines"),
        F.sum(F.when(kept, F.col("_units"))).cast("bigint").alias("units_sold"),
        (F.sum(F.when(kept, F.col("_line_cents"))).cast("double") / _hundred()).alias("revenue"),
        (F.sum(F.when(kept, F.col("_order_cents"))).cast("double") / _hundred()).alias("order_total"),
    )
