"""Silver tables, dimensions and the line-grain sales fact.

Nothing here deduplicates: an order staged by two runs is two silver rows,
and each of its lines pairs with both, exactly as the history holds them.

Dimension keys are hashes of natural values, so the fact computes them in
place instead of looking them up.  That avoids three joins and is also
needed for correctness: the customer and product dimensions repeat a key
when one id has several places or names, and joining to them would
multiply fact rows.  The date key and the calendar attributes are pure
functions of the date as well; every non-null fact date is in the date
dimension by construction, so no join to it is needed either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.expressions import (
    calendar_columns,
    calendar_parts,
    parse_order_timestamp,
    province_region,
    round_half_away,
    surrogate_key,
)


def _stamp(loaded_at) -> Column:
    return F.lit(loaded_at).cast("timestamp").alias("loaded_at")


def silver_orders(bronze: DataFrame, loaded_at, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key, type, round (half away) and stamp every bronze header row.

    ``keep`` names extra input columns (such as a lineage run date) to carry along.
    """
    money = set(schemas.HEADER_MONEY_COLUMNS)
    cols = [surrogate_key("order_id").alias("order_key")]
    for name in schemas.STAGED_HEADER_COLUMNS[1:]:
        if name == "order_date":
            cols.append(F.col(name).cast("date").alias(name))
        elif name == "order_timestamp":
            cols.append(parse_order_timestamp(name).alias(name))
        elif name in money:
            cols.append(round_half_away(name).alias(name))
        else:
            cols.append(F.col(name))
    return bronze.select(*cols, _stamp(loaded_at), *keep)


def silver_items(bronze: DataFrame, loaded_at, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add line and parent keys, round (half away) and stamp every bronze line row."""
    money = set(schemas.LINE_MONEY_COLUMNS)
    cols = [
        surrogate_key("order_id", "item_id").alias("item_key"),
        surrogate_key("order_id").alias("order_key"),
    ]
    for name in schemas.STAGED_LINE_COLUMNS[1:]:
        cols.append(round_half_away(name).alias(name) if name in money else F.col(name))
    return bronze.select(*cols, _stamp(loaded_at), *keep)


def dim_date(bronze_orders: DataFrame) -> DataFrame:
    """Every distinct order date (null included) with its key and calendar attributes.

    Its size is bounded by the calendar span of the orders, not by their
    number: at most 366 rows per year of history.
    """
    dates = bronze_orders.select(F.col("order_date").cast("date").alias("d")).distinct()
    return dates.select(surrogate_key("d").alias("date_key"), *calendar_columns("d"))


def date_key(d: Column | str) -> Column:
    """The date dimension key of a date; null for a null date (it matches no row)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.when(d.isNotNull(), surrogate_key(d))


def dim_customer(silver: DataFrame, loaded_at) -> DataFrame:
    """Distinct (customer, province, city), keyed on the customer alone; keys may repeat."""
    rows = silver.select("customer_id", "shipping_province", "shipping_city").distinct()
    return rows.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        F.col("shipping_province").alias("main_province"),
        F.col("shipping_city").alias("main_city"),
        _stamp(loaded_at),
    )


def dim_product(silver: DataFrame, loaded_at) -> DataFrame:
    """Distinct (code, name, category), keyed on the code alone; keys may repeat."""
    rows = silver.select("product_code", "product_name", "category").distinct()
    return rows.select(
        surrogate_key("product_code").alias("product_key"),
        "product_code", "product_name", "category",
        _stamp(loaded_at),
    )


def dim_location(silver: DataFrame, loaded_at) -> DataFrame:
    """Distinct (province, city, postal code) with a composite key and the sales region."""
    rows = silver.select("shipping_province", "shipping_city", "shipping_postal_code").distinct()
    return rows.select(
        surrogate_key("shipping_province", "shipping_city", "shipping_postal_code").alias("location_key"),
        F.col("shipping_province").alias("province"),
        F.col("shipping_city").alias("city"),
        F.col("shipping_postal_code").alias("postal_code"),
        province_region("shipping_province").alias("region"),
        _stamp(loaded_at),
    )


FACT_COLUMNS = (
    "sale_key", "order_key", "customer_key", "product_key", "location_key", "date_key",
    "order_id", "item_id", "customer_id", "product_code", "order_date", "order_timestamp",
    "status", "payment_method", "category", "province", "city",
    "quantity", "unit_price", "discount_percentage", "discount_amount", "subtotal", "tax_amount",
    "line_total", "order_total", "shipping_cost", "loaded_at",
)


def lines_join_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner equi-join of lines and headers on order_id, across run dates.

    Orphan lines and orders without lines drop out; copies multiply.  Both
    sides are shuffled on order_id once; adaptive execution splits an order
    id that holds a large share of rows (skew join).
    """
    return lines.join(headers, "order_id", "inner")


def fact_sales(
    silver_lines: DataFrame, silver_headers: DataFrame, loaded_at,
    keep_lines: tuple[str, ...] = (), keep_headers: tuple[str, ...] = (),
) -> DataFrame:
    """Line-grain fact: every (silver line, silver header) pair with equal order_id.

    ``keep_lines`` / ``keep_headers`` name extra columns of either side to carry along.
    """
    return with_fact_keys(fact_values(silver_lines, silver_headers, keep_lines, keep_headers), loaded_at, (*keep_lines, *keep_headers))


def fact_values(
    silver_lines: DataFrame, silver_headers: DataFrame, keep_lines: tuple[str, ...] = (), keep_headers: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows without their keys, which are hashes of these values and would triple the size of a shuffle."""
    lines = silver_lines.select(*keep_lines,
        "order_id", "item_id", "product_code", "category",
        "quantity", "unit_price", "discount_percentage", "discount_amount", "subtotal", "tax_amount",
        F.col("total").alias("line_total"),
    )
    headers = silver_headers.select(
        *keep_headers, "order_id", "customer_id", "order_date", "order_timestamp", "status", "payment_method",
        F.col("shipping_province").alias("province"), F.col("shipping_city").alias("city"),
        "shipping_postal_code",
        F.col("total_amount").alias("order_total"), "shipping_cost",
    )
    return lines_join_orders(lines, headers)


def with_fact_keys(values: DataFrame, loaded_at, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the keys and the load time to fact values."""
    return values.select(
        surrogate_key("order_id", "item_id").alias("sale_key"), surrogate_key("order_id").alias("order_key"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("product_code").alias("product_key"),
        surrogate_key("province", "city", "shipping_postal_code").alias("location_key"),
        date_key("order_date").alias("date_key"),
        *[c for c in FACT_COLUMNS[6:-1]],
        _stamp(loaded_at),
        *keep,
    )


def fact_with_calendar(fact: DataFrame) -> DataFrame:
    """Each fact row with the eight calendar attributes of its order date.

    A null date matches no date-dimension row, so all eight are null then,
    day type included.
    """
    d = F.col("order_date")
    parts = calendar_parts(d)
    wanted = ("year", "month", "month_name", "day", "weekday_name", "day_type", "iso_week", "quarter")
    return fact.select(
        "sale_key", "order_id", "order_date",
        *[F.when(d.isNotNull(), parts[name]).alias(name) for name in wanted],
    )
