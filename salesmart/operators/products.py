"""What is known about products over time: their descriptions and the demand to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import cents
from salesmart.operators.current import current_rows, latest_runs
from salesmart.operators.orders import DELIVERED

#: Days of one forecast period.
PERIOD_DAYS = 28


def product_history(lines: DataFrame) -> DataFrame:
    """Versions of each product's name and category, with the sales of the days on which each was valid.

    Of the descriptions that a run day's lines carry, the most frequent counts (ties: the smaller name, then the smaller
    category, nulls last). Lines are counted per day and description first, so a product on very many lines moves as a few rows.
    """
    described = lines.where("product_code IS NOT NULL").groupBy("product_code", "run_date", "product_name", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum(cents("total")).alias("cents")
    )
    name, category = F.col("product_name"), F.col("category")
    preference = F.struct(-F.col("lines"), name.isNull(), name, category.isNull(), category)
    days = described.groupBy("product_code", "run_date").agg(
        F.min_by(F.struct("product_name", "category"), preference).alias("description"),
        *[F.sum(c).alias(c) for c in ("lines", "units", "cents")],
    )
    in_time = Window.partitionBy("product_code").orderBy("run_date")
    changed = ~F.col("description").eqNullSafe(F.lag("description").over(in_time))
    versions = (
        days.withColumn("changed", changed.cast("int"))
        .withColumn("version", F.sum("changed").over(in_time).cast("int"))
        .groupBy("product_code", "version")
        .agg(
            F.min(F.struct("run_date", "description")).alias("first"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "units", "cents")],
        )
    )
    next_from = F.lead("first.run_date").over(Window.partitionBy("product_code").orderBy("version"))
    return versions.select(
        "product_code", "version", "first.description.product_name", "first.description.category",
        F.col("first.run_date").alias("valid_from"), next_from.alias("valid_to"),
        F.col("lines").alias("line_count"), "units", (F.col("cents").cast("double") / F.lit(100.0)).alias("revenue"),
    )


def units_per_day(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Units of each product per day of sale, over delivered orders as their latest run staged them."""
    latest = latest_runs(headers, lines)
    sold = current_rows(headers, latest).where((F.col("status") == DELIVERED) & F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    sale_days = sold.groupBy("order_id").agg(F.min("order_date").alias("sale_date"))
    return (
        current_rows(lines, latest).where("product_code IS NOT NULL AND order_id IS NOT NULL")
        .join(sale_days, "order_id")
        .groupBy("product_code", "sale_date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )


def demand_forecast(
    daily: DataFrame, first_day: dt.date | None = None, half_life: float = 6.0, prior_units: float = 50.0
) -> DataFrame:
    """Units of each product to expect in the four weeks from ``first_day``, next to what was sold in them.

    ``daily`` comes from ``units_per_day``; by default the forecast covers its last four weeks, to judge it by. The
    forecast is the product's mean demand, moved to the present in two steps: by how the demand for all products changed
    lately, and by how the product itself departs from that. "Lately" halves a sale's weight every ``half_life`` periods.
    ``prior_units`` damps the second step: with fewer recent units, a product stays close to the common change.
    """
    opened, closed = daily.agg(F.min("sale_date"), F.max("sale_date")).first()
    first_day = first_day or (closed or dt.date.today()) - dt.timedelta(days=PERIOD_DAYS - 1)
    days = max((first_day - (opened or first_day)).days, 1)
    fade = 0.5 ** (1 / (half_life * PERIOD_DAYS))  # what a sale's weight loses per day
    periods, recent_periods = days / PERIOD_DAYS, (1 - fade**days) / (1 - fade) / PERIOD_DAYS

    day, units = F.col("sale_date"), F.col("units")
    before = day < F.lit(first_day)
    weight = F.pow(F.lit(fade), F.date_diff(F.lit(first_day), day) - 1)
    past = F.greatest(F.sum(F.when(before, units)), F.lit(0)).cast("double").alias("past")
    recent = F.greatest(F.sum(F.when(before, units * weight)), F.lit(0.0)).alias("recent")
    all_past, all_recent = daily.agg(past, recent).first()
    change = (all_recent / recent_periods) / (all_past / periods) if all_past else 1.0

    window = day.between(F.lit(first_day), F.lit(first_day + dt.timedelta(days=PERIOD_DAYS - 1)))
    products = daily.groupBy("product_code").agg(
        past, recent, F.coalesce(F.sum(F.when(window, units)), F.lit(0)).alias("sold_units"), F.bool_or(before).alias("known")
    )
    common = F.col("past") / F.lit(periods) * F.lit(change)
    own = (F.col("recent") + F.lit(prior_units)) / (common * F.lit(recent_periods) + F.lit(prior_units))
    return products.where("known").select("product_code", (common * own).alias("expected_units"), "sold_units")
