"""Named jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``staged_orders``, ``staged_items``, ``order_batches`` and ``run_history``
as Parquet, and returns a DataFrame.  Jobs that save tables write them to a
new database in a new folder of the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import new_run_dir, run_start_time
from salesmart.functions import expressions as X
from salesmart.operators import current, customers, metrics, orders, products, quality, reruns, star
from salesmart.plans import daily, ingest
from salesmart.plans.warehouse import Warehouse, build_warehouse as build_all, full_refresh, load_times, table_plans
from salesmart.sources import responses
from salesmart.sources import tables as T
from salesmart.streaming import incremental as streaming

# ---------------------------------------------------------------- helpers


def _plans(spark: SparkSession, tables_dir: str, loaded_at=None):
    loaded_at = loaded_at if loaded_at is not None else run_start_time()
    return table_plans(T.staged_headers(spark, tables_dir), T.staged_lines(spark, tables_dir), loaded_at)


def _saved(spark: SparkSession, tables_dir: str, name: str, loaded_at=None) -> DataFrame:
    """Plan one warehouse table, save it into a fresh database and return it read back."""
    wh = Warehouse.fresh(spark, name)
    return wh.save(_plans(spark, tables_dir, loaded_at)[name](), name)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plans(spark, tables_dir)["fact_sales"]()


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plans(spark, tables_dir)["sales_daily"]()


def _distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.staged_headers(spark, tables_dir).select("order_date").distinct()


def _valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.response_orders(responses.valid_responses(T.order_batches(spark, tables_dir)))


# ------------------------------------------------------ staged-table scans


def bronze_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged header row unchanged, saved as the bronze header table."""
    return _saved(spark, tables_dir, "bronze_orders")


def bronze_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged line row unchanged, saved as the bronze line table."""
    return _saved(spark, tables_dir, "bronze_items")


def parquet_direct_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged headers per status, by SQL straight on the Parquet files (no table definition)."""
    path = T.table_path(tables_dir, "staged_orders").replace("`", "``")
    return spark.sql(f"SELECT status, COUNT(*) AS orders FROM parquet.`{path}` GROUP BY status")


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged header and line rows per run date."""
    return quality.load_counts(T.staged_headers(spark, tables_dir), T.staged_lines(spark, tables_dir))


def delivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged headers whose status is exactly 'delivered'."""
    return orders.delivered_orders(T.staged_headers(spark, tables_dir)).select(
        "run_date", "order_id", "customer_id", "status", "total_amount"
    )


def delivered_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines whose order has a delivered header in the same run."""
    return orders.delivered_items(T.staged_lines(spark, tables_dir), T.staged_headers(spark, tables_dir)).select(
        "run_date", "order_id", "item_id", "product_code", "quantity", "total"
    )


def daily_order_cap(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """At most ``n`` staged orders per run date, lowest order ids first."""
    return orders.daily_order_cap(T.staged_headers(spark, tables_dir), n)


def lines_join_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (staged line, staged header) pair with equal order id, across run dates."""
    lines = T.staged_lines(spark, tables_dir).select(
        "order_id", "item_id", F.col("run_date").alias("line_run_date"), "quantity"
    )
    headers = T.staged_headers(spark, tables_dir).select(
        "order_id", F.col("run_date").alias("order_run_date"), "total_amount"
    )
    return star.lines_join_orders(lines, headers).select(
        "order_id", "item_id", "line_run_date", "order_run_date", "quantity", "total_amount"
    )


def orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines whose order has no staged header on any run date."""
    return quality.orphan_lines(T.staged_lines(spark, tables_dir), T.staged_headers(spark, tables_dir))


def staged_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders staged in more than one row."""
    return quality.staged_duplicate_orders(T.staged_headers(spark, tables_dir))


def late_orders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, staged orders whose order date is earlier than the run, and how late."""
    return quality.late_orders_daily(T.staged_headers(spark, tables_dir))


def order_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, mean ticket, items sold, discounts and order count over all staged headers."""
    return metrics.order_kpis(T.staged_headers(spark, tables_dir))


# ----------------------------------------------------- scalar expressions


def date_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day and quarter of each distinct order date."""
    parts = X.calendar_parts("order_date")
    return _distinct_dates(spark, tables_dir).select(
        "order_date", *[parts[c].alias(c) for c in ("year", "month", "day", "quarter")]
    )


def weekday_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday number (Sunday 0) of each distinct order date."""
    return _distinct_dates(spark, tables_dir).select("order_date", X.weekday_number("order_date").alias("weekday_num"))


def iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-8601 week of each distinct order date."""
    return _distinct_dates(spark, tables_dir).select("order_date", X.iso_week("order_date").alias("iso_week"))


def weekday_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spanish weekday name of each distinct order date."""
    return _distinct_dates(spark, tables_dir).select("order_date", X.weekday_name("order_date").alias("weekday_name"))


def month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spanish month name of each distinct order date."""
    return _distinct_dates(spark, tables_dir).select("order_date", X.month_name("order_date").alias("month_name"))


def day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend or working day for each distinct order date."""
    return _distinct_dates(spark, tables_dir).select("order_date", X.day_type("order_date").alias("day_type"))


def calendar_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten calendar columns of each distinct order date."""
    return _distinct_dates(spark, tables_dir).select(*X.calendar_columns("order_date"))


def province_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales region of each distinct shipping province."""
    provinces = T.staged_headers(spark, tables_dir).select(F.col("shipping_province").alias("province")).distinct()
    return provinces.select("province", X.province_region("province").alias("region"))


def _distinct_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.staged_lines(spark, tables_dir).select("unit_price").distinct()


def round_half_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct unit price rounded to cents, ties to even."""
    return _distinct_prices(spark, tables_dir).select("unit_price", X.round_half_even("unit_price").alias("rounded"))


def round_half_away(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct unit price rounded to cents, ties away from zero."""
    return _distinct_prices(spark, tables_dir).select("unit_price", X.round_half_away("unit_price").alias("rounded"))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surrogate key of (order id, item id, product code) for every staged line."""
    return T.staged_lines(spark, tables_dir).select(
        "order_id", "item_id", "product_code", X.surrogate_key("order_id", "item_id", "product_code").alias("k")
    )


def parse_order_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order time text parsed as a local timestamp."""
    texts = T.staged_headers(spark, tables_dir).select("order_timestamp").distinct()
    return texts.select("order_timestamp", X.parse_order_timestamp("order_timestamp").alias("parsed"))


def date_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date-dimension key of each staged header's order date."""
    return T.staged_headers(spark, tables_dir).select(
        "run_date", "order_id", "order_date", star.date_key("order_date").alias("date_key")
    )


# ---------------------------------------------------------- star schema


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed, typed, rounded and stamped header rows, saved as a table."""
    return _saved(spark, tables_dir, "silver_orders")


def silver_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed, rounded and stamped line rows, saved as a table."""
    return _saved(spark, tables_dir, "silver_items")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension, saved as a table."""
    return _saved(spark, tables_dir, "dim_date")


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension, saved as a table."""
    return _saved(spark, tables_dir, "dim_customer")


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension, saved as a table."""
    return _saved(spark, tables_dir, "dim_product")


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension, saved as a table."""
    return _saved(spark, tables_dir, "dim_location")


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line-grain sales fact, saved as a table."""
    return _saved(spark, tables_dir, "fact_sales")


def fact_with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with the calendar attributes of their order date."""
    return star.fact_with_calendar(_fact(spark, tables_dir))


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and product keys the dimensions repeat."""
    plans = _plans(spark, tables_dir)
    return quality.dimension_key_conflicts(plans["dim_customer"](), plans["dim_product"]())


# -------------------------------------------------------------- summaries


def daily_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct orders and customers per order date."""
    return metrics.daily_distinct_counts(_fact(spark, tables_dir))


def sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales summary, saved as a table."""
    return _saved(spark, tables_dir, "sales_daily")


def sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales summary from the rounded daily rows, saved as a table."""
    return _saved(spark, tables_dir, "sales_monthly")


def monthly_run_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with sales and revenue per such day, per month."""
    return metrics.monthly_run_rate(_daily(spark, tables_dir))


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every day with its weekly total, compared with a year before."""
    return metrics.sales_trend(_daily(spark, tables_dir))


def daily_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales rows in date order, the null date last."""
    return metrics.daily_sorted(_daily(spark, tables_dir))


def monthly_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales rows in calendar order."""
    return metrics.monthly_sorted(_plans(spark, tables_dir)["sales_monthly"]())


def table_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` daily sales rows by date, null last."""
    return metrics.table_preview(_daily(spark, tables_dir), [F.col("order_date").asc_nulls_last()], n)


def sales_by_region_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and units per sales region and month."""
    return metrics.sales_by_region_monthly(_fact(spark, tables_dir))


def top_products_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each month."""
    return metrics.top_products_monthly(_fact(spark, tables_dir), k)


def approx_daily_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders and customers per order date."""
    return metrics.approx_daily_distinct_counts(_fact(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return metrics.approx_monthly_customers(_fact(spark, tables_dir))


# -------------------------------------------------------------- checks


def _silver_keys(spark: SparkSession, tables_dir: str):
    plans = _plans(spark, tables_dir)
    return [
        (plans["silver_orders"](), "silver_orders", "order_key"),
        (plans["silver_items"](), "silver_items", "item_key"),
        (plans["dim_date"](), "dim_date", "date_key"),
    ]


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of the three silver keys."""
    return quality.check_unique(_silver_keys(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Null rows of chosen (table, column) pairs, by default the three silver keys."""
    keys = _silver_keys(spark, tables_dir)
    if pairs is not None:
        plans = _plans(spark, tables_dir)
        keys = [(plans[t](), t, c) for t, c in pairs]
    return quality.check_not_null(keys)


def quality_report(spark: SparkSession, tables_dir: str, enabled: bool = True) -> DataFrame:
    """The six key checks, saved as a report table; failures never fail the run."""
    wh = Warehouse.fresh(spark, "quality_report")
    return wh.save(quality.quality_report(_silver_keys(spark, tables_dir), enabled), "quality_report")


# ------------------------------------------------------ stored responses


def payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict decode of every stored response: one row per order of each valid response.

    Copies of a response count once; a rejected response gives no rows (see
    ``quarantine_invalid_responses``).  Besides the position, the order id,
    status and number of items are read from the parsed order.
    """
    o = F.col("order")
    return _valid_orders(spark, tables_dir).select(
        "response_id", "source", "run_date", "fetched_at", "order_pos",
        F.variant_get(o, "$.order_id", "string").alias("order_id"),
        F.variant_get(o, "$.status", "string").alias("status"),
        F.size(F.variant_get(o, "$.items", "array<variant>")).cast("bigint").alias("item_count"),
    )


def order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 header fields of every order of every valid response."""
    return responses.order_headers(_valid_orders(spark, tables_dir))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every order of every valid response."""
    return responses.order_lines(_valid_orders(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.enrich_orders(order_headers(spark, tables_dir))


def discount_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's discount as a percentage of its subtotal."""
    return order_headers(spark, tables_dir).select(
        "response_id", "run_date", "order_pos", "order_id", orders.discount_pct().alias("discount_pct")
    )


def avg_item_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's grand total per reported item."""
    return order_headers(spark, tables_dir).select(
        "response_id", "run_date", "order_pos", "order_id", orders.avg_item_price().alias("avg_item_price")
    )


def address_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's shipping address, the default text when missing."""
    return order_headers(spark, tables_dir).select(
        "response_id", "run_date", "order_pos", "order_id", orders.address_default().alias("shipping_address")
    )


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order header enriched with date, ratios and default address."""
    return _enriched(spark, tables_dir)


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's date text parsed into a date."""
    return order_headers(spark, tables_dir).select(
        "response_id", "order_pos", F.col("order_date").alias("order_date_text"),
        X.parse_order_date("order_date").alias("order_date"),
    )


def process_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders of each valid response, enriched, with the count of their lines."""
    kept = _valid_orders(spark, tables_dir).where(
        F.variant_get(F.col("order"), "$.status", "string") == F.lit(orders.DELIVERED)
    )
    headers = kept.select(
        "response_id", "run_date", "order_pos", *responses.header_columns(F.col("order")),
        F.size(F.variant_get(F.col("order"), "$.items", "array<variant>")).cast("bigint").alias("kept_lines"),
    )
    return orders.enrich_orders(headers).select(
        "response_id", "run_date", "order_pos", "order_id", "order_date", "shipping_address", "total_amount",
        "discount_pct", "avg_item_price", "kept_lines",
    )


def process_orders_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the orders ``process_orders`` keeps."""
    kept = _valid_orders(spark, tables_dir).where(
        F.variant_get(F.col("order"), "$.status", "string") == F.lit(orders.DELIVERED)
    )
    return responses.order_lines(kept)


def fetch_day_responses(
    spark: SparkSession, tables_dir: str, run_dates: list[dt.date] | None = None, sources: list[str] | None = None
) -> DataFrame:
    """The response a fetch of each (source, run date) returns: the effective stored one."""
    batches = T.order_batches(spark, tables_dir)
    if run_dates is not None:
        batches = batches.where(F.col("run_date").isin(list(run_dates)))
    if sources is not None:
        batches = batches.where(F.col("source").isin(list(sources)))
    return responses.effective_responses(batches).select(
        "source", "run_date", "response_id", "fetched_at", F.size("orders").cast("bigint").alias("order_count")
    )


def fetch_gaps(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Days for which an order service never gave a valid response, even where the scheduler counts the day as done."""
    return reruns.fetch_gaps(T.order_batches(spark, tables_dir), T.run_history(spark, tables_dir), first, last)


def sales_daily_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order service and run day, what its effective response reports: orders and delivered sales."""
    effective = responses.effective_responses(T.order_batches(spark, tables_dir))
    return metrics.sales_by_source(responses.response_orders(effective))


def effective_response_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (source, run_date) fetched more than once: orders a rerun added, dropped or changed in status."""
    return reruns.response_changes(T.order_batches(spark, tables_dir))


def quarantine_invalid_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected response with its first reason, written to a quarantine table."""
    wh = Warehouse.fresh(spark, "quarantine")
    return wh.save(responses.rejected_responses(T.order_batches(spark, tables_dir)), "quarantined_responses")


# ------------------------------------------------------------ write jobs


def build_warehouse(spark: SparkSession, tables_dir: str, loaded_at=None, database: str | None = None) -> DataFrame:
    """Rebuild the eleven tables in the target ``database`` (default a new one); row counts read back."""
    wh = Warehouse(spark, database) if database else Warehouse.fresh(spark, "warehouse")
    return build_all(wh, T.staged_headers(spark, tables_dir), T.staged_lines(spark, tables_dir), loaded_at)


def warehouse_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build into an empty database, list its tables and count each by name."""
    wh = Warehouse.fresh(spark, "warehouse")
    build_all(wh, T.staged_headers(spark, tables_dir), T.staged_lines(spark, tables_dir))
    return wh.row_counts()


def load_timestamp(spark: SparkSession, tables_dir: str, loaded_at=None) -> DataFrame:
    """Build the warehouse with one load time and report the stamp of each stamped table."""
    wh = Warehouse.fresh(spark, "warehouse")
    build_all(wh, T.staged_headers(spark, tables_dir), T.staged_lines(spark, tables_dir), loaded_at)
    return load_times(wh)


def table_full_refresh(spark: SparkSession, tables_dir: str, table_name: str = "staged_order_totals") -> DataFrame:
    """Replace a named table with (run_date, order_id, total_amount) of every staged header.

    The refresh runs twice to show that a rerun replaces rather than appends.
    """
    wh = Warehouse.fresh(spark, "refresh")
    query = T.staged_headers(spark, tables_dir).select("run_date", "order_id", "total_amount")
    full_refresh(wh, query, table_name)
    return full_refresh(wh, query, table_name)


def daily_ingest(spark: SparkSession, tables_dir: str, run_dates: list[dt.date] | None = None) -> DataFrame:
    """Stage run days (default all) of delivered orders into a new staging area."""
    area = ingest.StagingArea(spark, new_run_dir(spark, "staging"))
    return ingest.daily_ingest(area, T.order_batches(spark, tables_dir), run_dates, delivered_only=True)


def ingest_all_statuses(spark: SparkSession, tables_dir: str, run_dates: list[dt.date] | None = None) -> DataFrame:
    """Stage run days (default all) with orders of every status into a new staging area."""
    area = ingest.StagingArea(spark, new_run_dir(spark, "staging"))
    return ingest.daily_ingest(area, T.order_batches(spark, tables_dir), run_dates, delivered_only=False)


def union_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged history plus the headers staged from every stored run day, duplicates kept."""
    batches = T.order_batches(spark, tables_dir)
    fresh, _ = ingest.staged_rows(responses.effective_responses(batches), delivered_only=True)
    return ingest.union_daily_batches(T.staged_headers(spark, tables_dir), fresh)


DEFAULT_CATCHUP_START = dt.date(2025, 10, 1)


def catchup_missing_days(
    spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_CATCHUP_START, end: dt.date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Stage the days since ``start`` without a successful run, recording each load.

    ``root`` keeps the staged days and the record of loads from call to call: days loaded once are not loaded
    again. By default both are new.
    """
    root = root or new_run_dir(spark, "catchup")
    area = ingest.StagingArea(spark, root + "/staging")
    log = ingest.RunLog(spark, root + "/run_log")
    return ingest.catchup_missing_days(
        area, T.run_history(spark, tables_dir), T.order_batches(spark, tables_dir), log, start, end
    )


def star_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse and report how the keys of the saved fact match the saved tables."""
    wh = Warehouse.fresh(spark, "warehouse")
    build_all(wh, T.staged_headers(spark, tables_dir), T.staged_lines(spark, tables_dir))
    return daily.check_star(wh)


def deduplicate_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staged history without repeated rows and superseded runs to a new area; one report row per order."""
    headers, lines = T.staged_headers(spark, tables_dir), T.staged_lines(spark, tables_dir)
    latest = current.latest_runs(headers, lines)
    area = ingest.StagingArea(spark, new_run_dir(spark, "cleaned"))
    area.write_all(current.current_rows(headers, latest), current.current_rows(lines, latest))
    return current.cleaning_report(latest, area.headers(), area.lines())


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every customer by how recently, how often and for how much they bought."""
    return customers.customer_value(T.staged_headers(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow each month's new customers through the later months."""
    return customers.customer_cohorts(T.staged_headers(spark, tables_dir))


def reconcile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose header amounts disagree with their lines, or that have no header."""
    return current.reconcile_orders(T.staged_headers(spark, tables_dir), T.staged_lines(spark, tables_dir))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of each product's name and category, saved as a table."""
    wh = Warehouse.fresh(spark, "product_history")
    return wh.save(products.product_history(T.staged_lines(spark, tables_dir)), "product_history")


def demand_forecast(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None) -> DataFrame:
    """Units of each product to expect in four weeks (default: the last four, to compare with what was sold)."""
    daily = products.units_per_day(T.staged_headers(spark, tables_dir), T.staged_lines(spark, tables_dir))
    return products.demand_forecast(Warehouse.fresh(spark, "forecast").save(daily, "units_per_day"), first_day)


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the known sales of each order date changed as late orders and reruns came in."""
    return reruns.sales_restatements(T.order_batches(spark, tables_dir))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods of each order's status over all fetches of its source."""
    return reruns.order_status_history(_valid_orders(spark, tables_dir))


# ------------------------------------------------------------- streaming


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored responses into a new staging area with a checkpoint; per-day counts."""
    root = new_run_dir(spark, "incremental-ingest")
    area = ingest.StagingArea(spark, root + "/staging")
    store = streaming.ResponseStore(spark, root + "/responses")
    source = streaming.exact_file_glob(T.table_path(tables_dir, "order_batches"))
    streaming.incremental_ingest(spark, source, area, store, root + "/checkpoint")
    return area.counts(ingest.all_run_dates(T.order_batches(spark, tables_dir)))


def streaming_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored responses into live daily sales figures with a checkpoint."""
    root = new_run_dir(spark, "streaming-sales")
    store = streaming.ResponseStore(spark, root + "/responses")
    view = streaming.DailySalesView(spark, root + "/view")
    source = streaming.exact_file_glob(T.table_path(tables_dir, "order_batches"))
    return streaming.streaming_sales_daily(spark, source, store, view, root + "/checkpoint")
