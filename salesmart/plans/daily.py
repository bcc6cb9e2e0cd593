"""The daily run: stage a day, rebuild the warehouse, check what was saved."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.plans import ingest
from salesmart.plans.warehouse import WAREHOUSE_TABLES, Warehouse, build_warehouse

#: Keys that must be present and unique in the saved tables.
KEYS = {"silver_orders": "order_key", "silver_items": "item_key", "dim_date": "date_key"}

#: Keys of the fact and the tables they point to.
FACT_KEYS = {
    "order_key": "silver_orders", "customer_key": "dim_customer", "product_key": "dim_product",
    "location_key": "dim_location", "date_key": "dim_date",
}


def check_tables(warehouse: Warehouse, checks: bool = True) -> DataFrame:
    """Rows of each saved table, and for the keyed ones the null and repeated keys (null when checks are off)."""

    def check(name: str) -> DataFrame:
        table = warehouse.table(name)
        if checks and name in KEYS:
            found = quality.key_faults(table, KEYS[name])
        else:
            unknown = F.lit(None).cast("bigint")
            found = table.agg(F.count(F.lit(1)).alias("row_count")).select(
                "row_count", unknown.alias("null_keys"), unknown.alias("repeated_keys")
            )
        return found.select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [check(name) for name in WAREHOUSE_TABLES])


def check_star(warehouse: Warehouse) -> DataFrame:
    """How the keys of the saved fact match the saved tables they point to."""
    return quality.star_integrity(
        warehouse.table("fact_sales"), [(key, name, warehouse.table(name)) for key, name in FACT_KEYS.items()]
    )


def daily_run(
    area: ingest.StagingArea, batches: DataFrame, warehouse: Warehouse, log: ingest.RunLog, run_date: dt.date,
    delivered_only: bool = True, checks: bool = True,
) -> DataFrame:
    """Stage one day from its responses, rebuild the warehouse from the whole area and check the saved tables.

    A day without a valid response keeps its staged rows. Its invalid responses are saved
    with their reason, and ``log`` records the day once the tables are built. Faults are
    reported and never fail the run.
    """
    of_day = batches.where(F.col("run_date") == run_date)
    ingest.stage_days(area, of_day, [run_date], delivered_only=delivered_only)
    build_warehouse(warehouse, area.headers(), area.lines())
    log.record([run_date])
    return check_tables(warehouse, checks)
