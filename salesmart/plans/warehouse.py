"""The warehouse: eleven tables rebuilt from the staged history.

``build_warehouse`` writes the tables in dependency order, and each step
reads back the saved tables it depends on instead of recomputing their
plans, so lineage stays short and a lost executor only repeats the current
step (bronze, an unchanged copy, is read as the staged files it copies).
Tables of one dependency level are saved as concurrent Spark jobs, so the
small dimension jobs share the cluster with the fact instead of waiting
for it.

Tables are ordinary catalog tables of Parquet files in a target database.
Saving writes the rows to a new folder first and then points the table to it,
so reruns never append and a save that fails leaves the earlier table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import STORED_CODEC, new_run_dir, run_start_time
from salesmart.operators import metrics, star
from salesmart.sources.tables import bronze_headers, bronze_lines

# The eleven warehouse tables, in build order.
WAREHOUSE_TABLES = (
    "bronze_orders", "bronze_items", "silver_orders", "silver_items", "dim_date",
    "dim_customer", "dim_product", "dim_location", "fact_sales", "sales_daily", "sales_monthly",
)

# The same tables by dependency level: each table reads only tables of earlier levels.  Bronze is
# an unchanged copy of the staged rows, so silver and the date dimension read the staged input
# directly and are saved alongside bronze.
BUILD_LEVELS = (
    ("bronze_orders", "bronze_items", "silver_orders", "silver_items", "dim_date"),
    ("fact_sales", "dim_customer", "dim_product", "dim_location"),
    ("sales_daily",),
    ("sales_monthly",),
)

# The eight tables that carry the load time of the run that built them.
STAMPED_TABLES = (
    "silver_orders", "silver_items", "dim_customer", "dim_product", "dim_location",
    "fact_sales", "sales_daily", "sales_monthly",
)


class Warehouse:
    """A target database of saved tables."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        clause = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{clause}")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """A new, empty database in a new folder of the shared work folder."""
        name = f"{purpose}_{uuid.uuid4().hex[:8]}"
        return cls(spark, name, new_run_dir(spark, purpose))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the saved table.

        The folders of earlier contents stay, so that queries that still read them can end.
        """
        place = self.spark.catalog.getDatabase(self.database).locationUri
        path = f"{place}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path, compression=STORED_CODEC)
        if self.spark.catalog.tableExists(self.qualified(name)) and self._same_columns(name, df):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.qualified(name))
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.catalog.createTable(self.qualified(name), path, "parquet", df.schema)
        return self.table(name)

    def _same_columns(self, name: str, df: DataFrame) -> bool:
        """Whether the table has the columns of ``df`` and no partitions, so that it only needs another folder."""
        columns = self.spark.catalog.listColumns(self.qualified(name))
        have = [(c.name, c.dataType) for c in columns]
        return have == [(f.name, f.dataType.simpleString()) for f in df.schema] and not any(c.isPartition for c in columns)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def table_names(self) -> list[str]:
        """Names of the tables the database lists (catalog metadata only)."""
        return [t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary]

    def row_counts(self, names: list[str] | None = None) -> DataFrame:
        """One row per table: its name and the rows it holds, counted by name."""
        names = self.table_names() if names is None else names
        parts = [
            self.spark.sql(
                f"SELECT '{n}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {self.qualified(n)}"
            )
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def full_refresh(warehouse: Warehouse, df: DataFrame, name: str) -> DataFrame:
    """Replace a named table with a query result; running it again gives the same contents."""
    return warehouse.save(df, name)


def table_plans(headers: DataFrame, lines: DataFrame, loaded_at, read: Callable[[str], DataFrame] | None = None):
    """Lazy plans of the eleven tables from staged headers and lines.

    ``read(name)``, when given, returns an already saved upstream table so
    each plan starts from it; otherwise plans are chained in memory.
    """
    plans: dict[str, Callable[[], DataFrame]] = {}
    get = read or (lambda name: plans[name]())
    plans["bronze_orders"] = lambda: bronze_headers(headers)
    plans["bronze_items"] = lambda: bronze_lines(lines)
    plans["silver_orders"] = lambda: star.silver_orders(get("bronze_orders"), loaded_at)
    plans["silver_items"] = lambda: star.silver_items(get("bronze_items"), loaded_at)
    plans["dim_date"] = lambda: star.dim_date(get("bronze_orders"))
    plans["dim_customer"] = lambda: star.dim_customer(get("silver_orders"), loaded_at)
    plans["dim_product"] = lambda: star.dim_product(get("silver_items"), loaded_at)
    plans["dim_location"] = lambda: star.dim_location(get("silver_orders"), loaded_at)
    plans["fact_sales"] = lambda: star.fact_sales(get("silver_items"), get("silver_orders"), loaded_at)
    plans["sales_daily"] = lambda: metrics.sales_daily(get("fact_sales"), loaded_at)
    plans["sales_monthly"] = lambda: metrics.sales_monthly(get("sales_daily"), loaded_at)
    return plans


def build_warehouse(warehouse: Warehouse, headers: DataFrame, lines: DataFrame, loaded_at=None) -> DataFrame:
    """Rebuild all eleven tables from every staged row, replacing each; one load time for the run.

    Returns one row per written table with the rows it holds when read back.
    """
    loaded_at = loaded_at if loaded_at is not None else run_start_time()
    saved: dict[str, DataFrame] = {}

    def read(name: str) -> DataFrame:
        if name in saved:
            return saved[name]
        if name in ("bronze_orders", "bronze_items"):
            return plans[name]()  # an unchanged scan of the staged rows, the same as the saved copy
        raise KeyError(f"{name} is read before it is saved")

    plans = table_plans(headers, lines, loaded_at, read=read)
    with ThreadPoolExecutor(max_workers=max(len(level) for level in BUILD_LEVELS)) as pool:
        for level in BUILD_LEVELS:
            # Plans are made on this thread; only the writes run concurrently.
            pending = {name: pool.submit(warehouse.save, plans[name](), name) for name in level}
            for name, job in pending.items():
                saved[name] = job.result()
    return warehouse.row_counts(list(WAREHOUSE_TABLES))


def load_times(warehouse: Warehouse) -> DataFrame:
    """Per stamped table: the load time its rows carry and how many distinct values there are."""
    parts = [
        warehouse.table(n).agg(
            F.min("loaded_at").alias("loaded_at"), F.count_distinct("loaded_at").alias("distinct_values")
        ).select(F.lit(n).alias("table_name"), "loaded_at", "distinct_values")
        for n in STAMPED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
