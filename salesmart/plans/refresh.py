"""Incremental warehouse refresh: merge replaced run days instead of rebuilding.

The incremental warehouse stores the same eleven tables as a full build,
plus the lineage each row needs to be found again:

* bronze and silver tables are partitioned by the staged ``run_date``;
* the fact is partitioned by its line's run date (``line_run_date``), with the
  few rows whose header comes from another run day (``other_day``) apart, and
  carries its header's run date (``order_run_date``);
* dimensions and summaries are small and keep their plain layout.

A refresh over changed run days C then touches only what C can change:

1. bronze and silver partitions of C are overwritten with the new rows;
2. each dimension drops the tuples that C's old or new rows carry and adds
   back those still present anywhere in the new silver tables;
3. fact partitions of C are overwritten. On other days only the rows with a
   header from another day can change: where one does, these are written
   anew, the unchanged ones with their load time;
4. daily rows are recomputed for every order date whose fact rows changed,
   and monthly rows for the months of those dates.

Rows outside those sets keep their contents and their load time; the
result equals a full rebuild over the new staged area (load times aside).

The files of a staging area hold one run day each. Tables that are derived from
them row by row are written as they are read, without a shuffle.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import STORED_CODEC, new_run_dir, run_start_time
from salesmart.operators import metrics, star
from salesmart.plans.ingest import StagingArea
from salesmart.plans.warehouse import BUILD_LEVELS, WAREHOUSE_TABLES, Warehouse

PARTITIONS_OF = {
    "bronze_orders": ("run_date",),
    "bronze_items": ("run_date",),
    "silver_orders": ("run_date",),
    "silver_items": ("run_date",),
    "fact_sales": ("line_run_date", "other_day"),
}

_DIM_TUPLES = {
    "dim_customer": ("silver_orders", ("customer_id", "shipping_province", "shipping_city"),
                     ("customer_id", "main_province", "main_city")),
    "dim_product": ("silver_items", ("product_code", "product_name", "category"),
                    ("product_code", "product_name", "category")),
    "dim_location": ("silver_orders", ("shipping_province", "shipping_city", "shipping_postal_code"),
                     ("province", "city", "postal_code")),
}


def _null_safe_match(left: DataFrame, right: DataFrame, left_cols, right_cols) -> Column:
    cond = None
    for lc, rc in zip(left_cols, right_cols):
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def _keep_matching(df: DataFrame, keys: DataFrame, cols, key_cols, how: str) -> DataFrame:
    k = keys.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key_cols)]).distinct()
    return df.join(k, _null_safe_match(df, k, cols, [f"_k{i}" for i in range(len(cols))]), how)


class IncrementalWarehouse(Warehouse):
    """A warehouse whose tables carry run-day lineage so replaced days can be merged in place."""

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "IncrementalWarehouse":
        return cls(spark, f"{purpose}_{uuid.uuid4().hex[:8]}", new_run_dir(spark, purpose))

    # ----------------------------------------------------------- build

    def _stash(self, df: DataFrame) -> DataFrame:
        """Materialize a result in the shared work folder so its source table can be replaced."""
        path = new_run_dir(self.spark, "stash")
        df.write.parquet(path, compression=STORED_CODEC)
        return self.spark.read.schema(df.schema).parquet(path)

    def _save_partitioned(self, df: DataFrame, name: str) -> None:
        (
            df.write.mode("overwrite").format("parquet").option("compression", STORED_CODEC)
            .partitionBy(*PARTITIONS_OF[name]).saveAsTable(self.qualified(name))
        )

    def _overwrite_partitions(self, df: DataFrame, name: str, partitions: set[tuple]) -> None:
        """Make each listed partition hold exactly ``df``'s rows of it (an empty one becomes empty).

        ``df`` has rows of these partitions only and does not read the table.
        """
        parts = PARTITIONS_OF[name]
        with_rows = {tuple(r) for r in df.select(*parts).distinct().collect()}
        if with_rows:
            key = "spark.sql.sources.partitionOverwriteMode"
            before = self.spark.conf.get(key, "static")
            self.spark.conf.set(key, "dynamic")
            try:
                df.select(*self.table(name).columns).write.insertInto(self.qualified(name), overwrite=True)
            finally:
                self.spark.conf.set(key, before)
        stored = {r["partition"] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()}
        left = {"/".join(f"{part}={_text(value)}" for part, value in zip(parts, p)): p for p in partitions - with_rows}
        columns = ", ".join(f"`{c}`" for c in self.table(name).columns if c not in parts)
        for place in sorted(stored & left.keys()):
            spec = ", ".join(f"{part} = '{_text(value)}'" for part, value in zip(parts, left[place]))
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION ({spec}) "
                f"SELECT {columns} FROM {{rows}}", rows=self.spark.createDataFrame([], self.table(name).schema)
            )

    def build(self, headers: DataFrame, lines: DataFrame, loaded_at=None) -> DataFrame:
        """Full build of the eleven tables with lineage from the rows of a staging area; returns row counts read back."""
        loaded_at = loaded_at if loaded_at is not None else run_start_time()
        # Bronze is an unchanged copy of the staged rows, so silver and dim_date read them directly.
        steps = {
            "bronze_orders": lambda: self._save_partitioned(headers, "bronze_orders"),
            "bronze_items": lambda: self._save_partitioned(lines, "bronze_items"),
            "silver_orders": lambda: self._save_partitioned(silver_orders_by_day(headers, loaded_at), "silver_orders"),
            "silver_items": lambda: self._save_partitioned(silver_items_by_day(lines, loaded_at), "silver_items"),
            "dim_date": lambda: self.save(star.dim_date(headers), "dim_date"),
            "dim_customer": lambda: self.save(star.dim_customer(self.table("silver_orders"), loaded_at), "dim_customer"),
            "dim_product": lambda: self.save(star.dim_product(self.table("silver_items"), loaded_at), "dim_product"),
            "dim_location": lambda: self.save(star.dim_location(self.table("silver_orders"), loaded_at), "dim_location"),
            "fact_sales": lambda: self._save_partitioned(
                fact_by_day(fact_values(self.table("silver_items"), self.table("silver_orders")), loaded_at), "fact_sales"
            ),
            "sales_daily": lambda: self.save(metrics.sales_daily(self.table("fact_sales"), loaded_at), "sales_daily"),
            "sales_monthly": lambda: self.save(
                metrics.sales_monthly(self.table("sales_daily"), loaded_at), "sales_monthly"
            ),
        }
        # Tables of one level only read tables of earlier levels; each level's saves run side by side.
        with ThreadPoolExecutor(max_workers=max(len(level) for level in BUILD_LEVELS)) as pool:
            for level in BUILD_LEVELS:
                for job in [pool.submit(steps[name]) for name in level]:
                    job.result()
        return self.row_counts(list(WAREHOUSE_TABLES))

    # --------------------------------------------------------- refresh

    def _touched_tuples(self, dim: str, source: str, old: DataFrame, new: DataFrame, cols, dim_cols) -> tuple[DataFrame, DataFrame]:
        """The rows of a dimension that the changed days never carried, and the tuples they carried that are still present.

        The new rows' tuples are present; only those that the days have lost are looked up in the whole source.
        """
        old, new = old.select(*cols).distinct(), new.select(*cols).distinct()
        lost = self._stash(_keep_matching(old, new, cols, cols, "left_anti"))
        kept = _keep_matching(self.table(dim), lost.unionByName(new), dim_cols, cols, "left_anti")
        found = _keep_matching(self.table(source).select(*cols), lost, cols, cols, "left_semi")
        return kept, new.unionByName(found)

    def refresh(
        self, area: StagingArea, changed_days: list[dt.date], old_headers: DataFrame, old_lines: DataFrame,
        loaded_at=None,
    ) -> DataFrame:
        """Merge the changed run days of ``area`` into the tables; ``old_*`` are those days' previous rows."""
        loaded_at = loaded_at if loaded_at is not None else run_start_time()
        days = sorted(set(changed_days))
        in_days = F.col("run_date").isin(days)
        new_headers = area.headers().where(in_days)
        new_lines = area.lines().where(in_days)

        # 1. bronze and silver partitions of the changed days
        partitions = {(day,) for day in days}
        self._overwrite_partitions(new_headers, "bronze_orders", partitions)
        self._overwrite_partitions(new_lines, "bronze_items", partitions)
        self._overwrite_partitions(silver_orders_by_day(new_headers, loaded_at), "silver_orders", partitions)
        self._overwrite_partitions(silver_items_by_day(new_lines, loaded_at), "silver_items", partitions)

        # 2. dimensions: re-derive the tuples the changed days carry
        kept, present = self._touched_tuples(
            "dim_date", "bronze_orders", old_headers, new_headers, ("order_date",), ("order_date",)
        )
        self.save(self._stash(kept.unionByName(star.dim_date(present))), "dim_date")
        for dim, (source, cols, dim_cols) in _DIM_TUPLES.items():
            old, new = (old_headers, new_headers) if source == "silver_orders" else (old_lines, new_lines)
            kept, present = self._touched_tuples(dim, source, old, new, cols, dim_cols)
            self.save(self._stash(kept.unionByName(getattr(star, dim)(present, loaded_at))), dim)

        # 3. fact rows whose line or header comes from a changed day; all others stay as they are
        fact, headers, lines = self.table("fact_sales"), self.table("silver_orders"), self.table("silver_items")
        changed = F.col("line_run_date").isin(days) | F.col("order_run_date").isin(days)
        # Few orders have rows on changed and on other days. They are found by their ids alone, so that only their rows are joined.
        ids = lines.select("order_id", "run_date").unionByName(headers.select("order_id", "run_date"))
        shared = self._stash(ids.where(~in_days).join(ids.where(in_days), "order_id", "left_semi").select("order_id").distinct())
        other_lines, other_headers = (rows.where(~in_days).join(shared, "order_id", "left_semi") for rows in (lines, headers))
        added = self._stash(
            fact_values(lines.where(in_days), headers.where(in_days).unionByName(other_headers))
            .unionByName(fact_values(other_lines, headers.where(in_days)))
        )
        touched = self._stash(
            fact.where(changed).select("line_run_date", "order_date")
            .unionByName(added.select("line_run_date", "order_date")).distinct()
        )
        other_days = {r["line_run_date"] for r in touched.select("line_run_date").distinct().collect()} - set(days)
        kept = self._stash(fact.where(F.col("other_day") & F.col("line_run_date").isin(sorted(other_days)) & ~changed))
        self._overwrite_partitions(
            fact_by_day(added, loaded_at).unionByName(kept.hint("rebalance", F.col("line_run_date"))), "fact_sales",
            {(day, other) for day in days for other in (False, True)} | {(day, True) for day in other_days},
        )

        # 4. daily rows of every touched order date, monthly rows of their months
        dates = touched.select("order_date").distinct()
        fact_of_dates = _keep_matching(self.table("fact_sales"), dates, ["order_date"], ["order_date"], "left_semi")
        daily_kept = _keep_matching(self.table("sales_daily"), dates, ["order_date"], ["order_date"], "left_anti")
        daily = self._stash(daily_kept.unionByName(metrics.sales_daily(fact_of_dates, loaded_at)))
        self.save(daily, "sales_daily")
        months = dates.select(
            F.year("order_date").cast("bigint").alias("year"), F.month("order_date").cast("bigint").alias("month")
        ).distinct()
        daily_of_months = _keep_matching(self.table("sales_daily"), months, ["year", "month"], ["year", "month"],
                                         "left_semi")
        monthly_kept = _keep_matching(self.table("sales_monthly"), months, ["year", "month"], ["year", "month"],
                                      "left_anti")
        self.save(self._stash(monthly_kept.unionByName(metrics.sales_monthly(daily_of_months, loaded_at))),
                  "sales_monthly")
        return self.row_counts(list(WAREHOUSE_TABLES))


def _text(partition_value) -> str:
    """A date or truth value as the name of its partition has it."""
    return str(partition_value).lower()


def silver_orders_by_day(staged: DataFrame, loaded_at) -> DataFrame:
    """Silver headers with the staged run date kept as lineage."""
    return star.silver_orders(staged, loaded_at, keep=("run_date",))


def silver_items_by_day(staged: DataFrame, loaded_at) -> DataFrame:
    """Silver lines with the staged run date kept as lineage."""
    return star.silver_items(staged, loaded_at, keep=("run_date",))


def fact_values(silver_lines: DataFrame, silver_headers: DataFrame) -> DataFrame:
    """Values of fact rows, with the run dates of their line and header as lineage."""
    lines = silver_lines.withColumnRenamed("run_date", "line_run_date")
    headers = silver_headers.withColumnRenamed("run_date", "order_run_date")
    return star.fact_values(lines, headers, keep_lines=("line_run_date",), keep_headers=("order_run_date",))


def fact_by_day(values: DataFrame, loaded_at) -> DataFrame:
    """Fact rows gathered by the run day of their line, so that a day gets few files; large days are split."""
    gathered = values.hint("rebalance", F.col("line_run_date"))
    other_day = ~F.col("line_run_date").eqNullSafe(F.col("order_run_date"))
    return star.with_fact_keys(gathered, loaded_at, ("order_run_date", "line_run_date")).withColumn("other_day", other_day)
