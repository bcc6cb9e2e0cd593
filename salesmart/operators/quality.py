"""Key-quality checks and audits of the staged history.

Every check is one grouped aggregate with map-side combining, so a value
repeated in a large share of rows is collapsed before the shuffle.  A
failing check is data, not an exception: the report lists it and the run
goes on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "occurrences"
        )
    )


def check_unique(tables: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Repeated non-null key values of several (table, name, column) triples, in one union."""
    return reduce(DataFrame.unionByName, [duplicate_values(df, name, col) for df, name, col in tables])


def null_rows(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: the number of rows where ``column`` is null (0 when none)."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("null_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "null_rows"
    )


def check_not_null(tables: list[tuple[DataFrame, str, str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_rows(df, name, col) for df, name, col in tables])


def key_faults(df: DataFrame, column: str) -> DataFrame:
    """One row: the rows of a table, those with a null key, and the keys that several rows share; one scan."""
    rows = F.when(F.col(column).isNull(), F.col("_n")).otherwise(0)
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(column).isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("repeated_keys"),
    )


def key_checks(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """The ``unique`` and ``not_null`` results of one key column."""
    return key_faults(df, column).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.expr("stack(2, 'unique', repeated_keys, 'not_null', null_keys) AS (check_name, failures)"),
    ).withColumn("passed", F.col("failures") == 0)


def star_integrity(fact: DataFrame, targets: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """How many fact rows find no, one or several rows in the tables their keys point to.

    ``targets`` lists key column, table name and table. Both sides are counted per key
    before they meet, so a key on many rows costs no more than another.
    """

    def check(key: str, table_name: str, table: DataFrame) -> DataFrame:
        held = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_targets"))
        used = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).join(held, key, "left")
        targets = F.coalesce("_targets", F.lit(0))

        def rows(condition) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")

        has_key = F.col(key).isNotNull()
        return used.agg(
            rows(~has_key).alias("null_keys"),
            rows(has_key & (targets == 0)).alias("unmatched"),
            rows(targets == 1).alias("matched_once"),
            rows(targets > 1).alias("matched_many"),
            F.coalesce(F.sum(F.col("_rows") * targets), F.lit(0)).cast("bigint").alias("joined_rows"),
        ).select(F.lit(key).alias("key_name"), F.lit(table_name).alias("target_table"), "*")

    return reduce(DataFrame.unionByName, [check(*target) for target in targets])


def quality_report(tables: list[tuple[DataFrame, str, str]], enabled: bool = True) -> DataFrame:
    """Both checks on every (table, name, key column); no rows when switched off."""
    report = reduce(DataFrame.unionByName, [key_checks(df, name, col) for df, name, col in tables])
    return report if enabled else report.limit(0)


def dimension_key_conflicts(dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Keys that a dimension repeats because one id has several places or names."""

    def conflicts(dim: DataFrame, dimension: str, natural: str, key: str) -> DataFrame:
        return (
            dim.groupBy(key)
            .agg(F.min(natural).alias("natural_id"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1)
            .select(F.lit(dimension).alias("dimension"), "natural_id", F.col(key).alias("dim_key"), "variants")
        )

    return conflicts(dim_customer, "customer", "customer_id", "customer_key").unionByName(
        conflicts(dim_product, "product", "product_code", "product_key")
    )


def orphan_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Staged lines whose order id appears in no staged header on any run date.

    Header ids are deduplicated first (combined map-side) so repeated
    headers never pile up on one task of the anti join.
    """
    return lines.join(headers.select("order_id").distinct(), "order_id", "left_anti").select(
        "run_date", "order_id", "item_id", "product_code", "total"
    )


def staged_duplicate_orders(headers: DataFrame) -> DataFrame:
    """Order ids staged in more than one row: copies, distinct run dates, first and last run."""
    return (
        headers.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("run_date").alias("run_dates"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
        .where(F.col("copies") > 1)
    )


def late_orders_daily(headers: DataFrame) -> DataFrame:
    """Per run date: rows, rows whose order date is earlier, the largest lag and null dates."""
    late = F.col("order_date") < F.col("run_date")
    return headers.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).cast("bigint").alias("late_orders"),
        F.max(F.when(late, F.datediff("run_date", "order_date"))).cast("int").alias("max_lag_days"),
        F.count_if(F.col("order_date").isNull()).cast("bigint").alias("null_dates"),
    )


def load_counts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Staged header and line rows per run date present in either table (0 when absent)."""
    h = headers.groupBy("run_date").agg(F.count(F.lit(1)).alias("orders"))
    n = lines.groupBy("run_date").agg(F.count(F.lit(1)).alias("items"))
    return h.join(n, "run_date", "full_outer").select(
        "run_date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
    )
