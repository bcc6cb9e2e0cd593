"""Day files written by the original single-machine job, read into the staged schema.

That job wrote one pair of Parquet files per run day, ``ordenes_<day>.parquet``
and ``items_<day>.parquet``, with Spanish column names and the run day only
in the file name; the order date was written by pandas as a nanosecond
timestamp, which Spark reads only as a raw 64-bit count.  ``import_day_files``
moves such a folder into a staging area, so the warehouse jobs can take over
an existing history.  The files are read by Spark in parallel, one split per
file at least; nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas

# Column names of the original day files, mapped to the staged header columns.
HEADER_NAMES = {
    "id_orden": "order_id",
    "id_cliente": "customer_id",
    "fecha": "order_date",
    "timestamp_orden": "order_timestamp",
    "estado": "status",
    "metodo_pago": "payment_method",
    "calle": "shipping_street",
    "ciudad": "shipping_city",
    "provincia": "shipping_province",
    "codigo_postal": "shipping_postal_code",
    "direccion_completa": "shipping_address",
    "subtotal": "subtotal",
    "descuento_total": "discount_total",
    "impuestos": "tax_total",
    "costo_envio": "shipping_cost",
    "total": "total_amount",
    "cantidad_items": "items_count",
    "porcentaje_descuento": "discount_pct",
    "precio_promedio_item": "avg_item_price",
}

# Column names of the original item files, mapped to the staged line columns.
LINE_NAMES = {
    "id_orden": "order_id",
    "id_item": "item_id",
    "codigo_producto": "product_code",
    "nombre_producto": "product_name",
    "categoria": "category",
    "cantidad": "quantity",
    "precio_unitario": "unit_price",
    "porcentaje_descuento": "discount_percentage",
    "monto_descuento": "discount_amount",
    "subtotal": "subtotal",
    "impuesto": "tax_amount",
    "total": "total",
}

# File name prefixes of the header and item files.
HEADER_PREFIX = "ordenes"
LINE_PREFIX = "items"

_DAY_IN_NAME = r"_(\d{4}-\d{2}-\d{2})\.parquet$"
_NANOS_PER_DAY = 86_400_000_000_000
_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def _run_date(file_name: str) -> Column:
    return F.to_date(F.regexp_extract(F.col(file_name), _DAY_IN_NAME, 1))


def _as_date(df: DataFrame, name: str) -> Column:
    """A date from whatever the file holds: nanoseconds since the epoch, a timestamp, a date or text."""
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, T.LongType):
        return F.date_from_unix_date(F.floor(c / F.lit(_NANOS_PER_DAY)).cast("int"))
    if isinstance(kind, T.StringType):
        return F.to_date(c)
    return c.cast("date")


def _staged(df: DataFrame, names: dict[str, str], schema: T.StructType, file_name: str) -> DataFrame:
    """Rename and cast to the staged schema; a column the files lack becomes null."""
    by_target = {target: source for source, target in names.items()}
    cols = [_run_date(file_name).alias("run_date")]
    for field in schema.fields[1:]:
        source = by_target.get(field.name)
        if source is None or source not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name == "order_date":
            cols.append(_as_date(df, source).alias(field.name))
        else:
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _read(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(os.path.join(folder, f"{prefix}_*.parquet"))


def read_day_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Staged headers and lines of a folder of original day files.

    Nanosecond order dates need ``spark.sql.legacy.parquet.nanosAsLong``
    while the files are scanned; use ``import_day_files``, which sets it
    for the duration of the copy, unless the session already has it on.
    """
    return staged_day_rows(
        _read(spark, folder, HEADER_PREFIX), _read(spark, folder, LINE_PREFIX), file_name="_metadata.file_path"
    )


def staged_day_rows(headers: DataFrame, lines: DataFrame, file_name: str = "file_name") -> tuple[DataFrame, DataFrame]:
    """Staged headers and lines from rows with the original column names and the name of their file."""
    return (
        _staged(headers, HEADER_NAMES, schemas.STAGED_HEADERS, file_name),
        _staged(lines, LINE_NAMES, schemas.STAGED_LINES, file_name),
    )


def _days(rows: DataFrame) -> list[dt.date]:
    return sorted(r["run_date"] for r in rows.select("run_date").distinct().collect() if r["run_date"] is not None)


def import_days(area, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace the staged headers of each day that has header rows, and the staged lines of each day that has line rows.

    Returns the imported headers, each with ``line_count``: the lines its run staged for the same order id.
    """
    days = _days(headers)
    area.replace_days(headers, lines, days, line_days=_days(lines))
    imported = F.col("run_date").isin(days)
    counts = area.lines().where(imported).groupBy("run_date", "order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return (
        area.headers().where(imported).join(counts, ["run_date", "order_id"], "left")
        .select(*schemas.STAGED_HEADER_COLUMNS, F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    )


def import_day_files(area, folder: str) -> list[dt.date]:
    """Copy a folder of original day files into ``area``; see ``import_days`` for what a file replaces.

    Returns the imported run days.
    """
    spark = area.spark
    before = spark.conf.get(_NANOS_AS_LONG, "false")
    spark.conf.set(_NANOS_AS_LONG, "true")
    try:
        headers, lines = read_day_files(spark, folder)
        import_days(area, headers, lines)
        days = sorted({*_days(headers), *_days(lines)})
    finally:
        spark.conf.set(_NANOS_AS_LONG, before)
    return days
