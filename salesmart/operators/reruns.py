"""What a rerun of a day changed: the effective response against the one it replaced.

A day is fetched again when the first answer was wrong or incomplete, and
the later answer wins.  This audit puts, per (source, run_date) with at
least two distinct valid responses, the effective response next to the
previous valid one and counts the orders the rerun added, dropped, or
reported with another status.

Orders are matched by ``order_id`` within the (source, run_date) (a null
id is one id, as in SQL grouping); an id listed twice in one response is
judged by its first position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import cents, parse_order_date
from salesmart.operators.orders import DELIVERED
from salesmart.sources import responses

CHANGE_COLUMNS = (
    "source", "run_date", "previous_response_id", "effective_response_id", "previous_orders",
    "effective_orders", "orders_added", "orders_dropped", "status_changes",
)


def latest_two(batches: DataFrame) -> DataFrame:
    """The two latest distinct valid responses of each (source, run_date), ``_rank`` 1 and 2.

    Copies are removed first (partial aggregation keeps one copy per map
    task), so even a response stored very many times moves at most once
    per task; ``row_number() <= 2`` then carries a per-task group limit,
    so a source-day with many reruns never gathers whole in one task.
    """
    valid = responses.valid_responses(batches)
    w = Window.partitionBy("source", "run_date").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return valid.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)


def response_changes(batches: DataFrame) -> DataFrame:
    """Per rerun source-day: previous and effective response ids and the order-level differences.

    One pipeline, no join: responses are parsed and checked once; an empty
    response still yields one placeholder row (``explode_outer``), so its id
    travels through the same two aggregations as the orders.
    """
    rank, pos = F.col("_rank"), F.col("order_pos")
    orders = latest_two(batches).select(
        "source", "run_date", "response_id", "_rank", F.posexplode_outer("orders").alias("order_pos", "order")
    ).select(
        "source", "run_date", "response_id", "_rank", "order_pos",
        F.variant_get(F.col("order"), "$.order_id", "string").alias("order_id"),
        F.struct(F.variant_get(F.col("order"), "$.status", "string").alias("status")).alias("_status"),
    )
    # min_by skips rows whose ordering is null, so each side sees only its own response's orders
    # (placeholder rows of empty responses have no position and count for neither).
    per_order = orders.groupBy("source", "run_date", "order_id").agg(
        F.min_by("_status", F.when(rank == 1, pos)).alias("_new"),
        F.min_by("_status", F.when(rank == 2, pos)).alias("_old"),
        F.max(F.when(rank == 1, F.col("response_id"))).alias("_new_id"),
        F.max(F.when(rank == 2, F.col("response_id"))).alias("_old_id"),
    )
    new, old = F.col("_new"), F.col("_old")
    changes = per_order.groupBy("source", "run_date").agg(
        F.max("_old_id").alias("previous_response_id"),
        F.max("_new_id").alias("effective_response_id"),
        F.count(old).alias("previous_orders"),
        F.count(new).alias("effective_orders"),
        F.count(F.when(new.isNotNull() & old.isNull(), F.lit(1))).alias("orders_added"),
        F.count(F.when(old.isNotNull() & new.isNull(), F.lit(1))).alias("orders_dropped"),
        F.count(F.when(new.isNotNull() & old.isNotNull() & ~new["status"].eqNullSafe(old["status"]), F.lit(1)))
        .alias("status_changes"),
    )
    return changes.where(F.col("previous_response_id").isNotNull()).select(
        "source", "run_date", "previous_response_id", "effective_response_id",
        *[F.col(c).cast("bigint").alias(c) for c in CHANGE_COLUMNS[4:]],
    )


def order_status_history(orders: DataFrame) -> DataFrame:
    """Periods in which the responses of a source gave an order the same status.

    ``orders`` has one row per order of each valid response. If a response lists an order
    several times, its last place counts; a response that does not list it changes nothing.
    """
    seen = (
        orders.select(
            "source", "fetched_at", "response_id", "order_pos",
            F.variant_get(F.col("order"), "$.order_id", "string").alias("order_id"),
            F.variant_get(F.col("order"), "$.status", "string").alias("status"),
        )
        .where("order_id IS NOT NULL")
        .groupBy("source", "order_id", "fetched_at", "response_id")
        .agg(F.max(F.struct("order_pos", "status"))["status"].alias("status"))
    )
    in_time = Window.partitionBy("source", "order_id").orderBy("fetched_at", "response_id")
    begins = (F.row_number().over(in_time) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(in_time))
    periods = (
        seen.withColumn("begins", begins.cast("int"))
        .withColumn("period", F.sum("begins").over(in_time).cast("int"))
        .groupBy("source", "order_id", "period")
        .agg(F.min(F.struct("fetched_at", "status")).alias("first"), F.count(F.lit(1)).alias("fetches"))
    )
    next_from = F.lead("first.fetched_at").over(Window.partitionBy("source", "order_id").orderBy("period"))
    return periods.select(
        "source", "order_id", "period", "first.status", F.col("first.fetched_at").alias("valid_from"),
        next_from.alias("valid_to"), "fetches",
    )


def fetch_gaps(batches: DataFrame, history: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Days for which a source never gave a valid response, from ``first`` to ``last`` (default: all days of the responses).

    ``attempts`` counts the responses stored for the day, ``last_reason`` tells why the latest of them was rejected, and
    ``run_succeeded`` whether the scheduler has a successful run for the day all the same.
    """
    held = batches.agg(F.min("run_date"), F.max("run_date")).first()
    first, last = first or held[0], last or held[1]
    days = F.sequence(F.lit(first), F.lit(last)) if first and last and first <= last else F.array().cast("array<date>")
    wanted = batches.select("source").distinct().select("source", F.explode(days).alias("run_date"))
    fetched = responses.checked_responses(batches).groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "reason"))["reason"].alias("last_reason"),
        F.bool_or(F.col("reason").isNull()).alias("valid"),
    )
    done = history.where(F.col("state") == "success").select(F.col("logical_date").alias("run_date"), F.lit(True).alias("run_succeeded")).distinct()
    return (
        wanted.join(fetched, ["source", "run_date"], "left").where(~F.coalesce("valid", F.lit(False)))
        .join(done, "run_date", "left")
        .select(
            "source", "run_date", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_reason",
            F.coalesce("run_succeeded", F.lit(False)).alias("run_succeeded"),
        )
    )


def sales_restatements(batches: DataFrame) -> DataFrame:
    """Per order date, the days (UTC) on which its known sales changed, with the figures at the end of the day.

    Each valid response adds its own delivered sales on the day it arrives and takes back those of the response of the same
    (source, run_date) before it. So no day's state is built from all responses known by then: the changes of a day are
    summed and then added up over time. A response without delivered sales also takes back the one before it.
    """
    order, item = F.col("order"), F.col("item")
    orders = responses.valid_responses(batches).select(
        "source", "run_date", "fetched_at", "response_id", F.explode_outer("orders").alias("order")
    )
    delivered = F.variant_get(order, "$.status", "string") == F.lit(DELIVERED)
    items = orders.select(
        "source", "run_date", "fetched_at", "response_id",
        F.when(delivered, parse_order_date(F.variant_get(order, "$.order_date", "string"))).alias("order_date"),
        F.explode_outer(F.when(delivered, F.variant_get(order, "$.items", "array<variant>"))).alias("item"),
    )
    response = ["source", "run_date", "fetched_at", "response_id"]
    sales = items.groupBy(*response, "order_date").agg(
        F.coalesce(F.sum(F.variant_get(item, "$.quantity", "bigint")), F.lit(0)).alias("units"),
        F.coalesce(F.sum(cents(F.variant_get(item, "$.total", "double"))), F.lit(0)).alias("cents"),
    )
    by_response = sales.groupBy(*response).agg(F.collect_list(F.struct("order_date", "units", "cents")).alias("sales"))
    known_on = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    replaced_on = F.lead(known_on).over(Window.partitionBy("source", "run_date").orderBy("fetched_at", "response_id"))
    steps = F.array(
        F.struct("known_on", F.lit(1).alias("sign")), F.struct(F.col("replaced_on").alias("known_on"), F.lit(-1).alias("sign"))
    )
    changes = (
        by_response.select("sales", known_on.alias("known_on"), replaced_on.alias("replaced_on"))
        .select("sales", F.explode(steps).alias("step")).where("step.known_on IS NOT NULL")
        .select("step.known_on", "step.sign", F.inline("sales"))
        .groupBy("order_date", "known_on")
        .agg(F.sum(F.col("sign") * F.col("units")).alias("units"), F.sum(F.col("sign") * F.col("cents")).alias("cents"))
        .where("units != 0 OR cents != 0")
    )
    so_far = Window.partitionBy("order_date").orderBy("known_on")
    return changes.select(
        "order_date", "known_on", F.sum("units").over(so_far).alias("units_sold"),
        (F.sum("cents").over(so_far).cast("double") / F.lit(100.0)).alias("revenue"),
        (F.col("cents").cast("double") / F.lit(100.0)).alias("revenue_change"),
    )
