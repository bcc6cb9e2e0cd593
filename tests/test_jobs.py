"""Write jobs: streaming restarts, catch-up, backfill, incremental refresh."""

from __future__ import annotations

import datetime as dt
import os

from salesmart import schemas
from salesmart.plans.warehouse import  build_warehouse
from salesmart.sources import tables as T
from tests.compare import assert_same_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def _arrivals(spark, batches, parts):
    """Responses split into several arrival groups, in fetched_at order."""
    ordered = batches.orderBy("fetched_at", "response_id").collect()
    size = max(1, -(-len(ordered) // parts))
    return [ordered[i:i + size] for i in range(0, len(ordered), size)]


def _land(spark, rows, landing, name):
    spark.createDataFrame(rows, schemas.ORDER_BATCHES).coalesce(1).write.parquet(os.path.join(landing, name))


def test_staged_history_shows_orders_staged_twice(spark, odd):
    from salesmart.plans import jobs
    from salesmart.plans.reference_sql import STAGED_DUPLICATE_ORDERS
    from tests.conftest import duck_for

    assert_same_rows(jobs.staged_duplicate_orders(spark, odd), duck_for(odd), STAGED_DUPLICATE_ORDERS)
