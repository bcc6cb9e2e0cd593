"""The order-service source, served from local files instead of a network service."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from salesmart.sources import responses
from salesmart.sources.order_service import OrderServiceSource
from tests import orders_fixture as fx


def test_fetches_each_day_in_parallel_and_parses_strictly(spark):
    root = tempfile.mkdtemp(prefix="run-service-")
    days = fx.worked_orders()
    for day, orders in days.items():
        with open(os.path.join(root, f"{day}.json"), "w") as f:
            json.dump({"orders": orders}, f)
    # 2025-11-16 is cut off, as a failed transfer would be.
    with open(os.path.join(root, "2025-11-16.json"), "w") as f:
        f.write('{"orders": [{"order_id": "X"')
    spark.dataSource.register(OrderServiceSource)
    fetched = (
        spark.read.format("order_service")
        .option("sources", "file://" + root)
        .option("url", "{base}/{date}.json")
        .option("start", "2025-11-15")
        .option("end", "2025-11-18")
        .load()
    )
    assert fetched.rdd.getNumPartitions() == 4
    rows = fetched.withColumn("response_id", F.monotonically_increasing_id())
    checked = {r["run_date"]: r["reason"] for r in responses.checked_responses(rows).collect()}
    assert checked == {
        dt.date(2025, 11, 15): None, dt.date(2025, 11, 16): "malformed_json",
        dt.date(2025, 11, 17): None, dt.date(2025, 11, 18): None,
    }
    orders = responses.response_orders(responses.effective_responses(rows)).count()
    assert orders == 5


def test_fetches_only_the_listed_days(spark):
    root = tempfile.mkdtemp(prefix="run-service-")
    for day in ("2025-11-15", "2025-11-18"):
        with open(os.path.join(root, f"{day}.json"), "w") as f:
            json.dump({"orders": []}, f)
    spark.dataSource.register(OrderServiceSource)
    fetched = (
        spark.read.format("order_service")
        .option("sources", "file://" + root)
        .option("url", "{base}/{date}.json")
        .option("dates", "2025-11-18, 2025-11-15")
        .load()
    )
    got = sorted((r["run_date"], r["http_status"]) for r in fetched.collect())
    assert got == [(dt.date(2025, 11, 15), 200), (dt.date(2025, 11, 18), 200)]


def test_stream_fetches_each_day_once_across_restarts(spark):
    from salesmart.config import new_run_dir

    root = tempfile.mkdtemp(prefix="run-service-")
    for day, orders in fx.worked_orders().items():
        with open(os.path.join(root, f"{day}.json"), "w") as f:
            json.dump({"orders": orders}, f)
    with open(os.path.join(root, "2025-11-16.json"), "w") as f:
        json.dump({"orders": []}, f)
    spark.dataSource.register(OrderServiceSource)
    work = new_run_dir(spark, "test-service-stream")
    out, checkpoint = os.path.join(work, "fetched"), os.path.join(work, "checkpoint")

    def run(end):
        stream = (
            spark.readStream.format("order_service")
            .option("sources", "file://" + root)
            .option("url", "{base}/{date}.json")
            .option("start", "2025-11-15")
            .option("end", end)
            .load()
        )
        query = (
            stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()

    run("2025-11-16")
    run("2025-11-16")  # nothing new: no day is fetched again
    run("2025-11-18")  # the schedule moved on: only the new days are fetched
    days = sorted(r["run_date"] for r in spark.read.parquet(out).select("run_date").collect())
    assert days == [dt.date(2025, 11, d) for d in (15, 16, 17, 18)]


def test_a_day_missing_from_a_file_mirror_answers_not_found(spark):
    root = tempfile.mkdtemp(prefix="run-service-")
    with open(os.path.join(root, "2025-11-15.json"), "w") as f:
        json.dump({"orders": []}, f)
    spark.dataSource.register(OrderServiceSource)
    fetched = (
        spark.read.format("order_service")
        .option("sources", "file://" + root)
        .option("url", "{base}/{date}.json")
        .option("start", "2025-11-15")
        .option("end", "2025-11-16")
        .load()
        .withColumn("response_id", F.monotonically_increasing_id())
    )
    got = {r["run_date"]: (r["http_status"], r["reason"]) for r in responses.checked_responses(fetched).collect()}
    assert got == {dt.date(2025, 11, 15): (200, None), dt.date(2025, 11, 16): (404, "http_status")}
