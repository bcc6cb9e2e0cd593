"""A Spark data source that fetches one day of orders per (service, run date).

Each (source, run_date) pair is one input partition, so the fetches run in
parallel on executors and a day's request is retried by Spark like any
other task.  Rows have the shape of stored responses (``order_batches``
without ``response_id``): the body is kept as text and parsed by the same
strict parser, so an error status or a cut-off body becomes a quarantined
response rather than a failed job.

Options:

``sources``      comma-separated base URLs (default: the ``API_BASE_URL`` environment variable)
``start``/``end`` inclusive run dates, ``yyyy-MM-dd``
``dates``        comma-separated run dates instead of a range (e.g. the days a catch-up needs)
``limit``        orders requested per day (default all; an answer that reaches the limit fails the job)
``timeout``      seconds per request (default 30)
``retries``      extra attempts on a network error (default 1)
``url``          request template (default ``{base}/orders?fecha={date}``, with the limit if there is one); a ``file://``
                 template reads a folder mirroring the service, where a missing file answers 404

Usage::

    spark.dataSource.register(OrderServiceSource)
    spark.read.format("order_service").option("start", "2025-11-10").option("end", "2025-11-20").load()

As a stream (``spark.readStream.format("order_service")``), the offset is
the last run day fetched: each micro-batch fetches the days after it up to
the latest finished day (yesterday in UTC, or ``end`` when given).  With a
checkpoint, a restarted query fetches exactly the days it has not fetched,
and ``trigger(availableNow=True)`` catches up on missed days and stops -
the daily schedule with catch-up, as a Spark query.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

DEFAULT_URL = "{base}/orders?fecha={date}"
DEFAULT_TIMEOUT = 30
SCHEMA = "source string, run_date date, fetched_at timestamp, http_status int, body string"


class DayRequest(InputPartition):
    """One request: a service and a run date."""

    def __init__(self, source: str, day: dt.date):
        self.source = source
        self.day = day


class OrderServiceSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "order_service"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> "OrderServiceReader":
        return OrderServiceReader(self.options)

    def streamReader(self, schema) -> "OrderServiceStreamReader":
        return OrderServiceStreamReader(self.options)


def _sources(options) -> list[str]:
    sources = options.get("sources") or os.environ.get("API_BASE_URL", "")
    found = [s.strip().rstrip("/") for s in sources.split(",") if s.strip()]
    if not found:
        raise ValueError("no order service: set the 'sources' option or API_BASE_URL")
    return found


def _count_orders(body: str) -> int:
    """Orders in an answer; one that is not as expected has none and is left to the strict parser."""
    try:
        return len(json.loads(body)["orders"])
    except (ValueError, TypeError, KeyError):
        return 0


class _Fetcher:
    """Request settings and the fetch of one day, shared by the batch and stream readers."""

    def __init__(self, options):
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT))
        self.retries = int(options.get("retries", 1))
        self.url = options.get("url", DEFAULT_URL + ("&limit={limit}" if self.limit else ""))

    def fetch(self, partition: DayRequest):
        import urllib.error
        import urllib.request

        url = self.url.format(base=partition.source, date=partition.day.isoformat(), limit=self.limit)
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as response:
                    status = getattr(response, "status", None) or 200
                    body = response.read().decode("utf-8", errors="replace")
                break
            except urllib.error.HTTPError as error:
                status, body = error.code, error.read().decode("utf-8", errors="replace")
                break
            except urllib.error.URLError as error:
                if url.startswith("file:") and isinstance(error.reason, FileNotFoundError):
                    # A file mirror of the service has no file for a day it has nothing for: "not found".
                    status, body = 404, ""
                    break
                if attempt == self.retries:
                    raise
            except (TimeoutError, OSError):
                if attempt == self.retries:
                    raise
        if self.limit and status == 200 and _count_orders(body) >= self.limit:
            raise RuntimeError(f"{url} answered with {self.limit} orders, the limit: the day may have more")
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield (partition.source, partition.day, fetched_at, int(status), body)


class OrderServiceReader(DataSourceReader):
    def __init__(self, options):
        self.sources = _sources(options)
        self.fetcher = _Fetcher(options)
        if options.get("dates"):
            self.days = sorted({dt.date.fromisoformat(d.strip()) for d in options["dates"].split(",") if d.strip()})
        else:
            start = dt.date.fromisoformat(options["start"])
            end = dt.date.fromisoformat(options.get("end") or options["start"])
            self.days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]

    def partitions(self):
        return [DayRequest(source, day) for source in self.sources for day in self.days]

    def read(self, partition: DayRequest):
        return self.fetcher.fetch(partition)


class OrderServiceStreamReader(DataSourceStreamReader):
    """Run days as offsets: ``{"day": last fetched day}``; days are fetched in order, each once."""

    def __init__(self, options):
        self.sources = _sources(options)
        self.fetcher = _Fetcher(options)
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"]) if options.get("end") else None

    def initialOffset(self) -> dict:
        return {"day": (self.start - dt.timedelta(days=1)).isoformat()}

    def latestOffset(self) -> dict:
        finished = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
        last = min(self.end, finished) if self.end else finished
        return {"day": max(last, self.start - dt.timedelta(days=1)).isoformat()}

    def partitions(self, start: dict, end: dict):
        first = dt.date.fromisoformat(start["day"]) + dt.timedelta(days=1)
        last = dt.date.fromisoformat(end["day"])
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        return [DayRequest(source, day) for source in self.sources for day in days]

    def read(self, partition: DayRequest):
        return self.fetcher.fetch(partition)

    def commit(self, end: dict) -> None:
        """Nothing to release: fetched days are remembered by the query's checkpoint."""
