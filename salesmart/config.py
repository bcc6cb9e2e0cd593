"""Session settings and the shared work folder of write jobs.

Jobs that stage days, save tables or keep streaming progress write under
one shared folder: the one the cluster names in ``spark.checkpoint.dir``.
Each run takes a new sub-folder of its own, so no job ever removes a path
it did not make.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes, and splits skewed join
# partitions (an order id or date holding a large share of the rows).
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # JSON allows an object to repeat a key.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Codec of stored tables: their hashed keys and repeated texts take about half the space that the default codec needs.
STORED_CODEC = "zstd"


def apply_recommended_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs are written for on an existing session."""
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context), if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def shared_work_dir(spark: SparkSession) -> str:
    """The shared work folder of this session.

    On a cluster it must be configured (``spark.checkpoint.dir``).  Only a
    local-mode session without the setting gets a fresh folder of its own,
    which is then also set as the checkpoint folder.
    """
    value = checkpoint_dir(spark)
    if value:
        return value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="salesmart-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty sub-folder of the shared work folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_work_dir(spark), f"{name}-{stamp}-{uuid.uuid4().hex[:8]}")


def run_start_time() -> dt.datetime:
    """The load time of a run: its start, as an aware UTC time."""
    return dt.datetime.now(dt.timezone.utc)
