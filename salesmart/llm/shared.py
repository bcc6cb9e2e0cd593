"""What several corpus operators share: tables written between steps, text columns, free names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import new_run_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a few tasks instead of the whole chain.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def free_name(frame: DataFrame, name: str) -> str:
    """A column name that the frame does not use yet."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
