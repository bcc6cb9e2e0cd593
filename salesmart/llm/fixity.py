"""Fixity audit: find the records in which two copies of the same archives differ.

Record hashes are the leaves of a tree per archive. Each node covers an aligned range of byte offsets and hashes the
nodes inside it in order, so two copies are equal exactly if their roots are. Where roots differ, only the
branches below them are compared, level by level, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import saved

#: Bits of an offset that each level leaves out: ranges of 256 KiB, 16 MiB, 1 GiB, 64 GiB and 4 TiB.
LEVELS = (18, 6, 6, 6, 6)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the trees from the records up, each with ``archive``, ``node`` and ``hash``.

    ``records`` has ``archive``, ``offset``, ``length`` and ``digest``. A node has at most 64 children, the lowest
    ones as many as records begin in 256 KiB.
    """
    levels = [saved(records.select("archive", F.col("offset").alias("node"), F.concat_ws(":", "length", "digest").alias("hash")), "record-hashes")]
    for bits in LEVELS:
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"], c["hash"])), ",")
        above = levels[-1].groupBy("archive", F.shiftright("node", bits).alias("node")).agg(F.sha2(joined.cast("binary"), 256).alias("hash"))
        levels.append(saved(above, "range-hashes"))
    return levels


def damaged_records(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records that differ between two copies, by ``archive`` and ``offset``.

    ``hash`` and ``other_hash`` hold length and digest of the record at this place; null where a copy has none. A
    record that changes its length moves those behind it in the same archive, which then differ too.
    """
    trees = list(zip(hash_tree(one), hash_tree(other)))
    differing = None
    for level in range(len(LEVELS), -1, -1):
        left, right = trees[level]
        if differing is not None:
            parents = differing.select(F.col("archive").alias("in_archive"), F.col("node").alias("parent"))
            inside = (F.col("archive") == F.col("in_archive")) & (F.shiftright("node", LEVELS[level]) == F.col("parent"))
            left, right = left.join(parents, inside, "left_semi"), right.join(parents, inside, "left_semi")
        differing = saved(
            left.join(right.withColumnRenamed("hash", "other_hash"), ["archive", "node"], "full").filter(~F.col("hash").eqNullSafe(F.col("other_hash"))),
            "differing-nodes",
        )
        if level and differing.isEmpty():
            break
    return differing.withColumnRenamed("node", "offset")
