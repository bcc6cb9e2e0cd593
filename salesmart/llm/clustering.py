"""K-means clustering of vectors in exact integer arithmetic.

Components are turned into integers once. Few different values then occur in each dimension, so a round
tabulates their squared differences to every centroid, and the distances of all vectors are looked up in
these tables and added. Sums of integers are exact: the result does not depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import saved

SCALE = 256
#: Larger components count as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def _whole(component: Column) -> Column:
    scaled = F.floor(component.cast("double") * SCALE)
    return F.greatest(F.least(scaled, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")


def _usable(vector: Column, dimensions: int) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(F.size(vector) == dimensions, F.lit(False)) & F.coalesce(finite, F.lit(False))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of each row; of equally near ones the first counts."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        occurring, codes = np.unique(column, return_inverse=True)
        table = (occurring[:, None].astype(np.int64) - centres) ** 2
        distances += table[codes]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def _rows(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The means of each centroid's vectors, rounded down; a centroid without vectors stays."""
    clusters, dimensions = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            rows = _rows(batch, dimensions)
            nearest, _ = nearest_centroids(rows, centroids)
            order = np.argsort(nearest, kind="stable")
            present, firsts = np.unique(nearest[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(rows[order], firsts, axis=0, dtype=np.int64)
            counts += np.bincount(nearest, minlength=clusters)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": counts[used], "sums": list(sums[used])})

    parts = vectors.select("vector").mapInArrow(totals, "cluster int, n bigint, sums array<bigint>")
    means = (
        parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "part"))
        .groupBy("cluster", "dimension")
        .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    )
    moved = centroids.copy()
    for row in means.collect():  # clusters x dimensions rows
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 0,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    A component x becomes the integer floor(256 * x). The first centroids are the vectors whose id, hashed with
    ``seed``, comes first. Vectors with another number of components, or with null or non-finite ones, are
    left out. Rows that agree in id each count. With fewer vectors than ``clusters`` each starts a cluster.

    Returns the id column with ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all; null beyond 64 bits) and ``centroid_sha256`` (of the centroid's components); other columns are not kept.
    """
    vector = F.col(vector_column)
    kept = saved(
        vectors.filter(_usable(vector, dimensions)).select(F.col(id_column).alias("id"), F.transform(vector, _whole).alias("vector")), "whole-vectors"
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.orderBy(draw, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = _next_centroids(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = nearest_centroids(_rows(batch, dimensions), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    id_type = kept.schema["id"].dataType.simpleString()
    assigned = saved(kept.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint"), "assigned-vectors")
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()  # one row per cluster
    inertia = {r["cluster"]: r["inertia"] for r in sums}
    total = None if None in inertia.values() else sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    described = vectors.sparkSession.createDataFrame(
        [(c, i, total if total is not None and total < 1 << 63 else None, digests[c]) for c, i in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
