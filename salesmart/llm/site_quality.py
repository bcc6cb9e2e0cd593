"""Document quality from the text itself and from the site that published it.

A logistic classifier on the make-up of the text gives the evidence of each document. Sites add a prior:
the expected share of good documents per host, and per path inside the host. Small sites say little about
themselves, so each share is shrunk towards the next wider one. How strongly is estimated from the data: the more
the hosts really differ, the less they are shrunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.quality_rules import count_text
from salesmart.llm.shared import saved, text_bytes

#: Labelled documents that the classifier is fitted on, chosen by a hash of their id.
MAX_LABELLED = 60_000
#: Weight of the prior, in documents, where groups do not differ by more than chance.
STRONGEST = 1e6
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass(frozen=True)
class QualityModel:
    """Weights of the text features; the intercept leaves out the share of good documents in the labels."""

    weights: tuple[float, ...]
    intercept: float


def text_features(text: bytes) -> np.ndarray:
    """What a text is made of: length, word length, repetition, capitals, digits and each punctuation mark."""
    n_words, word_chars, _, n_lines, n_dup_lines, n_repeat_words = count_text(text)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words, lines = max(1, len(text)), max(1, n_words), max(1, n_lines)
    rates = [counts[65:91].sum() / size, counts[48:58].sum() / size, counts[10] / size, n_dup_lines / lines, n_repeat_words / words]
    marks = counts[np.frombuffer(_PUNCTUATION, np.uint8)] / words
    return np.concatenate(([math.log1p(n_words), math.log1p(word_chars / words)], np.sqrt(rates), np.sqrt(marks)))


def _features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([text_features(t.as_py()) for t in batch], pa.list_(pa.float64()))


_features.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}


def evidence(text: Column, model: QualityModel) -> Column:
    """Log-odds by which the text speaks for a good document."""
    weights = np.array(model.weights)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([float(text_features(t.as_py()) @ weights) + model.intercept for t in batch], pa.float64())

    score.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit the text classifier on documents with labels (``doc_id``, ``quality`` 0 or 1).

    At most ``max_labelled`` labels are used. Labels without a value are left out; with labels of
    only one kind, no text says anything.
    """
    chosen = (
        labels.filter("quality is not null and doc_id is not null")
        .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(max_labelled)
    )
    labelled = saved(
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))  # at most max_labelled rows
        .select("label", F.arrow_udf(_features, "array<double>")("text").alias("values")),
        "labelled-features",
    )
    n, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return QualityModel((0.0,) * len(text_features(b"")), 0.0)
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(labelled.select("label", array_to_vector("values").alias("features")))
    return QualityModel(tuple(map(float, fitted.coefficients)), float(fitted.intercept) - math.log(good / (n - good)))


def _strength(groups: DataFrame, n: str, good: str, expected: Column) -> float:
    """How many documents the wider share counts for, from how far the groups differ beyond chance.

    Chance alone makes the squared distances of the group means, weighted by size, add up to one variance per group.
    """
    distance = F.col(good) / F.col(n) - expected
    found = groups.agg(
        F.sum(F.col(n) * distance * distance), F.sum(expected * (1 - expected)), F.sum(F.col(n) * expected * (1 - expected)), F.sum(n)
    ).first()
    if found[0] is None or found[0] <= found[1]:
        return STRONGEST
    total = float(found[3])
    between = (found[0] - found[1]) / total
    return float(min(STRONGEST, max(1.0, found[2] / total / between - 1)))


def judge_sites(docs: DataFrame, model: QualityModel, host: str, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability that each document is good, given its text, its host and its path.

    ``host`` and ``path`` name the columns with the site and the part of the site. Returns the id column,
    ``evidence`` (log-odds from the text), ``site_quality`` (expected share of good documents among the others of
    its path) and ``score``. A null host or path is a group of its own; a null text counts as empty. Rows
    with the same id are judged one by one.
    """
    judged = docs.select(
        F.col(id_column).alias("id"), F.col(host).alias("host"), F.col(path).alias("path"), evidence(text_bytes(text_column), model).alias("evidence")
    )
    judged = saved(judged, "text-evidence").withColumn("good", 1 / (1 + F.exp(-F.col("evidence"))))

    paths = saved(judged.groupBy("host", "path").agg(F.count("*").alias("path_n"), F.sum("good").alias("path_good")), "paths")
    hosts = paths.groupBy(F.col("host").alias("of_host")).agg(F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good"))
    sites = saved(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))), "sites")

    n, good = paths.agg(F.sum("path_n"), F.sum("path_good")).first()
    overall = F.lit(float(good / n) if n else 0.5)
    host_weight = _strength(hosts, "host_n", "host_good", overall)
    path_weight = _strength(sites, "path_n", "path_good", F.col("host_good") / F.col("host_n"))

    # Without the document itself, whose evidence would otherwise count twice.
    host_share = (F.col("host_good") - F.col("good") + host_weight * overall) / (F.col("host_n") - 1 + host_weight)
    share = (F.col("path_good") - F.col("good") + path_weight * F.col("host_share")) / (F.col("path_n") - 1 + path_weight)
    of_site = sites.select(F.col("host").alias("site_host"), F.col("path").alias("site_path"), "host_n", "host_good", "path_n", "path_good")
    return (
        judged.join(of_site, F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path")))
        .withColumn("host_share", host_share)
        .withColumn("site_quality", F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6)))
        .select(
            F.col("id").alias(id_column),
            "evidence",
            "site_quality",
            (1 / (1 + F.exp(-F.col("evidence")) * (1 - F.col("site_quality")) / F.col("site_quality"))).alias("score"),
        )
    )
