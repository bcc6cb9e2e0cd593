"""Clean a corpus and encode it for training: each stage works on what the stage before it kept.

``run(spark, sf_dir)`` applies the stages to the table ``documents`` of a folder. Between stages the documents are
written as Parquet to the shared work folder, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, queries, repeats, segmentation, simhash, toxicity
from salesmart.llm.shared import free_name, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that count as toxic."""
    model = queries.train_toxicity(docs, queries.read(spark, sf_dir, "labels"))
    found = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, into=found).filter(F.col(found)["score"] < queries.TOXIC_SCORE).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of about fifty words or more that occur more than once; all documents stay.

    A cut can fall inside a character, whose other bytes then go too.
    """
    found = free_name(docs, "cleaned")
    cleaned = repeats.remove_repeats(docs, into=found, length=queries.PASSAGE_BYTES, whole_characters=True)
    changed = F.col(found)["n_removed"] > 0
    text = cleaned.withColumn("text", F.when(changed, F.col(found)["kept"].cast("string")).otherwise(F.col("text")))
    n_chars = F.when(changed, F.length("text").cast("int")).otherwise(F.col("n_chars"))
    return text.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).drop(found)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain passages of benchmark items."""
    found = free_name(docs, "benchmark")
    searched = decontamination.find_contamination(docs, queries.read(spark, sf_dir, "benchmark"), into=found)
    return searched.filter(F.size(F.col(found)["item_ids"]) == 0).drop(found)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its piece ids, with the next best segmentations for sampling."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = free_name(docs, "pieces")
    encoded = segmentation.encode(docs, model, into=found, n=3)
    return encoded.select("doc_id", "lang", "source", f"{found}.ids", f"{found}.score", f"{found}.others")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
