"""Corpus queries over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import new_run_dir
from salesmart.llm import (
    archives, clustering, decontamination, fixity, main_text, quality_rules, repeats, segmentation, sharding, simhash, site_quality,
    token_alignment, token_counts, toxicity,
)
from salesmart.llm.shared import saved
from salesmart.sources.tables import table_path

SHARDS = 24
MAX_TOKENS = 2048
#: Date of all archived pages, which have none of their own; the same pages then give the same archives.
PAGES_FETCHED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
#: Least size of a repeated passage, about fifty short words.
PASSAGE_BYTES = 240
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3
#: Probability of being good from which a document is kept.
GOOD_SCORE = 0.5


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 contiguous shards of nearly equal bytes."""
    placed = sharding.byte_balanced_shards(read(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell for each document how many of its words lie in passages of benchmark items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read(spark, tables_dir, "benchmark"), into="found")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its text counts and the usual values of its language and source."""
    return quality_rules.judge_quality(read(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those beyond a 2048-token context."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.count_tokens(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return counted.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are connected by steps of at most four bits."""
    grouped = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model that has not seen the held-out labels."""
    return toxicity.train(docs, labels.filter(~held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, marking those whose labels the model has not seen."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, train_toxicity(docs, read(spark, tables_dir, "labels")), into="found")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "found.score", (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the bytes inside 400-byte strings that also start elsewhere, and describe what stays.

    ``n_shared`` also counts the bytes of shorter repeats, such as a passage of fifty words.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = repeats.remove_repeats(docs, into="cleaned", length=400, shorter=PASSAGE_BYTES)
    return cleaned.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "cleaned.n_removed",
        "cleaned.n_spans",
        F.sha2("cleaned.kept", 256).alias("kept_sha256"),
        "cleaned.n_shared",
    )


def document_site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its text and by what its source publishes in the same language.

    A source is the host here, and its language the path. Labels of held-out documents are not used.
    """
    docs = read(spark, tables_dir, "documents")
    model = site_quality.train(docs, read(spark, tables_dir, "labels").filter(~held_out()))
    judged = site_quality.judge_sites(docs, model, host="source", path="lang")
    return judged.select("doc_id", held_out().alias("held_out"), "evidence", "site_quality", "score", (F.col("score") >= GOOD_SCORE).alias("kept"))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every document into pieces, and whether the best one decodes to the same text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = segmentation.encode(read(spark, tables_dir, "documents").select("doc_id", "text"), model, into="found", n=3)
    return encoded.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        "found.ids",
        "found.score",
        "found.others",
        "found.restored",
    )


def page_archive_audit(spark: SparkSession, tables_dir: str, archived_at: dt.datetime = PAGES_FETCHED) -> DataFrame:
    """Store all pages as WARC archives, read the files back and tell for every record whether it is intact."""
    records = saved(archives.page_records(read(spark, tables_dir, "pages"), archived_at), "page-records")
    path = new_run_dir(spark, "archives")
    archives.write_archives(records, path)
    written = saved(archives.record_hashes(records), "written-records")
    damaged = fixity.damaged_records(written, archives.stored_hashes(spark, path)).filter("hash is not null").select("archive", "offset", F.lit(True).alias("damaged"))
    return written.join(damaged, ["archive", "offset"], "left").select(
        F.col("id").alias("page_id"), "archive", "offset", "length", "digest", F.col("damaged").isNull().alias("intact")
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    extracted = main_text.extract_main_text(read(spark, tables_dir, "pages"), into="text")
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(
        read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable embedding among forty."""
    return clustering.cluster_vectors(read(spark, tables_dir, "embeddings"), clusters=40, rounds=5, dimensions=64, seed=2)
