"""Corpus operators on small made-up tables with nulls, empty texts, repeated rows and clashing column names."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.config import new_run_dir
from salesmart.llm import archives, decontamination, fixity, quality_rules, repeats, segmentation, sharding, simhash, site_quality, token_counts, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, count long"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    base, passage = _words(rng, 120), _words(rng, 70)
    rows = [(1, base), (2, base), (2, base), (3, None), (4, ""), (None, _words(rng, 30)), (5, passage + " " + _words(rng, 50)), (6, _words(rng, 40) + " é " + passage)]
    rows += [(7, base + " end"), (8, _words(rng, 20000))]
    frame = spark.createDataFrame([(i, t, None if i == 3 else "en", None if i == 4 else "s", len(t or ""), 0, 0) for i, t in rows], DOCS)
    return frame.repartition(3)


def test_shards_are_contiguous_and_balanced(docs):
    rows = sharding.byte_balanced_shards(docs, 3).collect()
    assert len(rows) == docs.count()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.byte_balanced_shards(docs.limit(0), 3).count() == 0


def test_repeats_equal_a_plain_search(docs):
    length, shorter = 400, 250
    part = docs.where("doc_id = 5").withColumn("doc_id", F.lit(9).cast("long")).withColumn("text", F.substring("text", 51, 300))
    docs = docs.unionByName(part).withColumn("span_id", F.lit(1)).withColumn("span_list", F.lit(2))
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    covered = []
    for size in (length, shorter):
        starts = Counter(hash(t[i : i + size]) for _, t in rows for i in range(len(t) - size + 1))
        covered.append([np.zeros(len(text), bool) for _, text in rows])
        for gone, (_, text) in zip(covered[-1], rows):
            for i in range(len(text) - size + 1):
                if starts[hash(text[i : i + size])] > 1:
                    gone[i : i + size] = True
    want = [(str(i), bytes(np.frombuffer(text, np.uint8)[~gone]), int(near.sum())) for (i, text), gone, near in zip(rows, *covered)]
    assert any(w[2] > len(t) - len(w[1]) for w, (_, t) in zip(want, rows))  # some repeats are only long enough for the shorter length
    for most in (5000, 0):  # sorted in collections, and counted by hash
        found = repeats.remove_repeats(docs, into="cleaned", length=length, shorter=shorter, most_surroundings=most).collect()
        assert sorted((str(r["doc_id"]), bytes(r["cleaned"]["kept"]), r["cleaned"]["n_shared"]) for r in found) == sorted(want)


def test_near_duplicates_equal_all_pairs(spark, docs):
    found = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found[(3, 0)] == found[(4, 0)] == 3
    assert {c for (i, _), c in found.items() if i in (1, 2)} == {1}

    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for v in values * 3]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")

    def groups(links):
        parent = {v: v for v in signed}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in links:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return {v: root(v) for v in signed}

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    for longest in (20_000, 1):  # compared in lists, and linked by midpoints
        links = [(r["a"], r["b"]) for r in simhash.close_links(frame, 4, longest).collect()]
        assert groups(links) == groups(near)


def test_one_row_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {1, 3, 5, 6, 8, None} <= set(ids) and not {2, 4} & set(ids)


def test_contamination_in_blocks_is_the_same(spark, docs):
    item = " ".join(docs.filter("doc_id = 5").first()["text"].split()[3:15])
    items = spark.createDataFrame([("a", item), ("b", None), ("c", "!?"), (None, item), ("d", "no such words")], "item_id string, text string")
    for block in (4 << 20, 20):
        found = decontamination.find_contamination(docs, items, into="found", block_bytes=block).collect()
        assert {r["doc_id"]: r["found"]["item_ids"] for r in found if r["found"]["item_ids"]} == {5: ["a"], 6: ["a"]}


def test_rules_and_counts_keep_all_rows(docs, tokenizers_dir):
    judged = {r["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(judged) == 9 and judged[3]["base_failed"] and not judged[3]["kept"] and judged[8]["kept"]
    counted = token_counts.count_tokens(docs, f"{tokenizers_dir}/word_bpe_49k.json").select("doc_id", "n_tokens").collect()
    assert {r["doc_id"]: r["n_tokens"] for r in counted}[3] == 0


def test_segmentations_decode_to_the_text(docs, tokenizers_dir):
    with open(f"{tokenizers_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    odd = docs.unionByName(docs.limit(1).withColumn("text", F.lit("a blank as ▁ is read as a space")))
    found = segmentation.decode(segmentation.encode(odd, model, into="found"), model, "found.ids", into="back")
    same = F.col("back").eqNullSafe(F.coalesce("text", F.lit("")))
    assert found.filter(same != F.col("found.restored")).count() == 0
    found = found.filter("text is null or text not like '%▁%'")
    assert found.filter(~F.col("back").eqNullSafe(F.coalesce("text", F.lit("")))).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: toxic ones hold two of a few marked words, bad ones have signs after their words."""
    rng = random.Random(7)
    rows = []
    for i in range(1200):
        words = _words(rng, rng.randint(20, 60)).split()
        toxic, bad = i % 8 == 0, rng.random() < (0.6 if i % 3 == 0 else 0.1)
        if toxic:
            words[5:7] = [rng.choice(["zorgil", "zumpak"]), rng.choice(["zorgil", "zumpak"])]
        if bad:
            words = [w + "#" for w in words]
        rows.append((i, " ".join(words), "en", f"s{i % 3}", int(toxic), int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int").repartition(4)


def test_toxicity_of_unseen_documents(labelled):
    model = toxicity.train(labelled, labelled.filter("doc_id % 5 > 0").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(labelled.filter("doc_id % 5 = 0"), model, into="found").select("toxic", "found.score").collect()
    assert sum((r["score"] >= 0.3) == r["toxic"] for r in found) >= 0.97 * len(found)
    nothing = toxicity.train(labelled, labelled.limit(0).select("doc_id", "toxic"))
    assert toxicity.score_toxicity(labelled, nothing, into="found").filter("found.score > 0").count() == 0


def test_quality_of_unseen_documents_and_their_sites(labelled, docs):
    model = site_quality.train(labelled, labelled.filter("doc_id % 5 > 0").select("doc_id", "quality"))
    judged = site_quality.judge_sites(labelled, model, "source", "lang").join(labelled.select("doc_id", "quality", "source"), "doc_id").collect()
    unseen = [r for r in judged if r["doc_id"] % 5 == 0]
    assert sum((r["score"] >= 0.5) == r["quality"] for r in unseen) >= 0.97 * len(unseen)
    share = {s: np.mean([r["site_quality"] for r in judged if r["source"] == s]) for s in ("s0", "s1")}
    assert abs(share["s0"] - 0.4) < 0.1 and abs(share["s1"] - 0.9) < 0.1
    odd = site_quality.judge_sites(docs, model, "source", "lang")
    assert odd.count() == docs.count() and odd.filter("score is null").count() == 0


def test_audit_finds_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x", "<p>\r\n\r\n" * (i % 7)) for i in range(300)] + [(1, None, None)] * 2, "page_id long, url string, html string")
    path = new_run_dir(spark, "page-records")
    archives.page_records(pages.repartition(3), dt.datetime(2025, 1, 1), archive_bytes=20_000).write.parquet(path)
    records = spark.read.parquet(path)
    assert records.select("archive").distinct().count() > 3  # three tasks, each with archives of limited size
    stored = new_run_dir(spark, "archives")
    archives.write_archives(records, stored)
    written, read = archives.record_hashes(records), archives.stored_hashes(spark, stored)
    assert read.count() == 302 and fixity.damaged_records(written, read).count() == 0

    hurt = written.filter("id in (17, 230)").select("archive", "offset").collect()
    is_hurt = F.concat_ws(":", "archive", "offset").isin([f"{a}:{o}" for a, o in hurt])
    changed = read.withColumn("digest", F.when(is_hurt, F.lit("damaged")).otherwise(F.col("digest")))
    assert {(r["archive"], r["offset"]) for r in fixity.damaged_records(written, changed).collect()} == {tuple(h) for h in hurt}
    lost = fixity.damaged_records(written, read.filter(~is_hurt)).collect()
    assert len(lost) == 2 and all(r["other_hash"] is None for r in lost)
