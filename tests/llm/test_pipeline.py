"""The corpus pipeline from end to end on made-up documents with planted copies, passages, benchmark items and toxic words."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from salesmart.llm import segmentation

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(11)
    texts, toxic = {}, set()
    for i in range(1200):
        words = _words(rng, rng.randint(20, 60)).split()
        if i % 8 == 0:
            toxic.add(i)
            words[5:7] = [rng.choice(["zorgil", "zumpak"]), rng.choice(["zorgil", "zumpak"])]
        texts[i] = " ".join(words)
    passage, item = _words(rng, 45), _words(rng, 14)  # 314 and 97 bytes
    texts |= {2001: texts[1], 2002: texts[1].upper()}
    texts |= {3000 + n: f"{_words(rng, 40)} {passage} {_words(rng, 40)}" for n in range(3)}
    texts |= {4000: f"{_words(rng, 30)} {item} {_words(rng, 30)}", 5000: None, 5001: ""}
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(1200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", _words(rng, 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, toxic, passage


def test_planted_cases_go_and_clean_documents_stay(spark, planted, tokenizers_dir):
    folder, texts, toxic, passage = planted
    with open(f"{tokenizers_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    result = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"]: r["back"] for r in segmentation.decode(result, model, "ids", into="back").collect()}
    assert len(toxic & set(kept)) <= 0.05 * len(toxic)
    clean = set(range(1200)) - toxic
    assert len(clean - set(kept)) <= 0.01 * len(clean)
    assert len({1, 2001, 2002} & set(kept)) == 1 and len({5000, 5001} & set(kept)) == 1
    assert 4000 not in kept
    for i in (3000, 3001, 3002):
        before, after = texts[i].split(passage)
        assert kept[i].startswith(before.strip()) and kept[i].endswith(after.strip())
        assert len(kept[i]) <= len(before) + len(after) + 2
    assert all(kept[i] == texts[i] for i in clean & set(kept))


def test_each_stage_but_the_last_keeps_the_columns(spark, planted):
    folder = planted[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs, folder).count() == 0


def test_each_executor_needs_only_one_python_worker_per_task_to_cut_passages(spark, planted):
    """Every further Python operator in a stage doubles the workers, which keep their memory for later stages."""
    docs = spark.read.parquet(f"{planted[0]}/documents.parquet")
    plan = corpus_pipeline.remove_repeated_passages(spark, docs, planted[0])._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Join")[0].count("ArrowEvalPython") == 1


def test_characters_that_a_cut_splits_go_whole(spark):
    passage = _words(random.Random(3), 45)
    rows = [(1, f"first é{passage}", "en", "s", 0), (2, f"second ũ{passage}", "en", "s", 0)]  # é and ũ share their last byte
    found = corpus_pipeline.remove_repeated_passages(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert {(r["doc_id"], r["text"], r["n_chars"]) for r in found.collect()} == {(1, "first ", 6), (2, "second ", 7)}
