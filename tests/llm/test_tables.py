"""The corpus queries over a folder of tables, row by row against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from salesmart.llm import queries
from tests.conftest import data_root

BLANKS = r"[^\x20\x09-\x0D]+"


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def texts(sf001):
    return {r["doc_id"]: r["text"] or "" for r in _table(sf001, "documents")}


def _found(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shards(spark, sf001, texts):
    found = _found(queries.document_shards(spark, sf001))
    assert {i: (r["size"], r["text_crc32"]) for i, r in found.items()} == {
        i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    totals, slots = Counter(), {}
    for r in found.values():
        totals[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    even, largest = sum(totals.values()) / queries.SHARDS, max(r["size"] for r in found.values())
    assert all(abs(totals[shard] - even) <= largest for shard in range(queries.SHARDS))


def test_quality_counts(spark, sf001, texts):
    def plain(text):
        words = re.findall(BLANKS, text)
        lines = [line for line in text.split("\n") if re.search(BLANKS, line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed

    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = _found(queries.document_quality_rules(spark, sf001))
    assert {i: tuple(r[c] for c in columns) for i, r in found.items()} == {i: plain(t) for i, t in texts.items()}
    assert not any(r["kept"] and r["base_failed"] for r in found.values()) and any(r["kept"] for r in found.values())


def test_token_counts(spark, sf001, texts, tokenizers_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizers_dir}/word_bpe_49k.json")
    tokenizer.no_truncation()
    want = {i: (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    found = _found(queries.document_token_counts(spark, sf001))
    assert {i: (r["n_bytes"], r["n_tokens"]) for i, r in found.items()} == want
    assert all(r["over_limit"] == (r["n_tokens"] > queries.MAX_TOKENS) for r in found.values())


def test_contamination(spark, sf001, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))
    items = {}  # window -> items that have it
    for r in _table(sf001, "benchmark"):
        item = words(r["text"])
        for i in range(max(len(item) - 9, 1) if item else 0):
            items.setdefault(tuple(item[i : i + 10]), set()).add(r["item_id"])
    sizes = {len(w) for w in items}

    def plain(text):
        of_text, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(of_text) - size + 1):
                if (ids := items.get(tuple(of_text[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        return len(of_text), len(hit), len(found), digest, bool(hit)

    found = _found(queries.benchmark_contamination(spark, sf001))
    want = {i: plain(t) for i, t in texts.items()}
    assert {i: tuple(r)[1:6] for i, r in found.items()} == want
    assert any(w[4] for w in want.values())


def test_near_duplicates(spark, sf001, texts):
    def fingerprint(text):
        words = re.findall(BLANKS, _lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:  # the smallest id spreads along the links
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= least < group[a]
            group[a] = least
    found = _found(queries.near_duplicate_documents(spark, sf001))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(group)


def test_quality_of_labelled_documents_that_the_model_has_not_seen(spark, sf01):
    labels = {r["doc_id"]: r["quality"] for r in _table(sf01, "labels")}
    found = [r for r in queries.document_site_quality(spark, sf01).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert len(found) > 50 and sum(r["kept"] == labels[r["doc_id"]] for r in found) >= 0.95 * len(found)


def test_toxicity_ranks_toxic_documents_first(spark):
    tables = os.path.join(data_root(), "sf0.1")  # the smaller tables label too few toxic documents to learn their words
    labels = {r["doc_id"]: r["toxic"] for r in _table(tables, "labels")}
    found = [(r["score"], labels[r["doc_id"]]) for r in queries.document_toxicity(spark, tables).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    toxic, clean = ([s for s, label in found if label == kind] for kind in (1, 0))
    wins = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert wins >= 0.9 * len(toxic) * len(clean)
    assert sum(s >= queries.TOXIC_SCORE for s in clean) <= 0.02 * len(clean)
