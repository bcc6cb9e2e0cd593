"""What the corpus operators do inside a task, against brute-force versions on made-up texts."""

from __future__ import annotations

import gzip
import io
import os
import random
from itertools import combinations

import numpy as np

from salesmart.llm import archives, decontamination, quality_rules, repeats, segmentation, simhash, token_counts, toxicity


def test_listed_positions_catch_every_pair_with_enough_equal_bytes():
    for bits in range(8):
        listed = simhash.indexed_positions(bits)
        assert all(any(set(p) <= set(equal) for p in listed) for equal in combinations(range(8), 8 - bits))


def test_windows_found_by_jumps_equal_a_plain_search():
    rng = random.Random(3)
    word = lambda: rng.choice("abcd")
    for _ in range(300):
        items = [(str(i), " ".join(word() for _ in range(rng.randint(0, 9))).encode()) for i in range(4)]
        words = [word().encode() for _ in range(rng.randint(0, 60))]
        found = {(s, w.length, i) for w in decontamination.build_searches(items, 5) for s, ids in w.find(words) for i in ids}
        plain = set()
        for item, text in items:
            own = text.split()
            n = min(5, len(own))
            for k in range(len(own) - n + 1 if n else 0):
                plain |= {(s, n, item) for s in range(len(words) - n + 1) if words[s : s + n] == own[k : k + n]}
        assert found == plain


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(4)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 25))]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_column_wise_sorting_finds_equal_strings():
    rng = np.random.default_rng(5)
    texts = rng.integers(0, 2, (14, 30)).astype(np.uint8)
    found = repeats.common_columns(texts, 10) >= 5
    for start in range(10):
        strings = [texts[start : start + 5, k].tobytes() for k in range(30)]
        assert found[start].tolist() == [strings.count(s) > 1 for s in strings]


def test_maximal_segments_hold_every_best_segment():
    rng = random.Random(6)
    for _ in range(200):
        values = [rng.choice([2.0, 1.0, -0.25, -0.25, -0.25]) for _ in range(rng.randint(1, 40))]
        found = toxicity.maximal_segments([(i, v) for i, v in enumerate(values) if v > 0], 0.25)
        best = max(sum(values[a:b]) for a in range(len(values)) for b in range(a + 1, len(values) + 1))
        assert max((s for _, _, s in found), default=best) == best
        assert all(abs(sum(values[a:b]) - s) < 1e-9 for a, b, s in found)


TEXTS = [
    "", " ", "Hello, world!  It's 42 cafés.", "naïve\tcafé\n\n¡olé! #1 <|startoftext|> x", "日本語 и русский текст 👍🏽", "a" * 3000, "<|endoftext|>", "ﬁ ½ ² Ⅳ é İ",
]


def test_counts_equal_those_of_the_tokenizer(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    for text in TEXTS:
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids), text


def _ways(word, segmenter):
    if not word:
        return [(0.0, ())]
    found = []
    for end in range(1, len(word) + 1):
        piece = segmenter.pieces.get(word[:end])
        step = (piece[1], (piece[0],)) if piece else (segmenter.unknown_score, segmenter._spelled(word[0])) if end == 1 else None
        if step:
            found += [(step[0] + score, step[1] + ids) for score, ids in _ways(word[end:], segmenter)]
    return found


def test_best_segmentations_equal_all_ways_in_order(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as file:
        segmenter = segmentation.Segmenter(file.read(), 5)
    for word in ("▁there", "▁中x", "▁antes", "▁12"):
        scores = sorted((s for s, _ in _ways(word, segmenter)), reverse=True)[:5]
        assert np.allclose([s for s, _ in segmenter.search(word)], scores)
        assert np.isclose(segmenter.best(word)[1], scores[0])
        assert len(scores) == 1 or np.isclose(segmenter.best(word)[2], scores[0] - scores[1])
    for text in TEXTS:
        assert segmenter.library.decode(segmenter.encode(text)[0]) == text


def test_words_without_known_tokens_share_one_empty_set():
    known = toxicity.KnownTokens(frozenset({b"zorgil "}))
    assert known[b"zorgil"] == {b"zorgil "}
    assert not known[b"clear"] and known[b"clear"] is known[b"fine"]


def test_record_hashes_survive_a_wrong_length():
    record = lambda n, size: f"WARC/1.0\r\nContent-Length: {size}\r\n\r\n{'x' * n}\r\n\r\n".encode()
    good = list(archives.hash_stream(io.BytesIO(record(5, 5) + record(7, 7) + record(3, 3))))
    bad = list(archives.hash_stream(io.BytesIO(record(5, 2) + record(7, 7) + record(3, 3))))
    assert [r[:2] for r in good] == [r[:2] for r in bad]
    assert [a == b for a, b in zip(good, bad)] == [False, True, True]
    assert gzip.decompress(gzip.compress(record(1, 1))) == record(1, 1)
