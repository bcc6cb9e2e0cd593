"""Main text of pages, clusters of vectors and aligned tokenizers against plain Python versions, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm import clustering, main_text, token_alignment

# Made-up pages with the text that a reader would call the article.
PAGES = [
    ("<nav><a href=/>Home</a> <a href=/b>Blog</a></nav><article><h1>A  day</h1><p>It&nbsp;was <b>good</b>.<br>Yes<p>So &lt;short&gt;</article>"
     "<footer>&copy; me</footer>", "A day It was good. Yes So <short>"),
    ('<div class="cookie-notice">We use cookies, which you can accept or refuse at any time</div><main><p>Text</main><div id=comments>'
     "<article><p>I have read this article twice and I still do not agree with a word of it</article></div>", "Text"),
    ("<form id=page><article>All in a form</article><input value=x></form>", "All in a form"),
    ("<article>One<script>var a = '<p>no</p>'</script><style>p{}</style><!-- <p>no --> two<aside>Buy now</aside> three</article>", "One two three"),
    ("<article><p>Cut off in a tag <a hre", "Cut off in a tag"),
    ("<table><tr><td>" + "word " * 60 + "</td></tr></table><ul><li><a href=1>next</a></li></ul>", ("word " * 60).strip()),
    ("just text, 1 < 2", "just text, 1 < 2"),
    ("", ""),
    (None, ""),
]


def test_main_text_of_pages(spark):
    frame = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(PAGES * 2)], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(frame).collect()}
    assert found == {i: text for i, (_, text) in enumerate(PAGES * 2)}
    assert main_text.extract_main_text(frame.limit(0)).count() == 0


def test_the_tree_keeps_articles_and_drops_their_surroundings():
    tree = main_text.DecisionTree(*main_text.labelled_blocks())
    rng = np.random.default_rng(1)
    words = rng.integers(1, 400, 3000)
    linked = (words * rng.choice([0, 0, 0.2, 1], 3000)).astype(int)
    for kind, kept in ((main_text.ARTICLE, True), (main_text.AROUND, False)):
        features = main_text.block_features(list(zip([kind] * 3000, words.tolist(), linked.tolist())))
        assert (tree.predict(features) == kept).all()


def test_broken_markup_takes_linear_time():
    for piece in ("<a ", "<!--", "</", '="', "<li><b>", '<p class="', "&", "<div>", "</i><b>"):
        assert isinstance(main_text.PageBlocks(piece * 50_000).texts, list)


def _plain_clusters(rows, clusters, rounds):
    rows = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows]
    rows.sort(key=lambda r: (hashlib.sha256(f"7:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    vectors = np.array([v for _, v in rows])
    centroids = vectors[:clusters]
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        if step < rounds:
            centroids = np.array([vectors[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)])
    return Counter((i, k, d) for (i, _), k, d in zip(rows, nearest.tolist(), distances.min(1).tolist())), int(distances.min(1).sum())


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(i % 4, 0.4), 2) for _ in range(5)]) for i in range(300)]
    rows += [(1, rows[1][1])] * 40 + [(900, [0.0] * 5), (901, [0.0] * 5)]
    odd = [(902, None), (903, []), (904, [1.0] * 4), (905, [1.0, None, 1.0, 1.0, 1.0]), (906, [float("nan")] * 5), (907, [float("inf")] + [0.0] * 4)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    want, inertia = _plain_clusters(rows, 6, 4)
    found = clustering.cluster_vectors(frame, clusters=6, rounds=4, dimensions=5, seed=7).collect()
    assert Counter((r["vec_id"], r["cluster"], r["distance"]) for r in found) == want
    assert {r["inertia"] for r in found} == {inertia}
    own = {r["cluster"]: r["cluster_inertia"] for r in found}
    assert sum(own.values()) == inertia
    few = clustering.cluster_vectors(frame.filter("vec_id in (900, 904)"), clusters=6, dimensions=5).collect()
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in few] == [(900, 0, 0)]
    assert clustering.cluster_vectors(frame.limit(0), dimensions=5).count() == 0
    huge = spark.createDataFrame([(1, [1e300] * 5), (2, [-1e300] * 5)], "vec_id long, embedding array<double>")
    assert clustering.cluster_vectors(huge, clusters=1, dimensions=5).count() == 2


def _plain_alignment(text, first, second, aligner):
    """Groups of a text, found token by token."""
    if not text:
        return []
    sides = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)]
    tables = [aligner.first_bytes, aligner.second_bytes]
    if any(b"".join(t[i] for i in ids) != (" " + text).encode() for ids, t in zip(sides, tables)):
        return []
    ends = [set(np.cumsum([len(t[i]) for i in ids]).tolist()) for ids, t in zip(sides, tables)]
    groups, borders = [], sorted(ends[0] & ends[1])
    for start, end in zip([0, *borders], borders):
        group = []
        for ids, t in zip(sides, tables):
            at = np.cumsum([len(t[i]) for i in ids]).tolist()
            group.append([i for i, e in zip(ids, at) if start < e <= end])
        groups.append(tuple(group))
    return groups


@pytest.fixture(scope="module")
def files(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json"), os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def test_alignment_equals_a_plain_version(spark, files):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioutrnsldé") for _ in range(rng.randint(1, 9)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [texts[0]] * 5 + [" ".join(word() for _ in range(3000))]
    # Made-up odd texts: white space runs, special tokens as text, other scripts, a character that one tokenizer changes.
    texts += ["", None, " ", "  a \n\n b\t", "<|endoftext|> <s> x", "日本語 と ελληνικά 👍🏽", "a▁b c", "\x00 x", "-" * 999, "a  b", "x " * 40]
    frame = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(4)
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=files[1])
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    groups = [_plain_alignment(t, first, second, aligner) for t in texts]
    links = [[(a, b) for left, right in g for a in left for b in right] for g in groups]
    counts = Counter(link for own in links for link in set(own))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    want = Counter(
        (i // 2, ";".join("|".join(",".join(map(str, side)) for side in group) for group in g), len(own), sum(counts[link] == highest[link[0]] for link in own), sum(counts[link] for link in own))
        for i, (g, own) in enumerate(zip(groups, links))
    )
    for part in (token_alignment.PART, 100):  # whole, and long texts in parts
        found = token_alignment.align_tokens(frame, *files, part=part).collect()
        rows = Counter((r["doc_id"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in found)
        assert rows == want
    assert token_alignment.align_tokens(frame.limit(0), *files).count() == 0


def test_fragments_join_in_any_order():
    """Byte ranges cut anywhere, also within a group, give the groups of the whole text."""
    rng = np.random.default_rng(2)
    ends = [np.unique(np.append(rng.integers(1, 500, 150), 500)) for _ in range(2)]
    ids = [np.arange(len(e)) for e in ends]
    whole = token_alignment.marked(ids[0], ends[0], ids[1], ends[1])
    cuts = [0, 3, 77, 78, 250, 499, 500]
    parts = []
    for start, end in zip(cuts, cuts[1:]):
        inside = [(e > start) & (e <= end) for e in ends]
        parts.append(token_alignment.marked(ids[0][inside[0]], ends[0][inside[0]], ids[1][inside[1]], ends[1][inside[1]]))
    for side in (0, 1):
        assert np.array_equal(np.concatenate([p[side] for p in parts]), whole[side])
