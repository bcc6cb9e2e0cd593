"""Benchmark decontamination: find the passages of test items that documents contain.

The search is Wu and Manber's for many patterns, over words instead of bytes. All
windows of one length form a group. A table tells for each pair of words how far the
search may jump because no window can end there. Where it may not jump, the pair
selects the few windows that end in it, and comparing them decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import free_name, saved, text_bytes

WINDOW_WORDS = 10
#: Test items are searched in blocks of about this many bytes, which each Python worker holds as tables.
BLOCK_BYTES = 4 << 20

# ASCII letters in lower case, digits and all other characters beyond ASCII make words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

FOUND = "struct<n_words: bigint, spans: array<struct<first: int, end: int>>, item_ids: array<string>>"
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("item_ids", pa.list_(pa.string()))])


def split_words(text: bytes) -> list[bytes]:
    """The words of a text, with ASCII letters in lower case."""
    return text.translate(_WORD_BYTES).split()


class WindowSearch:
    """Finds all windows of one length in a list of words."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block : end]
                self.jumps[pair] = min(self.jumps.get(pair, self.farthest), length - end)
            self.ending[window[-self.block :]][window] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of each occurrence."""
        length, block, farthest, jump = self.length, self.block, self.farthest, self.jumps.get
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - block : end])
            step = jump(pair, farthest)
            if not step:
                items = self.ending[pair].get(tuple(words[end - length : end]))
                if items:
                    yield end - length, items
                step = 1
            end += step


def build_searches(items: Iterable[tuple[str, bytes]], window_words: int) -> list[WindowSearch]:
    """One search per window length; an item shorter than a window is a window by itself."""
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = split_words(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            windows[length][tuple(words[start : start + length])].add(item_id)
    return [WindowSearch(found, length) for length, found in sorted(windows.items())]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _search(text: Column, earlier: Column | None, items: list[tuple[str, bytes]], window_words: int) -> Column:
    """What the items of one block, and those of earlier blocks, have in common with each text."""

    def search(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        searches = build_searches(items, window_words)
        for texts, before in batches:
            rows = []
            for value, known in zip(texts, before):
                words = split_words(value.as_py())
                known = known.as_py() or {"spans": [], "item_ids": []}
                spans, found = [(s["first"], s["end"]) for s in known["spans"]], set(known["item_ids"])
                for windows in searches:
                    for start, ids in windows.find(words):
                        spans.append((start, start + windows.length))
                        found |= ids
                rows.append({
                    "n_words": len(words),
                    "spans": [{"first": first, "end": end} for first, end in merged(spans)],
                    "item_ids": sorted(found),
                })
            yield pa.array(rows, _FOUND)

    search.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(search, FOUND).asNondeterministic()  # so that a later filter does not run it twice
    return udf(text, F.lit(None).cast(FOUND) if earlier is None else earlier)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str,
    window_words: int = WINDOW_WORDS,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a column ``into`` that tells which test items each document shares words with.

    It holds ``n_words``, ``spans`` (runs of words inside an occurrence of any window of
    ``window_words`` item words, as first word and end) and ``item_ids`` (sorted, each once).
    An item with fewer words is one window; one without words matches nothing. A null or
    empty text has no words. Items without an id or text are left out; repeated items count
    once. The items are searched block by block, so their number is not limited by memory.
    """
    if into in docs.columns:
        raise ValueError(f"the documents already have a column {into}")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_bytes().alias("text")).filter(
        "item_id is not null and length(text) > 0"
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    earlier = None
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        found = free_name(docs, f"{into}_{k}")
        docs = docs.withColumn(found, _search(text_bytes(text_column), earlier, [tuple(r) for r in block], window_words))
        if earlier is not None:
            docs = docs.drop(previous)
        if k < blocks - 1:
            docs = saved(docs, "decontamination")
        previous, earlier = found, F.col(found)
    return docs.withColumnRenamed(previous, into)
