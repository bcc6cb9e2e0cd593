"""Removal of long passages that occur more than once anywhere in a collection of texts.

A repeat is a string of ``length`` bytes that also starts at another place. Sorting all suffixes of
the collection would find every repeat, but inserting one symbol per document each round takes as many
rounds as the longest text has bytes. So only strings that can repeat are sorted, aligned on common anchors:

1. Every string has one anchor, the least of its hashed substrings of half its length. Equal
   strings have equal anchors in the same place, so an anchor that occurs once rules out all strings around it.
2. Around a repeated anchor, places whose whole surroundings are equal are repeats altogether.
3. The different surroundings form collections. From right to left, each round inserts one symbol of
   every text into the order of the suffixes and updates their common prefixes. All suffixes of a round
   start at the same distance from the anchor, so those with a common prefix of ``length`` are repeats.

An anchor with very many different surroundings is not sorted in one task; its strings are counted by hash instead.

Strings of a second, shorter length can be judged on the way: anchors are then those of the shorter strings, the
surroundings reach as far as the longer ones, and the same common prefixes tell both kinds of repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.decontamination import merged
from salesmart.llm.shared import free_name, saved, text_bytes

LENGTH = 400
#: Different surroundings of one anchor that a task sorts; more are counted by hash.
MOST_SURROUNDINGS = 5_000
#: Texts that a task sorts together.
COLLECTION = 20_000
_MISSING = 0xFF  # never occurs in UTF-8
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

ANCHORS = "array<struct<anchor: bigint, around: bigint, at: int, first: int, last: int>>"
_ANCHORS = pa.list_(pa.struct([("anchor", pa.int64()), ("around", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("last", pa.int32())]))
STRINGS = "array<struct<at: int, string: bigint, also: bigint>>"
_STRINGS = pa.list_(pa.struct([("at", pa.int32()), ("string", pa.int64()), ("also", pa.int64())]))


class StringHashes:
    """Hashes of any substring of a text, from running sums of its bytes times powers of a base."""

    def __init__(self, base: int = _BASE):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.codes = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(base >> 7)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def load(self, text: np.ndarray) -> None:
        if len(self.powers) <= len(text):
            size = 2 * len(text)
            self.powers = np.cumprod(np.append(np.uint64(1), np.full(size, self.base, np.uint64)), dtype=np.uint64)
            self.inverses = np.cumprod(np.append(np.uint64(1), np.full(size, self.inverse, np.uint64)), dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.codes[text] * self.powers[: len(text)], dtype=np.uint64)))

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[first]) * self.inverses[first]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def find_anchors(text: np.ndarray, length: int, reach: int, hashes: StringHashes) -> list[np.ndarray]:
    """Anchors of all strings of a text: hash, hash of the surroundings, place, first and last string with this anchor.

    The surroundings end ``reach`` bytes after the start of the last string, or with the text.
    """
    gram = length // 2
    span = length - gram + 1
    parts = []
    for begin in range(0, len(text) - length + 1, _BLOCK - reach):  # strings of a block start in it and end in it
        block = text[begin : begin + _BLOCK - 1]
        hashes.load(block)
        strings = min(len(block) - length + 1, _BLOCK - reach)
        places = np.arange(strings + length - gram)
        grams = hashes.of(places, places + gram)
        low = np.uint64(_BLOCK - 1)
        least = (grams & ~low) | (low - places.astype(np.uint64))  # of equal substrings the last one counts
        width = 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        firsts = np.concatenate(([0], np.flatnonzero(np.diff(least)) + 1))
        lasts = np.concatenate((firsts[1:] - 1, [len(least) - 1]))
        at = (low - (least[firsts] & low)).astype(np.int64)
        ends = np.minimum(lasts + reach, len(block))
        around = hashes.of(firsts, ends) * np.uint64(2 * _BLOCK + 1) + ((at - firsts) * span + lasts - at + length).astype(np.uint64)
        around = around * np.uint64(2 * reach + 1) + (ends - lasts).astype(np.uint64)
        parts.append([grams[at].view(np.int64), around.view(np.int64), at + begin, firsts + begin, lasts + begin])
    return [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 5


def _anchors(length: int, reach: int) -> Column:
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = StringHashes()
        for batch in texts:
            found = [find_anchors(np.frombuffer(t.as_py(), np.uint8), length, reach, hashes) for t in batch]
            offsets = np.cumsum([0, *(len(f[0]) for f in found)])
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 5
            rows = pa.StructArray.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, _ANCHORS.value_type)], fields=list(_ANCHORS.value_type))
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    find.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, ANCHORS)(F.col("text"))


def common_columns(texts: np.ndarray, starts: int) -> np.ndarray:
    """For each of the first ``starts`` columns, how far each text agrees with the one most like it from there on.

    ``texts`` has one row per column and one column per text. Each round adds the symbols of one row in front
    of all suffixes: a stable sort by symbol gives their new order, and the common prefix of two neighbours with the
    same symbol is one more than the least between their former places.
    """
    columns, n = texts.shape
    shared = np.zeros((starts, n), np.int32)
    order = np.arange(n)
    common = np.zeros(n + 1, np.int32)  # with the suffix before; one more entry for the end
    for column in range(columns - 1, -1, -1):
        symbols = texts[column][order]
        moved = np.argsort(symbols, kind="stable")
        between = np.minimum.reduceat(common, moved + 1)
        order, symbols = order[moved], symbols[moved]
        common[1:n] = np.where(symbols[1:] == symbols[:-1], between[:-1] + 1, 0)
        common[0] = common[n] = 0
        if column < starts:
            shared[column, order] = np.maximum(common[:-1], common[1:])
    return shared


def _repeats_in_collections(surroundings: DataFrame, length: int, reach: int) -> DataFrame:
    """Spans of repeats among surroundings that share an anchor; a task sorts some anchors' texts at a time."""
    before = length - length // 2

    def spans(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        texts = np.full((before + reach, len(rows)), _MISSING, np.uint8)
        starts, lasts, ends = (np.empty(len(rows), np.int64) for _ in range(3))
        for k, row in enumerate(rows):
            starts[k] = before - (row["at"] - row["first"])
            lasts[k] = before - (row["at"] - row["last"])
            ends[k] = starts[k] + len(row["bytes"])
            texts[starts[k] : ends[k], k] = np.frombuffer(row["bytes"], np.uint8)
        shared, columns = common_columns(texts, before + 1).T, np.arange(before + 1)
        for size in {length, reach}:
            own = (columns >= starts[:, None]) & (columns <= np.minimum(lasts, ends - size)[:, None])
            steps = np.diff(np.pad(((shared >= size) & own).astype(np.int8), ((0, 0), (1, 1))), axis=1)
            (k, first), (_, end) = np.nonzero(steps == 1), np.nonzero(steps == -1)
            shift = np.array([r["at"] for r in rows], np.int64)[k] - before
            yield pa.RecordBatch.from_pylist(
                [
                    {"id": rows[i]["id"], "digest": rows[i]["digest"], "size": size, "first": a, "end": b}
                    for i, a, b in zip(k.tolist(), (first + shift).tolist(), (end - 1 + size + shift).tolist())
                ],
                schema=pa.schema([("id", id_type[0]), ("digest", pa.int64()), ("size", pa.int32()), ("first", pa.int32()), ("end", pa.int32())]),
            )

    id_type = [pa.int64()]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            id_type[0] = batch.schema.field("id").type
            for row in batch.to_pylist():
                if len(held) >= COLLECTION and row["anchor"] != held[-1]["anchor"]:
                    yield from spans(held)
                    held = []
                held.append(row)
        if held:
            yield from spans(held)

    schema = f"id {surroundings.schema['id'].dataType.simpleString()}, digest bigint, size int, first int, end int"
    return surroundings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, schema)


def _repeats_by_hash(surroundings: DataFrame, size: int) -> DataFrame:
    """Spans of repeats of one size among the surroundings of very frequent anchors: every string is counted by two hashes."""

    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        one, two = StringHashes(), StringHashes(0xC2B2AE3D27D4EB4F)
        for texts, firsts, lasts in batches:
            rows = []
            for text, first, last in zip(texts, firsts, lasts):
                text = np.frombuffer(text.as_py(), np.uint8)
                starts = np.arange(max(0, min(len(text) - size, last.as_py() - first.as_py()) + 1))
                one.load(text)
                two.load(text)
                a, b = one.of(starts, starts + size).view(np.int64), two.of(starts, starts + size).view(np.int64)
                rows.append([{"at": i, "string": x, "also": y} for i, x, y in zip((starts + first.as_py()).tolist(), a.tolist(), b.tolist())])
            yield pa.array(rows, _STRINGS)

    cut.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    strings = surroundings.select("id", "digest", F.inline(F.arrow_udf(cut, STRINGS)("bytes", "first", "last")))
    twice = strings.groupBy("string", "also").count().filter("count > 1").drop("count")
    return strings.join(twice, ["string", "also"]).select(
        "id", "digest", F.lit(size).alias("size"), F.col("at").alias("first"), (F.col("at") + size).alias("end")
    )


def repeated_spans(texts: DataFrame, length: int = LENGTH, longer: int | None = None, most_surroundings: int = MOST_SURROUNDINGS) -> DataFrame:
    """Byte spans of all repeats of ``length``, and of ``longer`` where given, by ``id``, ``digest`` and ``size`` (one of these lengths).

    ``texts`` has the first two columns and ``text`` (bytes).
    """
    reach = longer or length
    key = ["id", "digest"]
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["digest"] == b["digest"])
    anchors = texts.filter(F.length("text") >= length).select(*key, F.length("text").alias("text_end"), F.inline(_anchors(length, reach)))
    # Saved, so that the join below is a step of its own in which Spark can split a very frequent anchor.
    frequent = saved(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"), "frequent-anchors")
    places = saved(anchors.join(frequent, "anchor", "left_semi"), "repeated-anchors")

    around = saved(
        places.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct(*key, "at", "first", "last", "text_end")).alias("one")), "surroundings"
    )
    whole = around.filter("n > 1").select("anchor", "around")
    equal = places.join(whole, ["anchor", "around"], "left_semi")
    whole_spans = equal.select(*key, F.lit(length).alias("size"), "first", (F.col("last") + length).alias("end"))
    if reach > length:  # the surroundings may end with the text, before the last of the longer strings
        last = F.least("last", F.col("text_end") - reach)
        whole_spans = whole_spans.unionByName(
            equal.where(last >= F.col("first")).select(*key, F.lit(reach).alias("size"), "first", (last + reach).alias("end"))
        )

    several = around.groupBy("anchor").agg(F.count("*").alias("different")).filter("different > 1")
    wanted = (
        around.join(several, "anchor")
        .select("one.id", "one.digest", F.struct("anchor", "different", "one.at", "one.first", "one.last").alias("place"))
        .groupBy(*key)
        .agg(F.collect_list("place").alias("places"))  # as many as the text has anchors
    )
    surroundings = saved(
        texts.join(wanted, same(texts, wanted))
        .select(wanted["id"], wanted["digest"], "text", F.explode("places").alias("place"))
        .select(*key, "place.*", F.substring("text", F.col("place.first") + 1, F.col("place.last") - F.col("place.first") + reach).alias("bytes")),
        "surrounding-texts",
    )
    few = F.col("different") <= most_surroundings
    found = whole_spans.unionByName(_repeats_in_collections(surroundings.filter(few), length, reach))
    for size in {length, reach}:
        found = found.unionByName(_repeats_by_hash(surroundings.filter(~few), size))
    return found


KEPT = "struct<n_removed: bigint, n_spans: bigint, n_shared: bigint, kept: binary>"
_KEPT = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("n_shared", pa.int64()), ("kept", pa.binary())])


def _cut(length: int, whole_characters: bool) -> Callable:
    """Cuts the spans of repeats of ``length`` from each text; null where there are none of any length."""

    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for text, found in zip(texts.to_pylist(), spans.to_pylist()):
                if not found:
                    rows.append(None)
                    continue
                shared = merged((s["first"], s["end"]) for s in found)
                runs = merged((s["first"], s["end"]) for s in found if s["size"] == length)
                edges = [0, *(p for run in runs for p in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                if whole_characters and runs:
                    kept = kept.decode("utf-8", "ignore").encode()
                n_shared = sum(end - first for first, end in shared)
                rows.append({"n_removed": len(text) - len(kept), "n_spans": len(runs), "n_shared": n_shared, "kept": kept})
            yield pa.array(rows, _KEPT)

    cut.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    return cut


def remove_repeats(
    docs: DataFrame,
    into: str,
    length: int = LENGTH,
    shorter: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_surroundings: int = MOST_SURROUNDINGS,
    whole_characters: bool = False,
) -> DataFrame:
    """Add a column ``into`` with each text after removing every byte that a repeat of ``length`` covers.

    It holds ``n_removed``, ``n_spans`` (maximal removed runs), ``n_shared`` (bytes in repeats of at least
    ``shorter`` bytes, which stay unless a longer repeat covers them) and ``kept`` (the remaining bytes joined). All
    occurrences go, also the first and those inside one text; repeats are judged on the
    input and never span two texts. Null texts count as empty. Rows that agree in id and text are copies of each
    other, so they are repeats if they are long enough. A cut can fall inside a character; with ``whole_characters`` its
    other bytes are removed too, so that what stays of a text is a text.
    """
    if into in docs.columns:
        raise ValueError(f"the documents already have a column {into}")
    digest = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    texts = docs.select(F.col(id_column).alias("id"), digest.alias("digest"), text_bytes(text_column).alias("text"))
    own = [free_name(docs, name) for name in ("span_id", "span_digest", "span_list")]
    spans = (
        repeated_spans(texts, shorter or length, length, most_surroundings)
        .groupBy("id", "digest")
        .agg(F.collect_list(F.struct("size", "first", "end")).alias("spans"))  # as many as the text has anchors
        .toDF(*own)
    )
    joined = docs.alias("docs").join(spans, F.col(f"docs.{id_column}").eqNullSafe(F.col(own[0])) & (digest == F.col(own[1])), "left")
    text = text_bytes(f"docs.{text_column}")
    cut = F.arrow_udf(_cut(length, whole_characters), KEPT).asNondeterministic()(F.when(F.col(own[2]).isNotNull(), text), F.col(own[2]))
    return joined.select("docs.*", cut.alias(into)).withColumn(into, F.coalesce(F.col(into), whole_of(text_column)))


def whole_of(text_column: str) -> Column:
    """What stays of a text without repeats."""
    zero = F.lit(0).cast("long")
    return F.struct(zero.alias("n_removed"), zero.alias("n_spans"), zero.alias("n_shared"), text_bytes(text_column).alias("kept"))
