"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

If two fingerprints differ in at most four bits, at least four of their eight bytes are equal
in place. So an index over the values of byte positions brings every such pair together.
It lists three positions at a time, chosen so that any four equal bytes contain a listed
three. Inside a list the equal bytes of each pair are tallied, pairs below the guaranteed
number are dropped, and the bits of the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import component_roots
from salesmart.llm.shared import free_name, saved, text_bytes

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
#: An index list with more fingerprints is not compared in one task; see ``_links_by_midpoint``.
LONGEST_LIST = 20_000
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the bits of all shingle hashes; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingles = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:shingles].tolist(), ends[-shingles:].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, shingles, _BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[k : k + _BLOCK], ends[k : k + _BLOCK])]
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > shingles).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each text as a signed 64-bit number."""

    def compute(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint(t.as_py(), shingle_words) for t in batch], pa.int64())

    compute.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(compute, "bigint")(text)


def indexed_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``8 - max_bits`` positions contain one of them."""
    equal = 8 - max_bits
    if equal < 4:
        return list(combinations(range(8), equal))
    group = [p * 3 // 8 for p in range(8)]  # three groups in a circle
    chosen = []
    for three in combinations(range(8), 3):
        inside = [sum(group[p] == g for p in three) for g in range(3)]
        if 3 in inside or any(inside[g] == 2 and inside[(g + 1) % 3] == 1 for g in range(3)):
            chosen.append(three)
    return chosen


def _mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(bytes(255 if p in positions else 0 for p in range(8)), "big", signed=True)


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members of an index list that close pairs connect.

    Members already reached are not compared again, so a dense group costs little more than its size.
    """
    links, rest = [], members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            differing = rest ^ one
            near = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_bits
            found = rest[near]
            links += [(one, other) for other in found]
            reached += list(found)
            rest = rest[~near]
    return links


def _links_by_list(index: DataFrame, max_bits: int) -> DataFrame:
    """Links inside each index list; a task streams its lists in order and holds one at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate([held, rows], axis=1)
            cuts = np.flatnonzero((np.diff(rows[:2], axis=1) != 0).any(axis=0)) + 1
            last = cuts[-1] if len(cuts) else 0
            held = rows[:, last:]
            yield _links(rows[2, :last], cuts)
        yield _links(held[2], np.array([held.shape[1]]))

    def _links(members: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        several = ends - starts > 1
        links = [link for a, b in zip(starts[several], ends[several]) for link in spanning_links(members[a:b], max_bits)]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    dealt = index.repartition("positions", "bytes").sortWithinPartitions("positions", "bytes")
    return dealt.select("positions", "bytes", "fingerprint").mapInArrow(compare, "a bigint, b bigint")


def _links_by_midpoint(members: DataFrame, max_bits: int) -> DataFrame:
    """Links among the members of very long lists, without comparing pairs.

    Two fingerprints differ in at most n bits exactly if some value lies within half of n bits of each.
    Every member lists the values around it, and all members around one value are linked
    through the least one: a fixed number of rows per member, dealt evenly over the tasks.
    """
    far, near = (max_bits + 1) // 2, max_bits // 2
    flips = [sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    around = members.select("fingerprint", F.explode(F.lit(signed)).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"), (F.bit_count("flip") <= near).alias("near")
    )
    least = around.filter("near").groupBy("middle").agg(F.min("fingerprint").alias("least"))
    return around.join(least, "middle").filter("fingerprint <> least").select(F.col("fingerprint").alias("a"), F.col("least").alias("b")).distinct()


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7, so that two fingerprints share a byte")
    masks = F.array(*(F.struct(F.lit(k).alias("positions"), F.lit(_mask(p)).alias("mask")) for k, p in enumerate(indexed_positions(max_bits))))
    index = distinct.select("fingerprint", F.explode(masks).alias("of")).select(
        "of.positions", F.col("fingerprint").bitwiseAND(F.col("of.mask")).alias("bytes"), "fingerprint"
    )
    key = ["positions", "bytes"]
    long_lists = saved(index.groupBy(key).count().filter(F.col("count") > longest_list).select(key), "long-lists")
    in_long_lists = index.join(long_lists, key, "left_semi").select("fingerprint").distinct()
    return _links_by_list(index.join(long_lists, key, "left_anti"), max_bits).unionByName(_links_by_midpoint(in_long_lists, max_bits))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest_list: int = LONGEST_LIST,
) -> DataFrame:
    """Group documents that a chain of close fingerprints connects.

    Returns the id column, ``fingerprint`` (signed 64-bit number) and ``component_id``, the least id of the
    group. Words are split at ASCII blanks, with ASCII letters in lower case; a text with fewer
    words than a shingle is one shingle. Null and empty texts have fingerprint 0 and are linked like
    any other. Null ids count as last, so a group has a null id only if all its ids are null.
    """
    marked = saved(
        docs.select(F.col(id_column).alias("id"), fingerprints(text_bytes(text_column), shingle_words).alias("fingerprint")), "fingerprints"
    )
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    roots = component_roots(close_links(distinct.select("fingerprint"), max_bits, longest_list))
    rooted = saved(
        distinct.join(roots, distinct["fingerprint"] == roots["a"], "left").select(
            "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
        ),
        "rooted-fingerprints",
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the least id (and of rows that share it, one text).

    All columns stay as they are. Rows are told apart by id and text, so repeated rows are reduced to one as well.
    """
    digest = free_name(docs, "text_digest")
    keyed = docs.withColumn(digest, F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))
    grouped = near_duplicates(
        keyed.select(F.struct(F.col(id_column).alias("id"), F.col(digest).alias("digest")).alias("key"), F.col(text_column).alias("text")),
        shingle_words, max_bits, id_column="key", text_column="text",
    )
    kept_id, kept_digest, copies = (free_name(keyed, name) for name in ("kept_id", "kept_digest", "copies"))
    kept = saved(
        grouped.filter("key = component_id")
        .groupBy("key").agg(F.count("*").alias(copies))
        .select(F.col("key.id").alias(kept_id), F.col("key.digest").alias(kept_digest), copies),
        "kept-documents",
    )
    found = keyed.join(kept, F.col(id_column).eqNullSafe(F.col(kept_id)) & (F.col(digest) == F.col(kept_digest)))
    repeated = found.filter(F.col(copies) > 1).dropDuplicates([id_column, digest])
    return found.filter(F.col(copies) == 1).unionByName(repeated).select(*docs.columns)
