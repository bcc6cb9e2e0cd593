"""Alignment of two tokenizers on the same texts.

Byte offsets where tokens of both end cut a text into groups. A fragment is the token ids of any byte range, each
doubled, plus one if both tokenizers end there: the ids up to the first such end complete a group that began before
the range, those after the last one leave a group open, and whole groups lie between. Fragments of neighbouring
ranges are joined by writing them one after the other, in any order of joining, so very long texts are aligned in parts by
different tasks. Words are the smallest ranges; each different word is encoded once.

Tokens that share a group are linked. How many documents hold a link is counted over the whole collection and
brought back to blocks of documents, which need only the counts of their own links.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salesmart.llm.shared import saved, text_bytes

# Between two characters that are no white space, both encodings start anew at a blank.
_RESTART = re.compile(r"(?<=\S) (?=\S)")
BLANK = "▁"
#: Characters of a text that one task encodes; a part ends at the next restart.
PART = 1 << 20
#: Parts that are joined at a time.
JOINED = 8
#: Bytes of text in a block of documents, and of texts that are encoded together.
BLOCK = 8 << 20
TOGETHER = 1 << 18
#: Words that a worker remembers before it starts anew.
REMEMBERED = 150_000

Fragment = tuple[bytes, bytes]  # marked ids of both sides, as 32-bit integers


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves; the other bytes follow in order from the character 256.
    """
    alphabet = sorted(ByteLevel.alphabet())
    own = {c: ord(c) for c in alphabet if ord(c) < 256}
    left = [b for b in range(256) if b not in own.values()]
    return own | dict(zip([c for c in alphabet if ord(c) >= 256], left))


def marked(first: np.ndarray, first_ends: np.ndarray, second: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fragment of two lists of ids with the byte offsets of their ends."""
    return first * 2 + np.isin(first_ends, second_ends), second * 2 + np.isin(second_ends, first_ends)


class Aligner(dict):
    """Fragments by word; None where a tokenizer does not restore the word."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        super().__init__()
        self.first, self.second = Tokenizer.from_str(byte_level_json), SentencePieceProcessor(model_proto=piece_model)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        values = byte_level_values()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab(with_added_tokens=False).items():
            self.first_bytes[i] = bytes(values[c] for c in token if c in values)
        pieces = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if byte else p.replace(BLANK, " ").encode() for p, byte in pieces]
        self.lengths = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]

    def _encoded(self, text: str) -> list[np.ndarray] | None:
        """Ids and ends of both tokenizers for a text after a blank; None if one does not restore it."""
        found = []
        ids = self.first.encode(" " + text, add_special_tokens=False).ids, self.second.encode(text)
        for own, table, lengths in zip(ids, (self.first_bytes, self.second_bytes), self.lengths):
            if b"".join(map(table.__getitem__, own)) != b" " + text.encode():
                return None
            own = np.array(own, np.int64)
            found += [own, np.cumsum(lengths[own])]
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode the unknown ones of these words, most of them together."""
        new = [w for w in dict.fromkeys(words) if w not in self]
        plain = [w for w in new if w.strip() == w and BLANK not in w]
        for word in set(new).difference(plain):  # white space at an end would run into the next word
            self._learn([word])
        if plain:
            self._learn(plain)

    def _learn(self, new: list[str]) -> None:
        encoded = self._encoded(" ".join(new))
        if encoded is None:
            if len(new) == 1:
                self[new[0]] = None
            else:
                self._learn(new[: len(new) // 2])
                self._learn(new[len(new) // 2 :])
            return
        ends = np.cumsum([len(w.encode()) + 1 for w in new])
        columns = []
        for ids, offsets in zip(marked(*encoded), encoded[1::2]):
            written = ids.astype(np.int32).tobytes()
            cuts = [0, *((np.searchsorted(offsets, ends) + 1) * 4).tolist()]
            columns.append([written[first:end] for first, end in zip(cuts, cuts[1:])])
        self.update(zip(new, zip(*columns)))

    def align(self, texts: list[str]) -> list[Fragment | None]:
        """The fragment of each text; None where a tokenizer does not restore it. Empty texts have no tokens."""
        if len(self) > REMEMBERED:
            self.clear()
        words = [_RESTART.split(text) if text else [] for text in texts]
        self.learn(chain.from_iterable(words))
        found = []
        for own in words:
            fragments = list(map(self.__getitem__, own))
            if None in fragments:
                found.append(None)
            else:
                found.append((b"".join([f[0] for f in fragments]), b"".join([f[1] for f in fragments])))
        return found


def _together(sizes: np.ndarray, blocks: np.ndarray | int = 0) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows of one block that together have about ``TOGETHER`` bytes."""
    steps = np.cumsum(sizes, dtype=np.int64) // TOGETHER
    borders = np.flatnonzero((np.diff(steps) != 0) | (np.diff(blocks + 0 * steps) != 0)) + 1
    yield from zip([0, *borders.tolist()], [*borders.tolist(), len(sizes)])


def _parts(size: int) -> Column:
    """A text cut at the first restart after every ``size`` characters."""

    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in batch.to_pylist():
                parts, start = [], 0
                while blank := _RESTART.search(text, start + size):
                    parts.append(text[start : blank.start()])
                    start = blank.end()
                rows.append([*parts, text[start:]])
            yield pa.array(rows, pa.list_(pa.string()))

    cut.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(cut, "array<string>")(F.col("text").cast("string"))


def _pack(fragment: bytes) -> bytes:
    """Compress a fragment: its ids, in 16 bits where they fit, then its marks as single bits."""
    tokens = np.frombuffer(fragment, np.int32)
    ids = tokens >> 1
    if not len(ids) or ids.max() < 1 << 16:
        ids = ids.astype(np.uint16)
    return zstandard.compress(ids.tobytes() + np.packbits(tokens & 1).tobytes(), 3)


def _unpack(packed: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` ids of a fragment and their marks."""
    written = zstandard.decompress(packed)
    marks = (n + 7) // 8
    ids = np.frombuffer(written[: len(written) - marks], np.uint16 if len(written) == 2 * n + marks else np.int32)
    return ids, np.unpackbits(np.frombuffer(written[len(written) - marks :], np.uint8), count=n)


def _fragments(texts: DataFrame, aligner: Callable[[], Aligner]) -> DataFrame:
    """Encode parts of texts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner()
        for batch in batches:
            found = own.align([t.decode("utf-8", "replace") for t in batch.column("text").to_pylist()])
            sides = [pa.array([f[k] if f else b"" for f in found], pa.binary()) for k in (0, 1)]
            columns = [*batch.drop_columns(["text"]).columns, pa.array([f is not None for f in found]), *sides]
            yield pa.RecordBatch.from_arrays(columns, ["id", "doc", "part", "restored", "a", "b"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {id_type}, doc bigint, part int, restored boolean, a binary, b binary")


def _packed_fragments(texts: DataFrame, aligner: Callable[[], Aligner]) -> DataFrame:
    """Encode whole texts, number blocks of them and compress their fragments."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block, size = aligner(), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for first, end in _together(pc.binary_length(batch.column("text")).to_numpy()) if len(batch) else ():
                rows = batch.slice(first, end - first)
                texts = [t.decode("utf-8", "replace") for t in rows.column("text").to_pylist()]
                found = own.align(texts)
                if size > BLOCK:
                    block, size = block + 1, 0
                size += sum(map(len, texts))
                columns = [rows.column("id"), pa.array([block] * len(found), pa.int64())]
                for side in (0, 1):
                    fragments = [f[side] if f else b"" for f in found]
                    columns += [pa.array([len(f) // 4 for f in fragments], pa.int64()), pa.array(map(_pack, fragments), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "block", "n_a", "a", "n_b", "b"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {id_type}, block bigint, n_a bigint, a binary, n_b bigint, b binary")


def _packed(fragments: DataFrame) -> DataFrame:
    """Compress the fragments of long texts."""

    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(_pack, batch.to_pylist()), pa.binary())

    pack.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    sides = [c for side in "ab" for c in ((F.length(side) / 4).cast("bigint").alias(f"n_{side}"), F.arrow_udf(pack, "binary")(side).alias(side))]
    return fragments.select("id", "block", *sides)


def _joined(parts: DataFrame) -> DataFrame:
    """Join the fragments of long texts, a few neighbours at a time, until each text is one."""
    most = parts.agg(F.max("part")).first()[0] or 0
    while most:
        near = F.sort_array(F.collect_list(F.struct("part", "a", "b")))  # at most JOINED
        parts = (
            parts.groupBy("doc", F.floor(F.col("part") / JOINED).cast("int").alias("part"))
            .agg(F.first("id").alias("id"), F.bool_and("restored").alias("restored"), near.alias("near"))
            .select("id", "doc", "part", "restored", *[F.aggregate(f"near.{side}", F.lit(b""), lambda left, right: F.concat(left, right)).alias(side) for side in "ab"])
        )
        most //= JOINED
    tokens = [F.when(F.col("restored"), F.col(side)).otherwise(F.lit(b"")).alias(side) for side in "ab"]
    return parts.select("id", (-1 - F.col("doc")).alias("block"), *tokens)


class Written(dict):
    """How a marked id is written in a list of groups: ids of one side after commas, the sides after ``|``, groups after ``;``."""

    def __missing__(self, key: int) -> str:
        marked_id, side = divmod(key, 2)
        text = self[key] = f"{marked_id >> 1}{(',|', ',;')[side][marked_id & 1]}"
        return text


class Links:
    """All links of some documents, given as packed fragments.

    ``keys`` has the two ids of each link, ``times`` how often the link occurs in a group and ``docs`` the document.
    """

    def __init__(self, documents: pa.RecordBatch):
        self.n_a, self.n_b = (documents.column(f"n_{side}").to_numpy() for side in "ab")
        sides = []
        for side, counts in (("a", self.n_a), ("b", self.n_b)):
            ids, marks = zip(*map(_unpack, documents.column(side).to_pylist(), counts.tolist()))
            ends = np.concatenate(marks)
            sides.append((np.concatenate(ids).astype(np.int64), np.cumsum(ends, dtype=np.int64) - ends))
        self.a, self.b = sides
        self.groups = int(self.a[1][-1]) + 1 if len(self.a[1]) else 0
        last = np.cumsum(self.n_a)
        closed = np.concatenate(([0], self.a[1] + 1))
        self.group_ends = closed[last]  # groups up to the end of each document
        (ids_a, in_a, times_a), (ids_b, in_b, times_b) = (self._distinct(*side) for side in sides)
        per_group = np.bincount(in_b, minlength=self.groups)
        repeats = per_group[in_a]
        starts = (np.cumsum(per_group) - per_group)[in_a]
        at = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats - starts, repeats)
        self.keys = np.repeat(ids_a, repeats) << 32 | ids_b[at]
        self.times = np.repeat(times_a, repeats) * times_b[at]
        self.docs = np.searchsorted(self.group_ends, np.repeat(in_a, repeats), side="right")

    @staticmethod
    def _distinct(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different ids of each group and how often they occur in it."""
        found, times = np.unique(groups << 32 | ids, return_counts=True)
        return found & 0xFFFFFFFF, found >> 32, times

    def documents_by_key(self) -> tuple[np.ndarray, np.ndarray]:
        """Different links and the number of documents with each."""
        order = np.lexsort((self.docs, self.keys))
        keys, docs = self.keys[order], self.docs[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
        return np.unique(keys[new], return_counts=True)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values of each document's links."""
        total = np.zeros(len(self.n_a), np.int64)
        np.add.at(total, self.docs, values)
        return total

    def written_groups(self, written: Written) -> list[str]:
        """The groups of each document, with the ids of both sides."""
        (a, in_a), (b, in_b) = self.a, self.b
        keys = np.empty(len(a) + len(b), np.int64)
        keys[np.arange(len(a)) + np.searchsorted(in_b, in_a)] = (a * 2 + np.append(in_a[1:] != in_a[:-1], True)) * 2 if len(a) else 0
        keys[np.arange(len(b)) + np.searchsorted(in_a, in_b, side="right")] = (b * 2 + np.append(in_b[1:] != in_b[:-1], True)) * 2 + 1 if len(b) else 0
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        texts = list(map(written.__getitem__, keys.tolist()))
        return ["".join(texts[first:end])[:-1] for first, end in zip([0, *ends], ends)]


def _links_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different links of each block and the number of its documents with each."""
    block, found = None, []

    def counted() -> pa.RecordBatch:
        links, at = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
        docs = np.zeros(len(links), np.int64)
        np.add.at(docs, at, np.concatenate([n for _, n in found]))
        return pa.RecordBatch.from_pydict({"block": np.full(len(links), block), "link": links, "docs": docs})

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for first, end in _together(batch.column("n_a").to_numpy() * 4, blocks) if len(batch) else ():
            if found and blocks[first] != block:
                yield counted()
                found = []
            block = blocks[first]
            found.append(Links(batch.slice(first, end - first)).documents_by_key())
    if found:
        yield counted()


MEASURES = [("id", None), ("groups", "string"), *((n, "bigint") for n in ("n_groups", "n_a", "n_b", "n_links", "n_best", "count_sum"))]


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text", part: int = PART
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and a SentencePiece tokenizer (b) on every whole text.

    Both encode the text after one blank, without special tokens. Each pair of an a and a b token in the same group is a link; its count
    is the number of documents that hold a link of the same two ids. Returns the id column with ``groups`` (such as
    ``12,5|7;9|3``: the ids a|b of each group in text order), ``n_groups``, ``n_a``, ``n_b``, ``n_links``, ``n_best`` (links
    whose count is the highest of their a id) and ``count_sum`` (counts summed over the links); other columns are not
    kept, repeated rows are documents of their own.
    A null or empty text, and one that a tokenizer does not restore byte for byte, has no tokens and no links.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level_json = file.read()
    with open(piece_file, "rb") as file:
        piece_model = file.read()
    texts = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
    is_long = F.length("text") > 2 * part
    short = texts.filter(~is_long)
    long = (
        texts.filter(is_long)
        .select("id", F.monotonically_increasing_id().alias("doc"), _parts(part).alias("parts"))
        .select("id", "doc", F.posexplode("parts").alias("part", "text"))
        .select("id", "doc", "part", F.col("text").cast("binary").alias("text"))
        .repartition("doc", "part")
    )
    make = lambda: Aligner(byte_level_json, piece_model)
    whole = saved(_packed_fragments(short, make), "token-fragments")
    joined = saved(_packed(_joined(saved(_fragments(long, make), "text-parts"))), "joined-fragments")
    aligned = whole.unionByName(joined)

    found = saved(aligned.drop("id").mapInArrow(_links_by_block, "block bigint, link bigint, docs bigint"), "links")
    first_id = F.shiftright("link", 32)
    counts = saved(found.groupBy("link").agg(F.sum("docs").alias("count")), "link-counts")
    highest = counts.groupBy(first_id.alias("a")).agg(F.max("count").alias("highest"))  # no more rows than the vocabulary
    judged = counts.join(F.broadcast(highest), first_id == F.col("a")).select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = found.select("block", "link").join(judged, "link")

    def measure(_key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts.column("link").to_numpy())
        keys, count, best = (counts.column(c).to_numpy()[order] for c in ("link", "count", "best"))
        written, results = Written(), []
        for batch in texts.to_batches():
            for first, end in _together(batch.column("n_a").to_numpy() * 4):
                rows = batch.slice(first, end - first)
                links = Links(rows)
                at = np.searchsorted(keys, links.keys)
                sums = [links.sums(v) for v in (links.times, links.times * best[at], links.times * count[at])]
                n_groups = np.diff(links.group_ends, prepend=0)
                columns = [rows.column("id"), pa.array(links.written_groups(written), pa.string()), *map(pa.array, (n_groups, links.n_a, links.n_b, *sums))]
                results.append(pa.RecordBatch.from_arrays(columns, [name for name, _ in MEASURES]))
        return pa.Table.from_batches(results)

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = ", ".join(f"{name} {kind or id_type}" for name, kind in MEASURES)
    measured = aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(measure, schema)
    return measured.withColumnRenamed("id", id_column)
