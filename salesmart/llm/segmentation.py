"""SentencePiece encoding with the N best segmentations of each text, and decoding.

A text is a lattice of vocabulary pieces. A forward Viterbi pass gives the best score from the start to each
place. An A* search then runs backward from the end with these scores as its exact estimate of the rest, so
it reaches whole segmentations in order of their score. Pieces never cross certain borders, such as that between a word and
the next blank, so each different part is searched once and the best segmentations of a text combine those of its parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, nsmallest
from itertools import chain, count
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm.shared import text_bytes

BLANK = "▁"
_WORDS = regex.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
# Also cuts between letters and other characters, for vocabularies without pieces that mix them.
_LETTERS = regex.compile(rf"{BLANK}*+(?:[\p{{L}}\p{{M}}]++|[^{BLANK}\p{{L}}\p{{M}}]++)|{BLANK}++")
#: Words that a worker remembers before it starts anew.
REMEMBERED = 300_000
#: Texts whose segmentations a worker holds before it passes them on.
TOGETHER = 200

_CHANGES = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))]))
_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", _CHANGES)]))
ENCODED = (
    "struct<ids: array<int>, score: double, restored: boolean, "
    "others: array<struct<score: double, changes: array<struct<first: int, end: int, ids: array<int>>>>>>"
)

Segmentation = tuple[float, tuple[int, ...]]  # score and ids
Best = tuple[tuple[int, ...], float, float]  # ids, score, and loss of the second best


class Segmenter(dict):
    """The best segmentation of each word; unknown words are segmented on first use.

    A vocabulary made by merging has ranks for scores. Zipf's law turns these into log-probabilities: the
    piece of rank r is taken to be 1 / r as frequent as the first.
    """

    def __init__(self, model: bytes, n: int):
        super().__init__()
        self.library, self.n = SentencePieceProcessor(model_proto=model), n
        size = self.library.get_piece_size()
        usable = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        scores = [self.library.get_score(i) for i in usable]
        if all(s == int(s) for s in scores):
            scores = [-math.log(min(-s, size) + 2) for s in scores]
        self.pieces = {self.library.id_to_piece(i): (i, s) for i, s in zip(usable, scores)}
        self.unknown_score = min(scores) - 10
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelling = {i: piece.encode() for piece, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.changed: set[str] = set()  # words that their own ids don't spell
        self.characters = {p for p in self.pieces if len(p) == 1}
        self.lattice = ahocorasick.Automaton()
        for piece, (i, score) in self.pieces.items():
            self.lattice.add_word(piece, (len(piece), (i,), score))
        self.lattice.make_automaton()
        self.parts = _LETTERS if all(len(_LETTERS.findall(p)) == 1 for p in self.pieces) else _WORDS

    def words(self, text: str) -> list[str]:
        """The words of a text as the library normalizes it, each with the blanks before it."""
        return self.parts.findall(self.library.normalize(text)) if text else []

    def _spelled(self, character: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in character.encode())

    def _edges(self, word: str) -> Iterable[tuple[int, tuple[int, tuple[int, ...], float]]]:
        """All pieces in a word by their last character, each with its length, ids and score.

        A character that is no piece is spelled in bytes.
        """
        edges = self.lattice.iter(word)
        if self.characters.issuperset(word):
            return edges
        spelled = [(i, (1, self._spelled(c), self.unknown_score)) for i, c in enumerate(word) if c not in self.characters]
        return sorted([*edges, *spelled], key=itemgetter(0))

    def __missing__(self, word: str) -> Best:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[word] = self.best(word)
        if b"".join(map(self.spelling.__getitem__, found[0])) != word.encode():
            self.changed.add(word)
        return found

    def best(self, word: str) -> Best:
        """Forward pass: ids and score of the best segmentation, and how much the second best loses.

        The second best leaves the best path, seen from the end, at the place where another piece is nearest.
        """
        size = len(word)
        first = [0.0] + [-math.inf] * size
        second = [-math.inf] * (size + 1)
        came: list = [None] * (size + 1)
        for last, edge in self._edges(word):
            end = last + 1
            score = first[end - edge[0]] + edge[2]
            if score > first[end]:
                first[end], second[end], came[end] = score, first[end], edge
            elif score > second[end]:
                second[end] = score
        path: list[tuple[int, ...]] = []
        loss, place = math.inf, size
        while place:
            loss = min(loss, first[place] - second[place])
            length, ids, _ = came[place]
            path.append(ids)
            place -= length
        return tuple(chain.from_iterable(reversed(path))), first[size], loss

    def search(self, word: str) -> list[Segmentation]:
        """The n best segmentations of a word, by A* from its end with the forward scores as estimates."""
        size = len(word)
        into: list[list[tuple[int, tuple[int, ...], float]]] = [[] for _ in range(size + 1)]
        forward = [0.0] + [-math.inf] * size
        for last, (length, ids, score) in self._edges(word):
            start, end = last + 1 - length, last + 1
            into[end].append((start, ids, score))
            forward[end] = max(forward[end], forward[start] + score)
        found: list[Segmentation] = []
        order = 0
        open_paths: list = [(-forward[size], size, 0, 0.0, None)]
        while open_paths and len(found) < self.n:
            _, place, _, behind, path = heappop(open_paths)
            if not place:
                ids: list[int] = []
                while path:
                    piece, path = path
                    ids += piece
                found.append((behind, tuple(ids)))
                continue
            for start, piece, score in into[place]:
                order += 1  # of equally good paths the most complete goes on, so that long words with many of them end soon
                heappush(open_paths, (round(-(behind + score + forward[start]), 6), start, order, behind + score, (piece, path)))
        return found

    def encode(self, text: str) -> tuple[list[int], float, bool, list[dict]]:
        """Ids and score of the best segmentation, whether it decodes to the text, and the next best as changes to it.

        Ids decode word by word; the first blank is no part of the text.
        """
        words = self.words(text)
        ways = list(map(self.__getitem__, words))
        ids = list(chain.from_iterable([w[0] for w in ways]))
        score = sum([w[1] for w in ways])
        restored = "".join(words).replace(BLANK, " ")[1:] == text and self.changed.isdisjoint(words)
        return ids, score, restored, self._others(words, ways, score) if self.n > 1 else []

    def _others(self, words: list[str], ways: list[Best], score: float) -> list[dict]:
        """Only the words that lose least by another segmentation can change in the next best ones."""
        cheapest = [c for c in nsmallest(self.n - 1, zip([way[2] for way in ways], count())) if c[0] < math.inf]
        combined: list[tuple[float, tuple]] = [(0.0, ())]
        for _, i in sorted(cheapest, key=lambda c: c[1]):
            best, *others = self.search(words[i])
            changes = [(best[0] - other[0], ((i, other[1]),)) for other in others]
            combined = nsmallest(self.n, [*combined, *((a + b, (*x, *y)) for a, x in combined for b, y in changes)])
        starts = {i: sum(map(len, [w[0] for w in ways[:i]])) for _, i in cheapest}
        return [
            {
                "score": score - lost,
                "changes": [{"first": starts[i], "end": starts[i] + len(ways[i][0]), "ids": ids} for i, ids in changed],
            }
            for lost, changed in combined[1:]
        ]


def encode(docs: DataFrame, model: bytes, into: str, n: int = 3, text_column: str = "text") -> DataFrame:
    """Add a column ``into`` with the ``n`` best segmentations of each whole text.

    It holds ``ids`` and ``score`` of the best one, ``restored`` (whether it decodes to the very text), and ``others``: the
    next best, each with its score and the ranges of ``ids`` that other pieces replace. For a vocabulary made by merging, the
    best ids are those of the best score and can differ from the ones that the merges give. Characters without a piece are spelled in bytes. A null or empty text has no ids.
    ``model`` is the content of a SentencePiece model file; no begin or end tokens are added.
    """
    if into in docs.columns:
        raise ValueError(f"the documents already have a column {into}")

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(model, n)
        for part in (batch.slice(first, TOGETHER) for batch in texts for first in range(0, len(batch), TOGETHER)):
            ids, scores, restored, others = [], [], [], []
            for text in part:
                own = segmenter.encode(text.as_py().decode("utf-8", "replace"))
                ids.append(np.array(own[0], np.int32))
                scores.append(own[1])
                restored.append(own[2])
                others.append(own[3])
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.list_(pa.int32())), pa.array(scores, pa.float64()), pa.array(restored), pa.array(others, _OTHERS)],
                ["ids", "score", "restored", "others"],
            )

    run.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(into, F.arrow_udf(run, ENCODED).asNondeterministic()(text_bytes(text_column)))


def decode(encoded: DataFrame, model: bytes, ids_column: str, into: str = "text") -> DataFrame:
    """Add the text that each list of ids stands for; null ids give null."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            lists = (ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else None for ids in batch)
            yield pa.array([None if ids is None else library.decode(ids) for ids in lists], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return encoded.withColumn(into, F.arrow_udf(run, "string")(F.col(ids_column)))
