"""Toxic passages: segments of a text whose words speak for toxicity more than chance allows.

Words and word beginnings have log-odds scores learned from labelled documents, shrunk by a
Dirichlet prior with their frequency in the whole corpus. Beginnings catch forms of an insult that
no labelled text has. Every word also costs a little, so a run of ordinary words lowers a
segment's score. One linear scan finds all maximal segments, and the
extreme-value law of such segments tells how surprising each one is in a text of that length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.decontamination import split_words
from salesmart.llm.shared import text_bytes

#: Labelled documents that the model is fitted on; half give word counts, half the calibration.
MAX_LABELLED = 60_000
#: Lengths in bytes of the word beginnings that are scored beside whole words.
BEGINNINGS = range(4, 13)
#: Toxic documents that must contain a token before it gets a score.
MIN_DOCUMENTS = 5
#: Weight of the corpus-wide word frequency, as a share of the labelled documents.
PRIOR_WEIGHT = 0.1
#: A score is the log-odds less this many standard errors.
CAUTION = 3.0
#: What each word of a segment costs.
COST = 0.25
MAX_EVIDENCE = 40.0

PASSAGES = "struct<evidence: double, passages: array<struct<first: int, end: int, score: double>>>"
_PASSAGES = pa.struct([
    ("evidence", pa.float64()),
    ("passages", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
])


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the extreme-value law of segments in clean texts, and the calibrated probabilities."""

    scores: dict[bytes, float]  # by token
    decay: float = 1.0
    rate: float = 1.0
    evidence: tuple[float, ...] = (0.0,)
    probability: tuple[float, ...] = (0.0,)


#: Words whose tokens or score a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Shared by all words without known tokens, which are most; an empty set of its own takes more memory than the word.
NO_TOKENS: frozenset[bytes] = frozenset()


def tokens(word: bytes) -> list[bytes]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + b" ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


class KnownTokens(dict):
    """The tokens of each word that are in a given set."""

    def __init__(self, known: frozenset[bytes]):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> frozenset[bytes]:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[word] = self.known.intersection(tokens(word)) or NO_TOKENS
        return found


class WordScores(dict):
    """The score of each word: the highest of its tokens, or 0."""

    def __init__(self, scores: dict[bytes, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: bytes) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        score = self[word] = max((self.scores.get(t, 0.0) for t in tokens(word)), default=0.0)
        return score


def maximal_segments(hits: list[tuple[int, float]], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, end, score), given the words with a positive score.

    Every other word scores ``-cost``. Each hit joins earlier segments as long as that gives a higher
    score than both parts have; each segment is joined or passed once, so the scan is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before and after, nearest segment that began lower
    total, at = 0.0, 0
    for position, score in hits:
        left = total - cost * (position - at)
        total, at = left + score, position + 1
        first, right, lower = position, total, len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= right:
                break
            first, _, left, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((first, position + 1, left, right, lower))
    return [(first, end, right - left) for first, end, left, right, _ in found]


def find_passages(words: list[bytes], scores: WordScores, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """Evidence of a text and its significant passages: those expected less than once by chance."""
    hits = [(i, score) for i, score in enumerate(map(scores.__getitem__, words)) if score]
    if not hits:
        return 0.0, []
    chance = math.log(max(model.rate * len(words), 1e-9))
    passages = [(a, b, s) for a, b, s in maximal_segments(hits) if model.decay * s > chance]
    return min(MAX_EVIDENCE, sum(model.decay * s - chance for _, _, s in passages)), passages


def passages(text: Column, model: ToxicityModel) -> Column:
    """Evidence and significant passages (as word positions) of each text."""

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model.scores)
        for batch in texts:
            rows = []
            for text in batch:
                evidence, found = find_passages(split_words(text.as_py()), scores, model)
                rows.append({"evidence": evidence, "passages": [{"first": a, "end": b, "score": s} for a, b, s in found]})
            yield pa.array(rows, _PASSAGES)

    scan.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scan, PASSAGES).asNondeterministic()(text)  # so that a later filter does not run it twice


def _document_counts(frame: DataFrame, known: frozenset[bytes] | None = None) -> DataFrame:
    """By ``kind`` and token, the number of documents with the token, grouped by token for a final sum.

    The empty token counts all documents, a blank one their words. With ``known``, only these tokens are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {}
        tokens_of = None if known is None else KnownTokens(known)
        for batch in batches:
            for kind, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = split_words(text.as_py())
                counter = found.setdefault(kind, Counter())
                counter[b""] += 1
                counter[b" "] += len(own)
                if tokens_of is None:
                    counter.update({t for word in set(own) for t in tokens(word)})
                else:
                    counter.update(set().union(*map(tokens_of.__getitem__, set(own))))
            if sum(map(len, found.values())) > 500_000:
                yield from flush(found)
        yield from flush(found)

    def flush(found: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
        for kind, counter in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(counter), pa.int32()), pa.array(list(counter), pa.binary()), pa.array(list(counter.values()), pa.int64())],
                ["kind", "token", "n"],
            )
        found.clear()

    return frame.select("kind", "text").mapInArrow(count, "kind int, token binary, n bigint").groupBy("token")


def _decay(scores: list[tuple[float, float]]) -> float:
    """The positive root x of sum(p * exp(x * s)) = 1 for word scores s with frequencies p, whose mean is negative."""
    low, high = 0.0, 20.0
    for _ in range(60):
        x = (low + high) / 2
        if sum(p * math.exp(min(700.0, x * s)) for p, s in scores) < 1:
            low = x
        else:
            high = x
    return max(low, 0.05)


def rising(points: list[tuple[float, int, int]]) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """The share of positives as a never-falling function, from (value, positives, all) in order of value."""
    steps: list[list[float]] = []
    for value, positive, n in points:
        steps.append([value, positive, n])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, positive, n = steps.pop()
            steps[-1][1] += positive
            steps[-1][2] += n
    return tuple(s[0] for s in steps), tuple((s[1] + 0.5 * 0.1) / (s[2] + 0.5) for s in steps)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model on documents with labels (``doc_id``, ``toxic``).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their id; word
    frequencies come from all documents. Labels without a value and documents without a label only
    count as corpus. Without toxic examples the model finds nothing.
    """
    chosen = (
        labels.filter("toxic is not null and doc_id is not null")
        .select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("place"))
        .orderBy("place", "labelled_id", "toxic")
        .limit(max_labelled)
        .withColumn("for_words", F.col("place") % 2 == 0)
    )
    labelled = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    counts = (
        _document_counts(labelled.filter("for_words").withColumn("kind", F.col("toxic")))
        .agg(F.sum(F.when(F.col("kind") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("kind") == 0, F.col("n")).otherwise(0)).alias("clean"))
        .filter(F.col("toxic") >= MIN_DOCUMENTS)
        .collect()
    )
    seen = {bytes(r["token"]): (r["toxic"], r["clean"]) for r in counts}
    n_toxic, n_clean = seen.pop(b"", (0, 0))
    seen.pop(b" ", None)
    if not seen or not n_clean:
        return ToxicityModel({})

    everywhere = docs.select(F.lit(0).alias("kind"), text_bytes().alias("text"))
    corpus = {bytes(r["token"]): r["n"] for r in _document_counts(everywhere, frozenset(seen)).agg(F.sum("n").alias("n")).collect()}
    n_docs, n_words = corpus[b""], max(1, corpus[b" "])
    prior = PRIOR_WEIGHT * (n_toxic + n_clean)
    scores = {}
    for token, (toxic, clean) in seen.items():
        expected = prior * corpus.get(token, 1) / n_docs
        a, b = toxic + expected, clean + expected
        odds = lambda x, n: math.log(x / max(n + prior - x, 0.5))
        score = odds(a, n_toxic) - odds(b, n_clean) - CAUTION * math.sqrt(1 / a + 1 / b)
        if score > COST:
            scores[token] = score - COST
    if not scores:
        return ToxicityModel({})

    # Clean texts are those whose words follow the corpus without the toxic share.
    frequent = [(min(0.5, seen[w][1] / n_clean * n_docs / n_words + 1 / n_words), s) for w, s in scores.items()]
    model = ToxicityModel(scores, decay=_decay([*frequent, (1 - min(0.9, sum(p for p, _ in frequent)), -COST)]), rate=1e-9)
    return _calibrated(model, labelled.filter("not for_words"))


def _calibrated(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Fit the chance rate of segments on clean texts, then the share of toxic texts by evidence."""
    found = labelled.select("toxic", F.octet_length("text").alias("n"), passages(F.col("text"), model).alias("found"))
    best = F.coalesce(F.array_max(F.transform("found.passages", lambda p: p["score"])), F.lit(0.0))
    fit = found.withColumn("best", best).filter("toxic = 0").agg(
        F.count("*").alias("n"), F.sum(F.greatest(F.col("n") / 6, F.lit(1)) * F.exp(-model.decay * F.col("best"))).alias("expected")
    ).first()
    rate = fit["n"] / fit["expected"] if fit["n"] else 1e-3
    model = ToxicityModel(model.scores, model.decay, min(rate, 1.0))
    shares = (
        labelled.select("toxic", passages(F.col("text"), model).alias("found"))
        .groupBy(F.floor(F.col("found.evidence") * 4).alias("step"))
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .orderBy("step")
        .collect()
    )
    evidence, probability = rising([(r["step"] / 4, r["toxic"], r["n"]) for r in shares]) if shares else ((0.0,), (0.0,))
    return ToxicityModel(model.scores, model.decay, model.rate, evidence, probability)


def probability(evidence: Column, model: ToxicityModel) -> Column:
    """Calibrated probability (0 to 1) that a text with this evidence is toxic."""
    value = F.lit(float(model.probability[0]))
    for least, share in zip(model.evidence[1:], model.probability[1:]):
        value = F.when(evidence >= least, F.lit(float(share))).otherwise(value)
    return value


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str, text_column: str = "text") -> DataFrame:
    """Add a column ``into`` with ``score`` (0 to 1) and ``passages``, the significant toxic word ranges.

    A null or empty text has no passages and the score of a text without evidence.
    """
    if into in docs.columns:
        raise ValueError(f"the documents already have a column {into}")
    found = docs.withColumn(into, passages(text_bytes(text_column), model))
    return found.withColumn(into, F.struct(probability(F.col(f"{into}.evidence"), model).alias("score"), F.col(f"{into}.passages").alias("passages")))
