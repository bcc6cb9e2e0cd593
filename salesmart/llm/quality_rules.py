"""Quality rules whose limits adapt to each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import saved, text_bytes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
#: A group with fewer documents takes the limits of its language, or else those of all documents.
MIN_GROUP = 200
#: Share of a document -> least width of the usual range, so that a group of equal values still allows some variation.
RATES = {"symbol_rate": 0.03, "duplicate_line_rate": 0.1, "repeat_rate": 0.05}
#: Limits lie this many usual ranges above the upper quartile.
RANGES_ABOVE = 3.0

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 1], dtype=np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside any run of five words that the text has at least twice."""
    n = len(words) - REPEAT_WORDS + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = sum((codes[i : i + n] * f for i, f in enumerate(_FACTORS)), np.zeros(n, np.uint64))
    order = np.argsort(runs, kind="stable")
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    starts = np.zeros(len(words), bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    inside = starts.copy()
    for i in range(1, REPEAT_WORDS):
        inside[i:] |= starts[:-i]
    return int(inside.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """Words, their code points, symbols, lines with a word, lines equal to an earlier one, repeated words."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    return (
        len(words),
        len(text.translate(None, _BLANKS + _CONTINUATION)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        columns = np.array([count_text(t.as_py()) for t in batch], dtype=np.int64).reshape(-1, len(_COUNTS))
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns.T], _COUNTS)


_count.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}


def _limits(rated: DataFrame) -> DataFrame:
    """Per language and source, the highest usual value of each rate.

    One quantile sketch is built per group. Merging the sketches of a language, and of
    all groups, gives the wider limits that small groups use; no document is read twice.
    """
    sketches = rated.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATES)
    )
    merge = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATES)]
    by_lang = sketches.groupBy("lang").agg(*merge)
    overall = sketches.agg(*merge)

    def limits(frame: DataFrame, prefix: str) -> list:
        quartile = lambda r, q: F.kll_sketch_get_quantile_double(r, F.lit(q))
        return [F.col("n").alias(f"{prefix}_n")] + [
            (quartile(r, 0.75) + RANGES_ABOVE * F.greatest(quartile(r, 0.75) - quartile(r, 0.25), F.lit(least))).alias(f"{prefix}_{r}")
            for r, least in RATES.items()
        ]

    lang_limits = by_lang.select(F.col("lang").alias("of_lang"), *limits(by_lang, "lang"))
    joined = (
        sketches.select("lang", "source", *limits(sketches, "own"))
        .join(lang_limits, F.col("lang").eqNullSafe(F.col("of_lang")))
        .crossJoin(F.broadcast(overall.select(*limits(overall, "all"))))  # a single row
    )
    pick = lambda r: F.when(F.col("own_n") >= MIN_GROUP, F.col(f"own_{r}")).when(
        F.col("lang_n") >= MIN_GROUP, F.col(f"lang_{r}")
    ).otherwise(F.col(f"all_{r}"))
    return joined.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *(pick(r).alias(f"max_{r}") for r in RATES))


def judge_quality(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Judge each document by counts of its text against the usual values of its language and source.

    Base rules hold for all: at least 10 words, and at most 20 % of the words in runs of
    five words that the text repeats. A document that passes them is kept unless its rate
    of symbols, duplicate lines or repeated words lies far above the quartiles of its group.

    Returns the id column, the counts, ``base_failed`` and ``kept``. Null languages and sources
    are groups of their own. A null or empty text has no words and fails the base rules.
    """
    counted = saved(
        docs.select(F.col(id_column).alias("id"), "lang", "source", F.arrow_udf(_count, ", ".join(f"{c} bigint" for c in _COUNTS))(text_bytes()).alias("c"))
        .select("id", "lang", "source", "c.*"),
        "text-counts",
    )
    rated = counted.withColumns({
        "base_failed": F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"),
        "symbol_rate": F.expr("n_symbols / greatest(word_chars, 1)"),
        "duplicate_line_rate": F.expr("n_dup_lines / greatest(n_lines, 1)"),
        "repeat_rate": F.expr("n_repeat_words / greatest(n_words, 1)"),
    })
    usual = " and ".join(f"{r} <= max_{r}" for r in RATES)
    return rated.join(
        _limits(rated), F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    ).select(F.col("id").alias(id_column), *_COUNTS, "base_failed", F.expr(f"not base_failed and {usual}").alias("kept"))
