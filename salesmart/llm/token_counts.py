"""Token counts of texts, with a shortcut for words that are one token.

A vocabulary string that the tokenizer turns into a single token when it stands alone
needs no merging wherever it is a whole pre-token. Those strings are found once per
worker by encoding the vocabulary; only other pre-tokens go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.shared import text_bytes

WORD_END = "</w>"
# How the lower-case word vocabulary cuts a text before merging.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Outside these characters normal forms and blanks need the library's own rules, and "<|" can begin a special token.
UNUSUAL = regex.compile(r"[^\t\n\r\x20-\x7e\xa1-\xac\xae-ž‐-‧‰-⁞]|<\|")
#: Pre-tokens whose counts a worker remembers before it starts anew.
REMEMBERED = 500_000


class TokenCounter(dict):
    """Number of tokens by pre-token; unknown ones are merged on first use."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        words = [w.removesuffix(WORD_END) for w in self.tokenizer.get_vocab(with_added_tokens=False) if w.endswith(WORD_END)]
        words = [w for w in words if w.isascii() and PRE_TOKENS.fullmatch(w)]
        encoded = self.tokenizer.encode_batch(words, add_special_tokens=False)
        self.single = {w: 1 for w, e in zip(words, encoded) if len(e.ids) == 1}
        self.update(self.single)

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED + len(self.single):
            self.clear()
            self.update(self.single)
        n = self[word] = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return n

    def count(self, text: str) -> int:
        if UNUSUAL.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, PRE_TOKENS.findall(text.lower())))


def count_tokens(docs: DataFrame, tokenizer_file: str, into: str = "n_tokens", text_column: str = "text") -> DataFrame:
    """Add the number of tokens of each whole text, as the tokenizer itself counts them.

    ``tokenizer_file`` is a JSON file of the lower-case word vocabulary; its content travels with
    the job, so executors need no copy. No begin, end or padding tokens are added and
    nothing is truncated. A null or empty text has no tokens. A column of the same name is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_json)
        for batch in texts:
            yield pa.array([counter.count(t.as_py().decode("utf-8", "replace")) for t in batch], pa.int64())

    count.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(into, F.arrow_udf(count, "bigint")(text_bytes(text_column)))
