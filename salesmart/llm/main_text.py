"""Extraction of the main text from web pages.

A page is cut into flat blocks of text. Each block has the number of its words, the share of them inside links, the
same of the block before and after it, and the kind of element it lies in. A decision tree, trained on a small table
of labelled blocks, tells which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import text_bytes

# Elements that begin and end a block; all others run within one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup and never text of the page.
UNREAD = frozenset("script style title textarea iframe noembed noframes xmp".split())
SURROUNDINGS = frozenset("aside button footer form header menu nav noscript search select svg template".split())
# Words in a class, id or role of elements around the article.
SURROUNDING_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs captcha comment comments consent contentinfo cookie cookies "
    "complementary disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination paywall popup "
    "promo promotion related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar "
    "widget".split()
)
ARTICLE_WORDS = frozenset("article main".split())

PLAIN, ARTICLE, AROUND = 0, 1, 2

_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""")
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in UNREAD}

# Labelled blocks in page order: element kind (p plain, a article, s surroundings), words, linked words, + for main text.
LABELLED_PAGES = """
s 1 1 -, s 1 1 -, s 2 2 -, s 9 0 -, a 11 0 +, a 95 0 +, a 3 0 +, a 60 4 +, a 2 0 +, s 12 1 -
s 40 0 -, a 8 0 +, a 4 0 +, a 6 6 +, a 31 2 +, s 55 3 -, s 70 0 -, s 20 20 -
a 5 0 +, a 1 0 +, a 2 1 +, s 3 3 -, s 120 0 -, s 8 0 -
s 4 4 -, a 12 12 +, a 200 9 +, a 18 0 +, s 90 1 -, s 35 0 -
p 1 1 -, p 1 1 -, p 2 2 -, p 9 0 +, p 80 2 +, p 12 0 +, p 64 0 +, p 5 5 -, p 6 6 -, p 7 1 -
p 3 3 -, p 4 4 -, p 25 0 +, p 40 3 +, p 33 0 +, p 2 2 -, p 2 2 -, p 10 2 -
p 2 2 -, p 120 5 +, p 6 0 +, p 75 0 +, p 9 9 -, p 8 8 -, p 30 27 -, p 4 0 -
p 14 12 -, p 16 15 -, p 7 0 +, p 48 1 +, p 52 6 +, p 4 0 +, p 90 0 +, p 5 4 -, p 3 3 -, p 6 0 -
p 10 0 +, p 150 0 +, p 22 0 +, p 24 22 -, p 3 3 -, p 5 0 -, p 2 1 -
p 17 0 +
p 4 0 +
p 300 0 +, p 28 0 +, p 1 1 -
s 6 6 -, s 15 0 -, a 9 0 +, a 400 0 +, s 30 0 -
s 3 3 -, a 240 2 +, s 250 4 -, s 180 0 -, s 12 0 -
s 5 5 -, s 260 0 -, a 2 0 +, s 45 0 -, s 16 2 -
a 1 0 +
a 12 3 +
a 2 2 +, s 9 0 -, s 1 0 -, s 310 0 -
s 22 0 -, s 28 28 -, s 170 0 -, a 3 3 +, a 8 8 +, a 1 0 +
"""


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the labelled blocks."""
    features, labels = [], []
    for page in LABELLED_PAGES.strip().splitlines():
        rows = [block.split() for block in page.split(", ")]
        features.append(block_features([("pas".index(kind), int(words), int(linked)) for kind, words, linked, _ in rows]))
        labels += [label == "+" for *_, label in rows]
    return np.concatenate(features), np.array(labels)


def block_features(blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """Element kind, words and link density of each block, and words and link density of its neighbours."""
    kind, words, linked = np.array(blocks, float).reshape(-1, 3).T
    own = np.stack([words, linked / np.maximum(words, 1)], axis=1)
    padded = np.pad(own, ((1, 1), (0, 0)))
    return np.column_stack([kind, own, padded[:-2], padded[2:]])


class DecisionTree:
    """A binary classification tree; each split lowers the Gini impurity most."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, depth: int = 6):
        self.value = bool(labels.mean() >= 0.5)
        self.split: tuple[int, float] | None = None
        if depth == 0 or labels.all() or not labels.any():
            return
        least = len(labels) * labels.mean() * (1 - labels.mean())
        for column, values in enumerate(features.T):
            occurring = np.unique(values)
            for border in (occurring[1:] + occurring[:-1]) / 2:
                parts = labels[values < border], labels[values >= border]
                impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in parts)
                if impurity < least - 1e-9:
                    least, self.split = impurity, (column, border)
        if self.split:
            low = features[:, self.split[0]] < self.split[1]
            self.low, self.high = (DecisionTree(features[part], labels[part], depth - 1) for part in (low, ~low))

    def predict(self, features: np.ndarray) -> np.ndarray:
        if not self.split:
            return np.full(len(features), self.value)
        low = features[:, self.split[0]] < self.split[1]
        found = np.empty(len(features), bool)
        found[low], found[~low] = self.low.predict(features[low]), self.high.predict(features[~low])
        return found


class PageBlocks:
    """The text blocks of one page, each with its element kind, words and linked words."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.blocks: list[tuple[int, int, int]] = []
        self._parts: list[str] = []
        self._linked = 0
        self._open: list[tuple[str, int]] = []  # elements around the current place, with the kind outside of them
        self._names: Counter[str] = Counter()
        self._kind = PLAIN
        self._read(html)
        self._end_block()

    def _read(self, html: str) -> None:
        place = 0
        while place < len(html):
            start = html.find("<", place)
            if start < 0:
                start = len(html)
            if start > place:
                self._text(html[place:start])
            if html.startswith("<!--", start):
                end = html.find("-->", start + 2)
                place = end + 3 if end >= 0 else len(html)
            elif html[start + 1 : start + 2].isalpha() or html[start + 1 : start + 2] == "/" and html[start + 2 : start + 3].isalpha():
                tag = _TAG.match(html, start)
                if not tag:  # cut off inside a tag, or a name that no element has
                    return
                place = tag.end()
                name = tag[1].lower()
                if html[start + 1] == "/":
                    self._close(name)
                elif name in UNREAD:
                    end = _ENDS[name].search(html, place)
                    place = end.start() if end else len(html)
                else:
                    self._begin(name, tag[2])
            elif html[start + 1 : start + 2] in ("!", "?", "/"):
                end = html.find(">", start)
                place = end + 1 if end >= 0 else len(html)
            else:  # a character of the text
                self._text(html[start : start + 1])
                place = start + 1

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(text)
        self._parts.append(text)
        if self._names["a"]:
            self._linked += len(text.split())

    def _end_block(self) -> None:
        if self._parts:
            words = "".join(self._parts).split()
            if words:
                self.texts.append(" ".join(words))
                self.blocks.append((self._kind, len(words), min(self._linked, len(words))))
            self._parts, self._linked = [], 0

    def _begin(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self._end_block()
            if self._names["p"]:
                self._pop("p")
            if name == "li" and self._names["li"] and next(n for n, _ in reversed(self._open) if n in ("li", "ul", "ol", "menu")) == "li":
                self._pop("li")
        elif name == "br":
            self._parts.append(" ")
        elif name == "a" and self._names["a"]:
            self._pop("a")
        if name in VOID:
            return
        self._open.append((name, self._kind))
        self._names[name] += 1
        kind = self._kind_inside(name, attributes)
        if kind != self._kind:
            self._end_block()
            self._kind = kind

    def _kind_inside(self, name: str, attributes: str) -> int:
        words = {w.lower() for value in _NAMES.findall(attributes) for w in _WORD.findall(value)} if "=" in attributes else set()
        if name == "main" or "main" in words and "role" in attributes.lower():
            return ARTICLE
        if name in ("html", "body") or words & {"has", "no", "with"}:
            words = set()
        if words & SURROUNDING_WORDS:
            return AROUND
        if name == "article" or self._kind == PLAIN and words & ARTICLE_WORDS:
            only_form = self._kind == AROUND and all(n == "form" for n, _ in self._open[:-1] if n in SURROUNDINGS) and self._names["form"]
            return ARTICLE if self._kind != AROUND or only_form else AROUND
        if name in SURROUNDINGS and not (name == "header" and self._kind == ARTICLE):
            return AROUND
        return self._kind

    def _close(self, name: str) -> None:
        if name in BLOCKS:
            self._end_block()
        if self._names[name]:
            self._pop(name)

    def _pop(self, name: str) -> None:
        """Leave the innermost element of this name and all inside it."""
        kind = self._kind
        found = None
        while found != name:
            found, kind = self._open.pop()
            self._names[found] -= 1
        if kind != self._kind:
            self._end_block()
            self._kind = kind


def main_text(html: str, tree: DecisionTree) -> str:
    """The blocks of a page that the tree takes for its article, joined by blanks."""
    page = PageBlocks(html)
    kept = tree.predict(block_features(page.blocks))
    return " ".join([text for text, keep in zip(page.texts, kept) if keep])


def extract_main_text(pages: DataFrame, into: str = "text", html_column: str = "html") -> DataFrame:
    """Add the main text of each page: the article without menus, headers, adverts, forms, comments and markup.

    Character references are decoded and white space becomes one blank. Null and empty pages, and pages
    without an article, give an empty text. A column of the same name is replaced.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = DecisionTree(*labelled_blocks())
        for batch in batches:
            yield pa.array([main_text(page.as_py().decode("utf-8", "replace"), tree) for page in batch], pa.string())

    extract.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return pages.withColumn(into, F.arrow_udf(extract, "string").asNondeterministic()(text_bytes(html_column)))
