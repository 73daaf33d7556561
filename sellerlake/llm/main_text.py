"""Main text of web pages: the maximum-scoring contiguous part.

A page is read as a row of tags and words.  Words score above zero and tags below, by how often
their kind stands inside or outside the article on pages whose markup names it (``<article>`` or
``<main>``).  One linear scan finds the part with the highest sum; from it go the elements that are
no article text wherever they stand, such as forms, adverts and reader comments.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*+>.*?</(?P=raw)\s*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>|(?P<text>[^<]++|<)", re.I | re.S)
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that are never article text, and whole names in class, id or role that say the same.
LINKS = frozenset("button footer menu nav select".split())
NO_TEXT = LINKS | {"aside", "form"}
MARKS = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"(?:[^\"]*\s)?|'(?:[^']*\s)?)?"
                   r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|dialog|disqus|menu|modal|"
                   r"navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar)"
                   r"(?:-(?:area|block|box|container|list|section|widget|wrapper))?(?=[\s\"'/]|\Z)", re.I)
ARTICLE = frozenset(("article", "main"))
#: Kinds of tags that are told apart; rarer ones count as unknown.
MOST_KINDS = 2000


def pieces(page: str) -> list[tuple[str, str, str]]:
    """``(kind, tag, text)`` in page order.  A tag's kind is its name, with a star for marked ones."""
    out, inside = [], "body"
    for m in PIECES.finditer(page):
        if m["text"]:
            if m["text"].strip():
                out.append((f"words in {inside}", "", m["text"]))
            elif out:
                out.append(("", "", " "))
        elif m["tag"]:
            tag = m["tag"].lower()
            kind = tag + "*" * bool(not m["end"] and MARKS.search(m["rest"]))
            if tag in BLOCKS:
                inside = "body" if m["end"] else kind
            out.append((kind, m["end"] + tag, ""))
    return out


def no_text(row: list[tuple[str, str, str]]) -> list[bool]:
    """Which pieces stand in elements that are no article text.

    An element that never ends is ignored.  So is one round the article or, where no article stands
    beside it, one with most of the page's words: it is part of the layout, whatever its name says.
    """
    gone, open_, bad, articles = [False] * len(row), {}, [], []
    words = [0, *accumulate(len(text.split()) for _, _, text in row)]
    size = lambda element: words[element[1]] - words[element[0]]
    for i, (kind, tag, _) in enumerate(row):
        if tag[:1] == "/":
            if open_.get(tag[1:]):
                start, marked = open_[tag[1:]].pop()
                if tag[1:] in ARTICLE:
                    articles.append((start, i + 1, tag == "/article"))
                elif marked:
                    bad.append((start, i + 1, tag[1:]))
        elif tag:
            marked = kind[-1] == "*" or tag in NO_TEXT or tag == "header" and not any(open_.get(t) for t in ARTICLE)
            open_.setdefault(tag, []).append((i, marked and tag not in ("html", "body")))
    article = max(articles, key=lambda a: (a[2], size(a)), default=(0, 0))
    if 10 * size(article) < words[-1]:  # a teaser
        article = (0, 0)
    for element in bad:
        start, end, tag = element
        if article[1] and start < article[0] and article[1] < end:
            continue
        beside = article[1] and (end <= article[0] or article[1] <= start)
        if beside or tag in LINKS or 2 * size(element) <= words[-1]:
            gone[start:end] = [True] * (end - start)
    return gone


def labelled(page: str | None) -> Counter:
    """How often each kind stands inside and outside the article, if the markup names just one."""
    row, found = pieces(page or ""), Counter()
    marks = [i for i, (_, tag, _) in enumerate(row) if tag.lstrip("/") in ARTICLE]
    if len(marks) == 2 and row[marks[1]][1][0] == "/":
        for i, (kind, _, text) in enumerate(row):
            if kind:
                found[kind, marks[0] < i < marks[1]] += len(text.split()) or 1
    return found


def learn(pages: DataFrame, column: str = "html") -> dict[str, float]:
    """The score of each kind of tag, and of a word by the element that it stands in."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            total: Counter = Counter()
            for page in part["page"]:
                total.update(labelled(page))
            yield pd.DataFrame([(k, i, n) for (k, i), n in total.items()], columns=["kind", "inside", "n"])

    counts = pages.select(F.col(column).alias("page")).mapInPandas(run, "kind string, inside boolean, n long")
    count = lambda side: F.coalesce(F.sum(F.when(F.col("inside") == side, F.col("n"))), F.lit(0))
    top = counts.groupBy("kind").agg(count(True).alias("inside"), count(False).alias("outside")).orderBy(F.desc(F.col("inside") + F.col("outside")), "kind")
    odds = {r.kind: max(-6.0, min(6.0, math.log((r.inside + 0.5) / (r.outside + 0.5)))) for r in top.limit(MOST_KINDS).collect()}
    return {k: max(v, 0.01) if k.startswith("words") else min(4 * v, -0.01) for k, v in odds.items()}


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The page's main text: blocks joined by an empty line, each with single spaces."""
    row = pieces(page or "")
    gone = no_text(row)
    best = total = 0.0
    start, region = 0, (0, 0)
    for i, ((kind, tag, text), out) in enumerate(zip(row, gone)):
        if tag:
            total += scores.get(kind, -1.0)
        elif kind and not out:
            total += scores.get(kind, 0.5) * len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    blocks = [[]]
    for (_, tag, text), out in zip(row[slice(*region)], gone[slice(*region)]):
        if tag.lstrip("/") in BLOCKS:
            blocks.append([])
        elif tag in ("br", "/br"):
            blocks[-1].append(" ")
        elif not out:
            blocks[-1].append(text)
    joined = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(b for b in joined if b)


def extract(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the column with the markup.

    Null and empty pages, and those without words, give an empty text.  If no page names its
    article, words count 0.5 and tags -1.
    """
    scores = learn(pages, column)
    others = [c for c in pages.columns if c not in (column, "text")]
    schema = T.StructType([*(pages.schema[c] for c in others), T.StructField("text", T.StringType())])

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["text"] = [main_text(p, scores) for p in part.pop("__page")]
            yield part

    return pages.select(*others, F.col(column).alias("__page")).mapInPandas(run, schema)
