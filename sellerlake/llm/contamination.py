"""Removal of benchmark passages from training texts, by a generalised suffix automaton of the test items.

The automaton accepts every word sequence that occurs in an item.  A training text is read once, word
by word, while the state tells the longest sequence ending there that an item has too.  Where that is
as long as a window, its words are marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlake.llm.shared import discard, stored

#: A-Z become lower case, and ASCII characters that are neither letters nor digits become spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BETWEEN_WORDS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = re.compile(f"[^{BETWEEN_WORDS}]+")
#: Words of test items per automaton.  More items are searched in several passes, one automaton each.
BLOCK_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class Automaton:
    """A generalised suffix automaton over words.

    State 0 is the empty sequence.  ``size`` is the length of a state's longest sequence, and ``link``
    leads to the state of its longest ending that occurs in more places.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], width: int):
        self.width = width
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self.extend(last, word)
        order = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        #: For sequences of at least ``width`` words, the state of their last ``width`` ones.
        self.window = [-1] * len(self.size)
        for state in order:
            if self.size[state] >= width:
                self.window[state] = state if self.size[self.link[state]] < width else self.window[self.link[state]]
        self.items: dict[int, set[str]] = {}  # items by window, and by the state of a whole short item
        whole = set()
        for item, words in items:
            state = 0
            for word in words:
                state = self.next[state][word]
                if self.window[state] >= 0:
                    self.items.setdefault(self.window[state], set()).add(item)
            if 0 < len(words) < width:
                self.items.setdefault(state, set()).add(item)
                whole.add(state)
        #: The longest ending of a state, itself included, that is a whole short item.
        self.short = [-1] * len(self.size)
        for state in order:
            self.short[state] = state if state in whole else self.short[self.link[state]]

    def add(self, size: int, link: int, after: dict[bytes, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def extend(self, last: int, word: bytes) -> int:
        """The state of the sequence of ``last`` and one more word, which is added if need be."""
        known = self.next[last].get(word)
        if known is not None and self.size[known] == self.size[last] + 1:
            return known
        new = -1 if known is not None else self.add(self.size[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            if self.size[target] != self.size[state] + 1:  # split off the shorter sequences of the target
                copy = self.add(self.size[state] + 1, self.link[target], dict(self.next[target]))
                self.link[target] = copy
                while state >= 0 and self.next[state].get(word) == target:
                    self.next[state][word] = copy
                    state = self.link[state]
                target = copy
            if new < 0:
                return target
            self.link[new] = target
        return new

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int]], int, set[str]]:
        """Marked stretches ``(first word, end)`` in order, the longest match, and the items found."""
        next_, link, size, window, short = self.next, self.link, self.size, self.window, self.short
        width, state, length, longest = self.width, 0, 0, 0
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for at, word in enumerate(words):
            to = next_[state].get(word)
            while to is None and state:
                state = link[state]
                length = size[state]
                to = next_[state].get(word)
            if to is None:
                continue
            state, length = to, length + 1
            if length > longest:
                longest = length
            if length < width and short[state] < 0:
                continue
            covered = 0
            if length >= width:
                found.add(window[state])
                covered = length
            part = short[state]
            while part >= 0:
                if size[part] <= length:
                    found.add(part)
                    covered = max(covered, size[part])
                part = short[link[part]]
            if covered:
                start = at + 1 - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return spans, longest, {item for state in found for item in self.items[state]}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of stretches, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def placed(text: str, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The stretches with their place in the text, in characters."""
    at = [m.span() for m in WORD.finditer(text)] if spans else []
    return [{"first": a, "end": b, "start": at[a][0], "stop": at[b - 1][1]} for a, b in spans]


FOUND = "n_words long, n_hit long, longest long, spans array<struct<first: int, end: int, start: int, stop: int>>, items array<string>"


def search(docs: DataFrame, automaton: Automaton, text: str) -> DataFrame:
    """``docs`` with what the automaton finds in ``text`` added to what earlier ones found."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)  # built from at most BLOCK_WORDS words, or one item
    schema = docs.schema
    kept = [c for c in docs.columns if c != "__found"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                rows = []
                for row_text, before in zip(batch.column(text).to_pylist(), batch.column("__found").to_pylist()):
                    words = words_of(row_text)
                    spans, longest, items = own.read(words)
                    if before is not None:
                        spans = merged(spans + [(s["first"], s["end"]) for s in before["spans"]])
                        longest, items = max(longest, before["longest"]), items | set(before["items"])
                    rows.append({"n_words": len(words), "n_hit": sum(b - a for a, b in spans), "longest": longest,
                                 "spans": placed(row_text, spans), "items": sorted(i for i in items if i is not None)})
                found = pa.array(rows, whole.schema.field("__found").type)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, "__found"])

    return docs.select(*kept, "__found").mapInArrow(run, T.StructType([*(schema[c] for c in kept), schema["__found"]]))


def find_items(docs: DataFrame, items: DataFrame, keys: list[str], text: str = "text", item_id: str = "item_id",
               item_text: str = "text", width: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Mark what every text of ``docs`` has in common with the test items.

    A window is ``width`` consecutive words of an item, or a shorter item as a whole.  Returns the
    ``keys`` columns, ``__text`` and ``__found``: ``n_words``, ``n_hit`` (words in any occurrence of a
    window), ``longest`` (the longest match in words), ``spans`` of marked words (``first`` and ``end``
    in words, ``start`` and ``stop`` in characters) and the ids of the ``items`` whose windows occur,
    as sorted strings.

    Null texts have no words.  Items without words are never found; those without an id mark words but
    aren't listed.  Repeated rows give repeated results.
    """
    size = F.size(F.split(F.coalesce(F.col(item_text), F.lit("")), f"[{BETWEEN_WORDS}]+"))
    blocks = int((items.agg(F.sum(size)).first()[0] or 0) // block_words) + 1
    block = F.pmod(F.xxhash64(F.col(item_text)), F.lit(blocks))
    found = docs.select(*keys, F.col(text).alias("__text"), F.lit(None).cast(T.StructType.fromDDL(FOUND)).alias("__found"))
    before = None
    for number in range(blocks):
        rows = items.where(block == number).select(F.col(item_id).cast("string"), item_text).distinct().collect()
        found = search(found, Automaton([(i, words_of(t)) for i, t in rows], width), "__text")
        if number + 1 < blocks:  # one automaton at a time in the workers' memory
            found = stored(found, "searched")
            if before is not None:
                discard(before)
            before = found
    return found


def decontaminate(docs: DataFrame, items: DataFrame, keys: list[str], text: str = "text", longest: int = 10,
                  coverage: float = 0.5, **names) -> DataFrame:
    """Cut test items out of every text.

    Matches of ``longest`` words or more are removed, and whole items shorter than that.  A text of
    which they cover more than ``coverage`` is removed whole: its ``clean`` text is null.  Returns the ``keys`` columns, the
    columns described at :func:`find_items`, and ``clean``.
    """
    found = find_items(docs, items, keys, text, width=longest, **names)
    spans, whole = F.col("__found.spans"), F.col("__text")

    def kept(i: Column) -> Column:
        """What stands between a marked stretch and the one before it."""
        start = F.coalesce(F.get(spans, i - 1)["stop"], F.lit(0))
        return F.substring(whole, start + 1, F.coalesce(F.get(spans, i)["start"], F.length(whole)) - start)

    rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), kept), "")
    over = F.col("__found.n_hit") > coverage * F.col("__found.n_words")
    return found.select(*keys, "__found.*", F.when(~over, rest).alias("clean"))
