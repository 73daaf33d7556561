"""Alignment of two tokenizers over a corpus: which tokens of one end where tokens of the other end.

Both vocabularies encode the same bytes, a space and the text.  An offset where a token of each ends
is a shared cut.  Texts are divided there and conquered: of every interval, the shared cut nearest to
the middle is located by bisection of the other side's ends, and both halves are divided in turn.
An interval without a cut inside is a group.  All intervals of a batch advance together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from sellerlake.llm.bpe import SPACE, BytePairs, slices

#: Text per call, which bounds the memory that the tokens take.
CALL_BYTES = 1 << 20
#: Words whose ids a task remembers from earlier calls.
REMEMBERED = 200_000


class TwoVocabularies(BytePairs):
    """Encodes words with a byte-level vocabulary and a sentencepiece model in one go.

    A word's ids on the left come first; those on the right start at ``right``.  Special tokens in a
    text are ordinary text.  The model's pieces may have spaces only at their start, so that words can
    be encoded one by one.
    """

    def __init__(self, spec: str, model: bytes):
        super().__init__(json.dumps(json.loads(spec) | {"added_tokens": []}))
        self.model = SentencePieceProcessor(model_proto=model)
        self.names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in self.names):
            raise ValueError("the model has pieces that span words")
        self.right = max(self.vocab.values()) + 1
        self.uncut = rf"[{SPACE}] | ([{SPACE}]|$)"  # every text starts with one space of its own

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, each with a space before it, and their number per word."""
        pieces, owner = [], []
        for i, word in enumerate(words):
            found = [word] if word[1:].isalpha() else self.pattern.findall(word)
            pieces += found
            owner += [i] * len(found)
        left, lengths = self.merge([p.encode() for p in pieces]) if pieces else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        found = self.model.encode([w[1:] for w in words], num_threads=1)  # the model adds the space again
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        right = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())) + np.uint32(self.right)
        owner = np.concatenate([np.repeat(np.array(owner, np.int64), lengths), np.repeat(np.arange(len(words)), sizes)])
        return np.concatenate([left, right])[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def token_bytes(self) -> tuple[list[bytes], list[bytes]]:
        """What each id stands for, on the left and on the right."""
        text, ends = self.spellings
        byte = self.model.is_byte
        return ([text[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])],
                [bytes([int(name[3:5], 16)]) if byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(self.names)])


def shared_cuts(left: np.ndarray, right: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions in ``left`` whose values are in ``right`` too.

    Both hold ascending ends of tokens.  ``last`` holds the position of each text's last end in
    ``left``, which is a cut already.
    """
    cuts = [last]
    low, high = np.append(0, last[:-1] + 1), last  # where a cut may be: low <= position < high
    while len(low):
        open_ = low < high
        low, high = low[open_], high[open_]
        middle = (low + high) // 2
        found = np.full(len(low), -1)
        waiting, step = np.arange(len(low)), 0
        while len(waiting):
            at = middle[waiting] + step
            inside = (at >= low[waiting]) & (at < high[waiting])
            ends = left[at[inside]]
            hit = right[np.searchsorted(right, ends)] == ends  # the text's last end is never below these
            found[waiting[inside][hit]] = at[inside][hit]
            step = -step if step > 0 else 1 - step  # 0, 1, -1, 2, -2 and so on from the middle
            far = abs(step) > np.maximum(middle - low, high - 1 - middle)[waiting]
            waiting = waiting[(found[waiting] < 0) & ~far]
        some = found >= 0
        low, high, found = low[some], high[some], found[some]
        cuts.append(found)
        low, high = np.concatenate([low, found + 1]), np.concatenate([found, high])
        order = np.argsort(low, kind="stable")
        low, high = low[order], high[order]
    return np.sort(np.concatenate(cuts))


class Aligner:
    """Encodes texts with both vocabularies and groups their tokens."""

    def __init__(self, spec: str, model: bytes):
        self.coder = TwoVocabularies(spec, model)
        spelled = self.coder.token_bytes()
        self.bytes = [pa.array(words, pa.large_binary()) for words in spelled]
        self.sizes = [np.fromiter(map(len, words), np.int64, len(words)) for words in spelled]
        left, right = (np.arange(len(words)) for words in spelled)
        marks = [(left, ","), (left, "|"), (right, ","), (right, ";"), (right, "")]
        self.written = pa.array([f"{i}{mark}" for ids, mark in marks for i in ids.tolist()], pa.large_string())
        self.places = np.cumsum([0, len(left), len(left), len(right), len(right)])

    def spelled(self, side: int, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each text's tokens."""
        data = self.bytes[side].take(pa.array(ids)).buffers()[2].to_pybytes() if len(ids) else b""
        ends = np.append(0, np.cumsum(self.sizes[side][ids]))[np.append(0, np.cumsum(counts))].tolist()
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Per text: tokens on the left and on the right, groups in writing, and links."""
        spaced = pc.binary_join_element_wise(" ", texts, "").cast(pa.large_string())  # null stays null
        if len(self.coder.place) > REMEMBERED:
            self.coder.forget()
        ids, counts = self.coder.encode(spaced)
        on_right = ids >= self.coder.right
        n_b = np.diff(np.append(0, np.cumsum(on_right))[np.append(0, np.cumsum(counts))])
        a, b, n_a = ids[~on_right].astype(np.int64), ids[on_right].astype(np.int64) - self.coder.right, counts - n_b
        wanted = [t.encode() if t is not None and len(t) > 1 else None for t in spaced.to_pylist()]
        both = zip(wanted, self.spelled(0, a, n_a), self.spelled(1, b, n_b))
        usable = np.array([w is not None and w == x == y for w, x, y in both], bool)
        a, b = a[np.repeat(usable, n_a)], b[np.repeat(usable, n_b)]
        n_a, n_b = n_a * usable, n_b * usable
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cut_a = shared_cuts(ends_a, ends_b, np.cumsum(n_a)[usable] - 1)
        cut_b = np.searchsorted(ends_b, ends_a[cut_a])
        in_a, in_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)

        # A group's left tokens are written before its right ones.
        at_a = np.arange(len(a)) + np.repeat(np.cumsum(in_b) - in_b, in_a)
        at_b = np.arange(len(b)) + np.repeat(np.cumsum(in_a), in_b)
        kind_a, kind_b = np.zeros(len(a), np.int64), np.full(len(b), 2)
        kind_a[cut_a], kind_b[cut_b] = 1, 3
        kind_b[np.cumsum(n_b)[usable] - 1] = 4
        order = np.empty(len(a) + len(b), np.int64)
        order[at_a], order[at_b] = self.places[kind_a] + a, self.places[kind_b] + b
        _, starts, data = self.written.take(pa.array(order)).buffers()  # all texts' tokens in writing, one after the other
        starts = np.frombuffer(starts, np.int64)[np.append(0, np.cumsum(n_a + n_b))]
        groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(starts), data or pa.py_buffer(b""))
        upto = np.searchsorted(cut_a, np.cumsum(n_a))  # groups of this text and those before it
        links = pa.ListArray.from_arrays(pa.array(np.append(0, upto), pa.int32()), pa.array(a[cut_a] << 32 | b[cut_b]))
        return n_a, n_b, groups.cast(pa.string()), links


def align(docs: DataFrame, spec: str, model: bytes, keys: list[str], text: str = "text") -> DataFrame:
    """Align every whole text.

    ``spec`` is the text of a byte-level tokenizer file (left), ``model`` the content of a
    sentencepiece model (right).  Returns the ``keys`` columns, ``n_left`` and ``n_right`` (tokens),
    ``groups`` (``left,left|right;left|right,right``) and ``links``: for each group the two tokens
    that end together, as left id times 2**32 plus right id.

    Null and empty texts, and those that either vocabulary can't spell exactly, have no tokens.
    Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((spec, model))  # two vocabulary files, whatever the corpus
    chosen = docs.select(*keys, docs[text].alias("__text"))
    found = T.StructType.fromDDL("n_left long, n_right long, groups string, links array<long>")
    schema = T.StructType([*chosen.schema.fields[:-1], *found.fields])
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for whole in batches:
            for batch in slices(whole, "__text", CALL_BYTES):
                columns = aligner.align(batch.column(n))
                yield pa.RecordBatch.from_arrays([*batch.columns[:n], *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)], schema.names)

    return chosen.mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, its ``count`` over the corpus, and whether that is the ``best`` of its right token, ties included.

    Of two tokens that end together one ends with the other.  So there are at most as many kinds of
    links as the vocabularies' tokens have endings: some hundred thousand, however large the corpus.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    right = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    highest = counts.groupBy(right.alias("right")).agg(F.max("count").alias("highest"))
    return counts.join(highest, right == F.col("right")).select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are their right token's commonest) and ``count_sum`` in place of ``links``.

    ``aligned`` is read twice, so it should be a stored table.
    """
    table = link_counts(aligned).orderBy("link").toArrow()
    known = aligned.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in table.column_names])
    kept = [c for c in aligned.columns if c != "links"]
    schema = T.StructType([*aligned.select(*kept).schema.fields, *T.StructType.fromDDL("n_links long, n_best long, count_sum long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = known.value
        for batch in (whole.slice(first, 500) for whole in batches for first in range(0, len(whole), 500)):
            own = batch.column("links")
            ends = own.offsets.to_numpy()
            at = np.searchsorted(links, own.flatten().to_numpy())
            sums = [np.append(0, np.cumsum(x))[ends - ends[0]] for x in (np.ones(len(at), np.int64), best[at].astype(np.int64), counts[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(np.diff(x)) for x in sums)], schema.names)

    return aligned.mapInArrow(run, schema)
