"""Byte-pair encoding of Arrow string columns, one unique word at a time.

A batch's texts are cut at spaces, each distinct word is encoded once for all its occurrences, and
the ids are put together again with array operations.  The result equals that of the ``tokenizers``
library for the same vocabulary file.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Unicode's White_Space property; Python's own \s also takes the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words remembered from earlier calls; beyond that a task forgets them all, which bounds its memory.
REMEMBERED = 400_000
#: Words of more bytes are merged with a heap, since array rounds grow with the longest word.
LONG_WORD = 64
#: Ids turned back into bytes at once.
DECODED = 1 << 17
NONE = np.int64(1 << 40)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, concatenated."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class BytePairs:
    """A vocabulary of the ``tokenizers`` JSON format with byte-level BPE, with or without word ends.

    With word ends (``end_of_word_suffix``), texts are lower-cased and white space is dropped.
    """

    def __init__(self, spec: str, lexicon=None):
        parts = json.loads(spec)
        model = parts["model"]
        vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        chars = byte_characters()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.any_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.first = np.array([vocab[c] for c in chars], dtype=np.int64)
        self.last = np.array([vocab[c + self.suffix] for c in chars], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.vocab, self.chars, self.lexicon = vocab, chars, lexicon
        self.forget()
        letters = r"\p{L}" if not self.suffix else r"[\p{L}]"
        lead, number, tail = (" ?", r"\p{N}+", rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+") if not self.suffix else ("", r"[\p{N}]", "")
        self.pattern = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|{lead}{letters}+|{lead}{number}|{lead}[^{SPACE}\p{{L}}\p{{N}}]+{tail}")
        #: Where a text may be cut before a space without changing its ids.
        self.cut = re.compile(rf"(?<=[^{SPACE}])(?= [^{SPACE}])")
        self.uncut = rf"(^|[{SPACE}]) | ([{SPACE}]|$)"

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def recall(self, words: list[str]) -> np.ndarray:
        """Where in ``starts`` and ``lengths`` each word's ids are described; new words are encoded."""
        if len(self.place) > REMEMBERED:
            self.forget()
        known = len(self.place)
        at = np.array([self.place.setdefault(w, len(self.place)) for w in words], np.int64)
        if len(self.place) > known:
            _, first = np.unique(at[at >= known], return_index=True)
            new = np.flatnonzero(at >= known)[first]
            ids, lengths = self.encode_words([words[i] for i in new])
            self.starts = np.append(self.starts, np.cumsum(lengths) - lengths + len(self.ids))
            self.ids, self.lengths = np.append(self.ids, ids), np.append(self.lengths, lengths)
        return at

    @cached_property
    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, concatenated, and where each id's bytes start."""
        byte = {c: b for b, c in enumerate(self.chars)}
        words = {i: bytes(byte[c] for c in w) for w, i in self.vocab.items()}
        words |= {i: w.encode() for w, i in self.special.items()}
        each = [words.get(i, b"") for i in range(max(words) + 1)]
        return np.frombuffer(b"".join(each), dtype=np.uint8), np.cumsum([0, *map(len, each)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge_long(self, word: bytes) -> list[int]:
        """One long word: the lowest-ranked pair first, from a heap, over a linked list."""
        ids = [*self.first[np.frombuffer(word, np.uint8)].tolist()]
        ids[-1] = int(self.last[word[-1]])
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        ranks = self.rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r < NONE]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] >= 0:
                    r = int(self.rank(np.array([ids[x]]), np.array([ids[after[x]]]))[0])
                    if r < NONE:
                        heapq.heappush(heap, (r, x, ids[x], ids[after[x]]))
        return [i for i in ids if i >= 0]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words, concatenated, and their number per word; all words advance together."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        long = np.flatnonzero(sizes > LONG_WORD)
        short = np.flatnonzero(sizes <= LONG_WORD)
        parts, owners = [], []
        if len(short):
            text = np.frombuffer(b"".join([words[i] for i in short]), np.uint8)
            owner = np.repeat(short, sizes[short])
            ids = self.first[text]
            end = np.append(owner[1:] != owner[:-1], True)
            ids[end] = self.last[text[end]]
            rank = np.full(len(ids), NONE)
            inner = np.flatnonzero(~end)
            rank[inner] = self.rank(ids[inner], ids[inner + 1])
            while len(ids):
                starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                lengths = np.diff(np.append(starts, len(ids)))
                best = np.minimum.reduceat(rank, starts)
                live = best < NONE
                if not live.all():
                    done = np.repeat(~live, lengths)
                    parts.append(ids[done])
                    owners.append(owner[done])
                    ids, owner, rank = ids[~done], owner[~done], rank[~done]
                    best, lengths = best[live], lengths[live]
                    if not len(ids):
                        break
                hits = np.flatnonzero(rank == np.repeat(best, lengths))
                hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])]
                ids[hits] = self.merged[rank[hits]]
                keep = np.ones(len(ids), bool)
                keep[hits + 1] = False
                hits = hits - np.arange(len(hits))
                ids, owner, rank = ids[keep], owner[keep], rank[keep]
                rank[hits] = NONE
                near = np.concatenate([hits, hits[hits > 0] - 1])
                near = near[near + 1 < len(ids)]
                near = near[owner[near] == owner[near + 1]]
                rank[near] = self.rank(ids[near], ids[near + 1])
        for i in long:
            parts.append(np.array(self.merge_long(words[i]), np.int64))
            owners.append(np.full(len(parts[-1]), i))
        if not parts:
            return np.zeros(0, np.uint32), sizes
        owner = np.concatenate(owners)
        return np.concatenate(parts)[np.argsort(owner, kind="stable")].astype(np.uint32), np.bincount(owner, minlength=len(words))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, concatenated, and their number per word."""
        counts = np.zeros(len(words), np.int64)
        known = np.zeros(0, np.int64)
        parts, owners = [], []
        if self.lexicon is not None:
            found, ids, counts_found = self.lexicon.find([w.encode() for w in words])
            known = np.flatnonzero(found)
            parts.append(ids)
            owners.append(np.repeat(known, counts_found))
        skip = set(known.tolist())
        pieces: dict[str, int] = {}
        piece_of, owner_of = [], []
        for i, word in enumerate(words):
            if i in skip or not word:
                continue
            if word in self.special:
                parts.append(np.array([self.special[word]], np.uint32))
                owners.append(np.array([i]))
                continue
            if self.suffix:
                word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            for p in [word] if word.isalpha() else self.pattern.findall(word):
                piece_of.append(pieces.setdefault(p, len(pieces)))
                owner_of.append(i)
        if pieces:
            ids, lengths = self.merge([p.encode() for p in pieces])
            starts, at = np.cumsum(lengths) - lengths, np.array(piece_of)
            parts.append(ragged(ids, starts[at], lengths[at]))
            owners.append(np.repeat(np.array(owner_of), lengths[at]))
        if parts:
            owner = np.concatenate(owners).astype(np.int64)
            counts = np.bincount(owner, minlength=len(words))
            return np.concatenate(parts)[np.argsort(owner, kind="stable")], counts
        return np.zeros(0, np.uint32), counts

    def split(self, texts: pa.Array) -> pa.Array:
        """Each text's words; every word but the first has lost the space before it."""
        words = pc.split_pattern(texts, " ")
        if self.suffix:
            return words
        odd = np.flatnonzero(pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False))
        if not len(odd):
            return words
        cut = [[p[bool(k):] for k, p in enumerate(self.cut.split(t))] for t in texts.take(pa.array(odd)).to_pylist()]
        at = np.arange(len(texts))
        at[odd] = len(texts) + np.arange(len(odd))
        return pa.concat_arrays([words, pa.array(cut, words.type)]).take(pa.array(at))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: empty), concatenated, and their number per text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        owner = None
        odd = np.zeros(len(texts), bool)
        for s in self.special:
            odd |= pc.match_substring(texts, s).to_numpy(zero_copy_only=False)
        if odd.any():  # special tokens stand by themselves, so their texts are cut round them
            cut = [[p for p in self.any_special.split(t) if p] if o else [t] for t, o in zip(texts.to_pylist(), odd)]
            owner = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
            texts_cut = pa.array([p for c in cut for p in c], pa.large_string())
        else:
            texts_cut = texts
        lists = self.split(texts_cut)
        coded = lists.flatten().dictionary_encode()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        code = coded.indices.to_numpy().astype(np.int64)
        words = coded.dictionary.to_pylist()
        if self.suffix:
            at = self.recall(words)
        else:  # the first word of a text has no space before it
            heads = np.unique(code[offsets[:-1]])
            place = np.zeros(len(words), np.int64)
            place[heads] = len(words) + np.arange(len(heads))
            code[offsets[:-1]] = place[code[offsets[:-1]]]
            at = self.recall([f" {w}" for w in words] + [words[i] for i in heads])
        starts, lengths = self.starts[at[code]], self.lengths[at[code]]
        ends = np.append(0, np.cumsum(lengths))
        counts = ends[offsets[1:]] - ends[offsets[:-1]]
        if owner is not None:
            counts = np.bincount(owner, counts, len(texts)).astype(np.int64)
        return ragged(self.ids, starts, lengths), counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of consecutive groups of ids, special tokens included.

        Putting bytes together takes several numbers for each byte, so ids are taken ``DECODED`` at a time.
        """
        table, at = self.spellings
        lengths = at[ids + 1] - at[ids]
        parts = [slice(start, start + DECODED) for start in range(0, len(ids), DECODED)]
        text = b"".join(ragged(table, at[ids[part]], lengths[part]).tobytes() for part in parts)
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
        return [text[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def slices(batch: pa.RecordBatch, column: str, limit: int = 8 << 20):
    """Parts of a batch with about ``limit`` bytes of text each, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part)) if len(part) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)
