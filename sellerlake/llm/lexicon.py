"""A minimal acyclic transducer from frequent words to their ids.

Words that end alike share states.  Each transition also carries how many words come before those
that pass it; the sum along a word's path is the word's number, and with it the place of its ids.
All of it is one array file, which workers map into memory instead of loading it.
"""

from __future__ import annotations

import numpy as np

from sellerlake.llm.bpe import ragged


def compile_words(words: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer of ``words`` as one flat array: sizes, transitions, ends of words, ids."""
    ordered = sorted(w for w in words if w)
    register: dict[tuple, int] = {}
    below: list[int] = []  # words that a state leads to
    edges: list[tuple] = []

    def settle(final: bool, out: list[tuple[int, int]]) -> int:
        """The state with these transitions; equal ones are made once."""
        key = (final, *out)
        if key not in register:
            register[key] = len(below)
            below.append(final + sum(below[t] for _, t in out))
            edges.append(key)
        return register[key]

    path: list[list] = [[False, []]]  # states of the last word that are still open
    last = b""

    def close(to: int) -> None:
        while len(path) > to + 1:
            final, out = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(final, out)))

    for word in ordered:
        same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(same)
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
        last = word
    close(0)
    root = settle(*path[0])
    table = []
    for state, (final, *out) in enumerate(edges):
        before = int(final)
        for byte, target in out:
            table.append((state << 8 | byte, target, before))
            before += below[target]
    key, target, before = np.array(table, np.int64).reshape(-1, 3).T
    finals = np.array([e[0] for e in edges], np.int64)
    ids = [words[w] for w in ordered]
    starts = np.cumsum([0, *map(len, ids)])
    return np.concatenate([[root, len(key), len(finals), len(starts)], key, target, before, finals, starts, np.array([i for x in ids for i in x])]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled transducer, all words of a call a byte at a time."""

    def __init__(self, flat: np.ndarray):
        self.root, edges, states, starts = map(int, flat[:4])
        cuts = np.cumsum([4, edges, edges, edges, states, starts])
        self.key, self.target, self.before, self.final, self.starts = (flat[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
        self.ids = flat[cuts[-1]:]

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are known; the known ones' ids, concatenated, and their number per word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(sizes) - sizes
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        found = np.zeros(len(words), bool)
        live, step = np.flatnonzero(sizes > 0), 0
        while len(live) and len(self.key):
            key = state[live] << 8 | text[begin[live] + step]
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            hit = self.key[at] == key
            live, at, step = live[hit], at[hit], step + 1
            number[live] += self.before[at]
            state[live] = self.target[at]
            ended = sizes[live] == step
            found[live[ended]] = self.final[state[live[ended]]] > 0
            live = live[~ended]
        number = number[found]
        lengths = self.starts[number + 1] - self.starts[number] if len(number) else number
        return found, ragged(self.ids, self.starts[number], lengths).astype(np.uint32), lengths
