"""Importance resampling against a plain computation, and the distributed selection against sorting, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from sellerlake.llm import resampling

RANDOM = random.Random(5)
WORDS = ["Red", "blue", "é日", "12", "x", "sea", "moon", "tree"]
TEXTS = [None, "", "...", "x"] + [" ".join(RANDOM.choice(WORDS) for _ in range(RANDOM.randint(1, 60))) + "." for _ in range(400)]
TARGET = ["moon, tree", "Tree é日 moon", None]
BUCKETS = 50


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def by_hand(longest):
    own = {i: features(t, longest) for i, t in enumerate(TEXTS)}
    s, t = (Counter(b for _, found in rows for b in found) for rows in (own.values(), [features(t, longest) for t in TARGET]))
    size, aimed = s.total() + BUCKETS, t.total() + BUCKETS
    rows = {}
    for i, (n_words, found) in own.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aimed))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        chance = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296))), None]
    able = sorted((i for i, (n, _) in own.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:len(able) * 10 // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_a_plain_computation(spark, longest):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, score int").repartition(3)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in TARGET], "text string"), longest=longest, buckets=BUCKETS)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found.collect()} == by_hand(longest)


def test_selection_finds_every_rank(spark):
    keys = [(RANDOM.randint(0, 5), i % 40) for i in range(120)]  # ties and repeated keys
    table = spark.createDataFrame(keys, "score long, id long").cache()
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    for rank in (1, 2, 37, 60, 119, 120):
        assert resampling.cut_key(table, rank) == ordered[rank - 1]


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(WORDS * 3)
    docs = spark.createDataFrame([(1, text)] * 30 + [(None, text), (2, None)], "doc_id long, text string")
    found = resampling.resample(docs, docs).collect()
    assert len(found) == 32 and sorted(r.rank for r in found if r.rank) == [1, 2, 3] and all(r.doc_id == 1 for r in found if r.rank)
    assert resampling.resample(docs.limit(0), docs).isEmpty()
    assert resampling.resample(docs.limit(3), docs.limit(0)).where("rank is not null").isEmpty()
