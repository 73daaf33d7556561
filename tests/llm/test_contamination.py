"""Benchmark passages in training texts against a brute-force search, on made-up rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sellerlake.llm import contamination

RANDOM = random.Random(8)
WORDS = ["red", "Blue", "é日", "12", "x"]
WIDTH = 4


def sentence(n):
    return "".join(RANDOM.choice(WORDS) + RANDOM.choice([" ", ", ", "\n"]) for _ in range(n))


ITEMS = [(i, sentence(n)) for i, n in enumerate([12, 9, 7, 4, 3, 3, 2, 15])] + [(8, None), (9, ""), (10, "..."), (None, "x x x x x"), (7, "red red red red"), (11, "x 12")]
TEXTS = [None, "", "...", "x", "12", *(sentence(RANDOM.randint(1, 40)) for _ in range(150)), ITEMS[0][1], "Up " + ITEMS[1][1] + "!"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text):
    """Marked words and items found, window by window."""
    own, hit, found = words(text), set(), set()
    for item, item_text in ITEMS:
        theirs = words(item_text)
        n = min(WIDTH, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found |= {str(item)} if item is not None else set()
    return len(own), hit, sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, None)], "doc_id long, text string").withColumn("items", F.lit("kept")).repartition(3)
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block_words", [200_000, 20])
def test_marks_match_brute_force(tables, block_words):
    docs, items = tables
    found = contamination.find_items(docs, items, ["doc_id"], width=WIDTH, block_words=block_words).select("doc_id", "__found.*").collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        n_words, hit, names = by_hand(TEXTS[row.doc_id])
        assert (row.n_words, row.n_hit, row["items"]) == (n_words, len(hit), names)
        assert {i for s in row.spans for i in range(s["first"], s["end"])} == hit


def test_marked_words_are_cut(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    texts = ["Say: ONE, two three  four! And go on with é.", "one two three four five", "one two three", None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.clean for r in contamination.decontaminate(docs, items, ["doc_id"], longest=4).collect()}
    assert found == {0: "Say: ! And go on with é.", 1: None, 2: "one two three", 3: None, 4: ""} | {3: found[3]}
    assert not found[3]


def test_empty_tables(tables):
    docs, items = tables
    assert contamination.find_items(docs.limit(0), items, ["doc_id"]).isEmpty()
    assert contamination.find_items(docs, items.limit(0), ["doc_id"]).where("__found.n_hit > 0").isEmpty()
