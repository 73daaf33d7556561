"""Importance resampling: draw the documents that look most like a target corpus, with chance in play.

Words and word sequences fall into buckets.  A bucket's gain tells how much more often the target uses
it than the corpus does; a document's weight is the mean gain of its features.  Weights get Gumbel
noise, so that the highest scores are a random draw that favours heavy documents.

The score that just makes it into the draw is found by a distributed quickselect: random pivot keys and
exact counts of what lies above each of them narrow the range, and only documents beyond that key are
sorted.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellerlake.llm.shared import stored

#: Pivots per round of the quickselect; the range then narrows about this many times.
PIVOTS = 15
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case; null has none."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(words, lambda w: w != "")


def feature_buckets(words: Column, longest: int, buckets: int) -> Column:
    """The bucket of every run of one to ``longest`` consecutive words, repeats included."""

    def bucket(feature: Column) -> Column:
        return (F.crc32(feature) % buckets).cast("int")

    def runs(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: bucket(F.array_join(F.slice(words, i, n), " ")))

    found = [F.transform(words, bucket), *(runs(n) for n in range(2, longest + 1))]
    return F.concat(*found) if longest > 1 else found[0]


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket: as many numbers as there are buckets, whatever the corpus."""
    counted = features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect()
    counts = np.zeros(buckets, np.int64)
    for row in counted:
        counts[row["bucket"]] = row["count"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of the smoothed ratio of both shares, per bucket, rounded down."""
    size, total, aimed = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (total + size) / ((s + 1) * (aimed + size)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def cut_key(keys: DataFrame, rank: int) -> tuple[int, int]:
    """The ``rank``-th of the composite keys ``(score, id)``: highest score first, then smallest id.

    ``keys`` is read several times, so it should be a stored table.  A round draws random pivots from
    the range that is left and counts the keys before and at each.  Repeated keys count repeatedly.
    """

    def before(score, own, key: tuple[int, int]) -> Column:
        return (score > key[0]) | ((score == key[0]) & (own < key[1]))

    score, own = F.col("score"), F.col("id")
    left, passed, turn = keys, 0, 0
    while True:
        drawn = left.orderBy(F.xxhash64("id", "score", F.lit(turn))).limit(PIVOTS).select("score", "id").distinct().collect()
        pivots = sorted(((r.score, r.id) for r in drawn), key=lambda k: (-k[0], k[1]))
        counts = left.agg(*[F.count_if(before(score, own, p)).alias(f"before{i}") for i, p in enumerate(pivots)],
                          *[F.count_if((score == p[0]) & (own == p[1])).alias(f"at{i}") for i, p in enumerate(pivots)]).first()
        ends = [(passed + counts[f"before{i}"], passed + counts[f"before{i}"] + counts[f"at{i}"]) for i in range(len(pivots))]
        for pivot, (start, end) in zip(pivots, ends):
            if start < rank <= end:
                return pivot
        above = [i for i, (_, end) in enumerate(ends) if end < rank]  # pivots that come before the key
        below = [i for i, (start, _) in enumerate(ends) if start >= rank]
        if above:
            last = pivots[above[-1]]
            left, passed = left.where(~before(score, own, last) & ~((score == last[0]) & (own == last[1]))), ends[above[-1]][1]
        if below:
            left = left.where(before(score, own, pivots[below[0]]))
        turn += 1


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the given order: sorted in ranges, then counted up range by range."""
    sorted_ = stored(rows.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("__place", 33)
    sizes = sorted_.groupBy(part.alias("__part")).count()  # one row per range
    earlier = F.sum("count").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__part", F.coalesce(earlier, F.lit(0)).alias("__start"))
    within = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    return sorted_.join(F.broadcast(starts), part == F.col("__part")).withColumn("rank", F.col("__start") + within + 1).drop("__place", "__part", "__start")


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like ``target`` preferred.

    Returns one row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which
    is null for those not drawn.  Ties go to the smaller id.  Texts that are null or have no words have
    weight 0 and are never drawn for a positive ``least_words``.  Rows without an id are scored but not drawn.  Of
    repeated rows each can be drawn; with equal ids and scores, it is undefined which gets the better rank.
    """
    words = word_list(F.col(text))
    found = docs.select(F.col(doc_id).cast("long").alias("id"), words.alias("words"))
    found = stored(found.select("id", F.size("words").alias("n_words"), feature_buckets(F.col("words"), longest, buckets).alias("features")), "features")
    aimed = target.select(feature_buckets(word_list(F.col(text)), longest, buckets).alias("features"))
    gain = F.lit(gains(bucket_counts(found, buckets), bucket_counts(aimed, buckets)))

    total = F.aggregate("features", F.lit(0).cast("long"), lambda sum_, bucket: sum_ + F.get(gain, bucket))
    size = F.size("features").cast("long")
    weight = F.when(size > 0, F.floor(total / size)).otherwise(F.lit(0)).cast("long")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296)))
    able = (F.col("n_words") >= least_words) & F.col("id").isNotNull()
    scored = stored(found.select("id", size.alias("n_features"), weight.alias("weight"), (weight + noise).alias("score"), able.alias("able")), "scored")

    keys = scored.where("able").select("score", "id")
    wanted = keys.count() * percent // 100
    none = F.lit(None).cast("long")
    names = [F.col("id").alias(doc_id), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*names, none.alias("rank"))
    score, own = cut_key(keys, wanted)
    drawn = F.col("able") & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("id") <= own)))
    winners = ranked(scored.where(drawn), [F.desc("score"), F.asc("id")])
    return winners.select(*names, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")).unionByName(
        scored.where(~drawn).select(*names, none.alias("rank")))
