"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary documents.

Both models discount what they have seen and give the rest to the next lower order: from word pairs
to words (by how many different words they follow), and from there to counts that both share.  Every
word and pair of the labelled texts stays in the model, which is a table and grows with them.

Toxic texts are mostly ordinary words too.  A text's score is therefore its log-likelihood ratio per
word as a mixture, in which any word may come from the toxic model, against the ordinary model
alone.  It is calibrated on documents that the models haven't counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.near_dedup import mixed
from sellerlake.llm.passages import A, lists, table
from sellerlake.llm.shared import dealt_out, discard, stored

DISCOUNT = 0.75
#: The share of words in a toxic text that come from the toxic model.
SHARE = 1e-3
#: A pair counts half as itself and half as its word at this likelihood-ratio statistic of its counts.
EVIDENCE = 50.0
#: Ratios below this are alike.
LEAST = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """``weight`` by ``name`` of a word or pair, that of an unknown word, and the calibration of their mean.

    Weights of words are relative to an unknown word, and weights of pairs to their second word.
    """

    weights: DataFrame
    unknown: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0


def spread(ratio):
    """Ratios on a scale on which one strong word in a long text still counts."""
    return np.log(LEAST + np.maximum(ratio, 0))


def evidence(k0: Column, k1: Column, n0: int, n1: int) -> Column:
    """Twice the log-likelihood ratio of unequal to equal rates of an entry in both kinds of text."""
    part = lambda k, n: k * F.log(F.greatest(k, F.lit(1e-9)) * (n0 + n1) / ((k0 + k1) * n))
    return F.greatest(2 * (part(k0, n0) + part(k1, n1)), F.lit(0.0))


#: Portions in which pairs are counted, in which each of these is weighed, and in which texts are scored.  The disk
#: needed for shuffles shrinks with their number.
COUNTED, WEIGHED, SCORED = 3, 2, 8


def weight(ratio: Column) -> Column:
    """What a word with this log-likelihood ratio adds to that of the mixture."""
    return F.log1p(SHARE * F.expm1(ratio))


def word_names(text: str) -> Column:
    """The 64-bit names of a text's words, in order."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")), lambda w: F.xxhash64(w))


def sequences(batches: Iterator[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, ...]]:
    """``key``, text, number of words, previous word, word and pair of each word, for about ``limit`` words at once."""
    for whole in batches:
        sizes = pc.fill_null(pc.list_value_length(whole.column("words")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        edges = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        for start, end in zip(edges, edges[1:]):
            batch = whole.slice(start, end - start)
            words, sizes = lists(batch.column("words"))
            words, doc = words.astype(np.int64).view(np.uint64), np.repeat(np.arange(len(sizes)), sizes)
            before = np.concatenate([words[:0], np.zeros(1, np.uint64), words[:-1]])[:len(words)]
            before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
            yield batch.column("key").to_numpy(zero_copy_only=False)[doc], doc, sizes[doc], before, words, mixed(before * A + words)


def pairs_of(batches: Iterator[pa.RecordBatch], portion: int) -> Iterator[pa.RecordBatch]:
    """How often each word pair stands in texts of either ``key``, 0 or 1, for a portion of the first words."""
    for key, _, _, before, words, pairs in sequences(batches):
        chosen = before % np.uint64(COUNTED) == portion
        for c in (0, 1):
            own = np.flatnonzero(chosen & (key == c))
            names, first, counts = np.unique(pairs[own], return_index=True, return_counts=True)
            n = [counts.astype(np.int64) * (c == k) for k in (0, 1)]
            yield table({"name": names, "before": before[own[first]], "word": words[own[first]], "n0": n[0], "n1": n[1]})


def names_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words and word pairs, with their ``share`` of the text's words."""
    for key, doc, size, _, words, pairs in sequences(batches):
        for names in (words, pairs):
            order = np.lexsort((names, doc))
            fresh = np.flatnonzero(np.append(True, (np.diff(names[order]) != 0) | (np.diff(doc[order]) != 0))[:len(order)])
            at = order[fresh]
            yield table({"key": key[at], "name": names[at], "share": (np.diff(fresh, append=len(order)) / size[at]).astype(np.float32)})


def log_ratios(rows: DataFrame) -> tuple[DataFrame, float]:
    """Weights of all words and pairs in ``rows`` of ``text`` and ``toxic`` (0 or 1), and that of an unknown word."""
    texts = rows.select(F.col("toxic").cast("long").alias("key"), word_names("text").alias("words"))
    counts = []
    for portion in range(COUNTED):
        some = texts.mapInArrow(partial(pairs_of, portion=portion), "name long, before long, word long, n0 long, n1 long")
        counts.append(stored(some.groupBy("name", "before", "word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "pairs"))
    pairs = reduce(DataFrame.unionByName, counts)

    both = lambda make: [make(c).alias(f"k{c}") for c in (0, 1)]
    counted = words = stored(pairs.groupBy("word").agg(*both(lambda c: F.sum((F.col(f"n{c}") > 0).cast("long")))), "words")
    total = words.agg(*both(lambda c: F.sum(f"k{c}")), *(F.sum((F.col(f"k{c}") > 0).cast("long")).alias(f"v{c}") for c in (0, 1)), F.count("*").alias("v")).first()
    if not total.k0 or not total.k1:
        return words.select(F.col("word").alias("name"), F.lit(0.0).alias("weight")).limit(0), 0.0
    shared = (F.col("k0") + F.col("k1") + 0.5) / (total.k0 + total.k1 + 0.5 * total.v)
    own = [F.greatest(F.col(f"k{c}") - DISCOUNT, F.lit(0.0)) / total[f"k{c}"] + DISCOUNT * total[f"v{c}"] / total[f"k{c}"] * shared for c in (0, 1)]
    words = words.select("word", own[0].alias("p0"), own[1].alias("p1"))
    ratio = F.log(F.col("p1") / F.col("p0"))
    unknown = float(np.log1p(SHARE * (total.v1 * total.k0 / (total.k1 * total.v0) - 1)))

    totals = lambda some: some.groupBy("before").agg(*(F.sum(f"n{c}").alias(f"t{c}") for c in (0, 1)), *(F.sum((F.col(f"n{c}") > 0).cast("long")).alias(f"d{c}") for c in (0, 1)))
    sizes = pairs.agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).first()
    each = [F.when(F.col(f"t{c}") > 0, (F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"d{c}") * F.col(f"p{c}")) / F.greatest(F.col(f"t{c}"), F.lit(1)))
            .otherwise(F.col(f"p{c}")) for c in (0, 1)]
    sure = evidence(F.col("n0"), F.col("n1"), sizes.n0, sizes.n1)
    double = ratio + (F.log(each[1] / each[0]) - ratio) * sure / (sure + EVIDENCE)
    parts = [stored(words.select(F.col("word").alias("name"), (weight(ratio) - unknown).cast("float").alias("weight")), "weights")]
    for count in counts:  # all pairs with the same first word are in one of them
        for portion in range(WEIGHED):
            some = count.where(F.pmod(F.xxhash64("before"), F.lit(WEIGHED)) == portion)
            some = some.join(totals(some), "before").join(words, "word")
            parts.append(stored(some.select("name", (weight(double) - weight(ratio)).cast("float").alias("weight")), "weights"))
        discard(count)
    discard(counted)
    weights = dealt_out(reduce(DataFrame.unionByName, parts), "name", "weights")
    discard(*parts)
    return weights, unknown


def ratios(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str, portions: int = 1) -> DataFrame:
    """The ``keep`` columns and ``ratio`` of each whole text; 0 without words.

    Joining the weights takes several times the texts' size in shuffle files, so the texts can be taken
    in ``portions``, one after the other.
    """
    key = F.xxhash64(*keep, text)
    # Shares of a text's words add up to 1, and so do those of its pairs; equal rows add up together.
    mean = 2 * F.sum(F.col("share") * F.coalesce("weight", F.lit(0.0))) / F.sum("share") + model.unknown
    found = []
    for portion in range(portions):
        chosen = docs.where(F.pmod(key, F.lit(portions)) == portion) if portions > 1 else docs
        names = chosen.select(key.alias("key"), word_names(text).alias("words")).mapInArrow(names_of, "key long, name long, share float")
        rated = names.join(model.weights, "name", "left").groupBy(F.col("key").alias("__key")).agg(mean.alias("ratio"))
        found.append(stored(rated, "ratios") if portions > 1 else rated)
    own = docs.select(*keep, key.alias("__key"))
    return own.join(reduce(DataFrame.unionByName, found), "__key", "left").select(*keep, F.coalesce("ratio", F.lit(0.0)).alias("ratio"))


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic model, by Newton's method with a slight ridge."""
    both, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-both @ w))
        w += np.linalg.solve((both * (p * (1 - p))[:, None]).T @ both + 1e-2 * np.eye(2), both.T @ (y - p) - 1e-2 * w)
    return float(max(w[0], 0.0)), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 20_000) -> ToxicityModel:
    """Calibrate on an eighth of the labelled documents, at most ``sample``, and count all others.

    Without labels of both kinds the model has no entries and scores everything alike.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("toxic")).where("toxic in (0, 1) and id is not null").dropDuplicates(["id"])
    known = stored(known, "labelled")  # with its size known, Spark needn't shuffle the texts to join a small one
    aside = known.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(min(sample, known.count() // 8))
    plain = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    model = ToxicityModel(*log_ratios(plain.join(known.join(F.broadcast(aside), "id", "left_anti"), "id")))
    # Stored, so that the shuffle files of this join with all weights are gone before texts are scored.
    rated = stored(ratios(plain.join(F.broadcast(aside), "id"), model, ["toxic"], "text"), "rated")
    rows = rated.toPandas()
    discard(rated)
    if rows["toxic"].nunique() < 2:
        return model
    slope, intercept = calibrate(spread(rows["ratio"].to_numpy()), rows["toxic"].to_numpy(float))
    return replace(model, slope=slope, intercept=intercept)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``score`` from 0 to 1; null and empty texts count as having no toxic word."""
    scaled = model.slope * F.log(LEAST + F.greatest(F.col("ratio"), F.lit(0.0))) + model.intercept
    return ratios(docs, model, keep, text, SCORED).select(*keep, (1 / (1 + F.exp(-scaled))).alias("score"))
