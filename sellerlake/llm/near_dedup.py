"""Near duplicates: a multi-index Hamming join of b-bit minwise signatures, confirmed on full sets.

A signature has 60 components of 16 bits in 12 chunks of five.  Two signatures that differ in at
most 23 components have, by the pigeonhole principle, a chunk with at most one difference.  Each
document therefore files every chunk five times, leaving out one component at a time, and such
pairs surely meet under a common key.  At a similarity of 0.8, 12 components differ on average.

Under a key, documents aren't all paired with each other.  First each is compared with one other, the
pivot: the one that meets most documents under the keys they share and has the fewest shingles of its
own, hence the likely original of edited copies.  Documents that still meet some of another component
are then paired by their rarest shingles, which finds every pair that is similar enough.  Few others
are compared where the original is among the documents; without it, their number grows faster than
the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.components import components
from sellerlake.llm.shared import discard, stored

CHUNKS, PER_CHUNK = 12, 5
_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 1 << 63, CHUNKS * PER_CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(1, 1 << 63, CHUNKS * PER_CHUNK, dtype=np.uint64)
SALTS = _random.integers(1, 1 << 63, (CHUNKS, PER_CHUNK), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit names of the text's word sequences of length ``width``.

    A-Z count as lower case.  Fewer words make one sequence; no words make none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    out = names[:count]
    for k in range(1, width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + names[k:k + count])
    return np.unique(out)


def signature_keys(names: np.ndarray) -> np.ndarray:
    """The document's 60 keys: for each chunk, its components without one of them."""
    lowest = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for part in np.array_split(names, len(names) // 4096 + 1):
        lowest = np.minimum(lowest, (part[None, :] * FACTORS[:, None] + SHIFTS[:, None]).min(axis=1))
    chunks = (lowest >> np.uint64(16) & np.uint64(0xFFFF)).reshape(CHUNKS, PER_CHUNK)
    keys = np.empty((CHUNKS, PER_CHUNK), np.uint64)
    for out in range(PER_CHUNK):
        key = np.zeros(CHUNKS, np.uint64)
        for k in range(PER_CHUNK):
            if k != out:
                key = key << np.uint64(16) | chunks[:, k]
        keys[:, out] = key
    return mixed(keys ^ SALTS).ravel().view(np.int64)


def signatures(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (a digest of the set) and ``keys`` for every document."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for t in part["text"]:
                names = shingles(t, width)
                rows.append((len(names), xxhash.xxh3_128_digest(names.tobytes()), signature_keys(names) if len(names) else np.zeros(0, np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "same", "keys"], index=part.index)
            yield pd.concat([part[["id"]], out], axis=1)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(run, "id long, n_shingles long, same binary, keys array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id`` and the full ``set`` of each row's ``text``."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 500):
                some = part.iloc[at:at + 500]
                yield pd.DataFrame({"id": some["id"], "set": [shingles(t, width).view(np.int64) for t in some["text"]]})

    return docs.mapInPandas(run, "id long, set array<long>")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of ids ``(a, b)`` with the sizes of their sets' intersection (``both``) and union (``either``).

    An id that is ``b`` in many pairs has its set copied, so that no task gets all of them.
    """
    crowds = pairs.groupBy("b").agg((F.count("*") / 1000).cast("int").alias("last"))
    left = pairs.join(crowds, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("last") + 1).cast("int").alias("part"))
    left = left.join(sets.toDF("a", "set_a"), "a")
    right = sets.toDF("b", "set_b").join(crowds, "b").select("b", "set_b", F.explode(F.sequence(F.lit(0), "last")).alias("part"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    sized = left.join(right, ["b", "part"]).select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sum"))
    return sized.select("a", "b", "both", (F.col("sum") - F.col("both")).alias("either"))


def lone_shingles(sets: DataFrame) -> DataFrame:
    """``id`` and ``lone``, how many of its shingles no other set has; ids without any are left out."""
    held = sets.select("id", F.explode("set").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("held"))
    return held.where("held = 1").groupBy("id").agg(F.count("*").alias("lone"))


def pivot_pairs(met: DataFrame, sets: DataFrame) -> DataFrame:
    """At most one pair ``(a, b)`` for each id of ``met`` (``key``, ``id`` and ``n``, the key's rows).

    Of the ids under a key, the pivot is that with the most rows under all its keys and then the fewest
    shingles of its own, which edits leave behind; of the pivots of an id's keys, ``b`` is again the
    first by that order.
    """
    near = met.groupBy("id").agg(F.sum("n").alias("near")).join(lone_shingles(sets), "id", "left")
    ranked = met.join(near.select("id", "near", (-F.coalesce("lone", F.lit(0))).alias("plain")), "id")
    pivots = ranked.groupBy("key").agg(F.max(F.struct("near", "plain", "id")).alias("pivot"))
    others = met.join(pivots, "key").where("id != pivot.id")
    return others.groupBy(F.col("id").alias("a")).agg(F.max("pivot").alias("pivot")).select("a", F.col("pivot.id").alias("b"))


def still_apart(met: DataFrame, found: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the ids that meet another component under some key."""
    placed = met.join(found, "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("component"))
    mixed_keys = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return placed.join(mixed_keys, "key", "left_semi").select("id", "component").distinct()


def rare_pairs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``apart`` in different components, with all that are similar enough among them.

    Each set is put in order, shingles that few of the sets hold first.  Two sets of n and m shingles
    with a similarity of p have at least (n + m) * p / (1 + p) in common, so the first that they share must have as
    many places from itself to the end, in both.  Only the first n - n * p + 1 places can meet that.
    Shingles of one set alone take up places without making pairs.
    """
    rows = sets.join(apart, "id").select("id", "component", F.size("set").alias("n"), F.explode("set").alias("shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    ordered = rows.join(held, "shingle").groupBy("id", "component", "n").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("order"))
    places = F.expr(f"greatest(0, size(order) - cast(ceil(n * {percent} / 100) as int) + 1)")
    listed = ordered.select("id", "component", "n", F.size("order").alias("common"), F.posexplode(F.slice("order", F.lit(1), places)).alias("at", "s"))
    listed = stored(listed.select("id", "component", "n", (F.col("common") - F.col("at")).alias("left"), "s.shingle"), "rare")
    other = listed.toDF("b", "component_b", "n_b", "left_b", "shingle")
    enough = f"component < component_b and (100 + {percent}) * least(left, left_b) >= {percent} * (n + n_b)"
    pairs = stored(listed.withColumnRenamed("id", "a").join(other, "shingle").where(enough).select("a", "b").distinct(), "pairs")
    discard(listed)
    return pairs


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if at least ``percent`` of the shingles that either has are in both.  A
    component is named by its smallest id, and that document is kept.  Texts without words (null
    ones too) have no links; rows with a null id stand alone; repeated rows share one verdict.
    """
    signed = stored(signatures(docs, doc_id, text, width), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")
    classes = usable.groupBy("same", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    copies = usable.join(classes.where("rows > 1"), ["same", "n_shingles"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    copies = stored(copies.where("a != b").distinct(), "copies")
    filed = usable.join(copies.select(F.col("a").alias("id")), "id", "left_anti").select("id", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("n")).where("least < most")
    met = stored(filed.join(shared.select("key", "n"), "key"), "met")

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sets = shingle_sets(texts.join(met.select("id").distinct(), "id", "left_semi"), width)
    sets = stored(sets.dropDuplicates(["id"]), "sets")
    linked = F.expr(f"100 * both >= {percent} * either")
    pairs = stored(pivot_pairs(met, sets), "pairs")
    matched = stored(compared(pairs, sets).where(linked).select("a", "b"), "matched")
    apart = stored(still_apart(met, components(matched)), "apart")
    discard(pairs, met)
    pairs = rare_pairs(apart, sets, percent)
    links = stored(compared(pairs, sets).where(linked).select("a", "b").unionByName(matched).unionByName(copies), "matched")
    discard(pairs, apart, sets, matched, copies)
    found = components(links)
    discard(links)
    own = signed.select("id", "n_shingles").join(found, "id", "left")
    component = F.coalesce("component_id", "id")
    return own.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
