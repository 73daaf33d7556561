"""Removal of passages that repeat across documents, by names of growing length.

Byte strings are named by 64-bit hashes, which double in length as in prefix doubling, instead of by
their rank among all sorted strings.  Only sampled positions are compared across documents, since
sorting all of them would shuffle many times the text.  A position leaves once its string is unique:

1. *Seeds* of 25 bytes.  Each document offers only the seeds whose hash is lowest in some 50-byte
   window, so every shared 50-byte string still shares a seed at the same place in it.
2. *Surroundings*: the up to 75 bytes that all windows round a shared seed span.  If a smaller id
   has the same, all of them are repeated; this settles the inside of long passages.
3. *Halves*: where surroundings differ, the seed with the 12 bytes before or the 13 after it, one of
   which every window round it has.
4. *Windows* of 50 bytes, as pairs of 25-byte names 25 bytes apart, round the halves that are
   shared: at the ends of passages and next to edits.

Strings are told apart by 64-bit names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlake.llm.bpe import slices
from sellerlake.llm.near_dedup import mixed
from sellerlake.llm.shared import discard, stored

SEED = 25
WINDOW = 2 * SEED
BEFORE = SEED // 2
LETTERS = np.random.default_rng(25).integers(1, 1 << 63, 256, dtype=np.uint64)
A, B, C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def names(data: np.ndarray) -> np.ndarray:
    """The name of the :data:`SEED` bytes from each position, from names of 1, 2, 4, 8 and 16 bytes."""
    out, length = LETTERS[data], 1
    while 2 * length <= SEED:
        out, length = mixed(out[:-length] * A + out[length:]), 2 * length
    return mixed(out[:length - SEED] * B + out[SEED - length:])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    length = 1
    while 2 * length <= width:
        values, length = np.minimum(values[:-length], values[length:]), 2 * length
    return np.minimum(values[:length - width], values[width - length:]) if length < width else values


class Texts:
    """The bytes of a batch's texts one after the other, with the names of their seeds."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        self.sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        self.begins = self.ends - self.sizes
        self.data = np.frombuffer(b"".join(texts.to_pylist()) + bytes(2 * WINDOW), np.uint8)
        self.names = names(self.data)

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Position in ``data`` and document of each seed on offer."""
        last = np.repeat(self.ends, self.sizes) - WINDOW
        inside = np.arange(len(last)) <= last  # where a whole window starts
        if not inside.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        least = np.where(inside, lowest(self.names, SEED + 1)[:len(inside)], np.uint64(0))
        highest = ~lowest(~np.concatenate([np.zeros(SEED, np.uint64), least]), SEED + 1)
        at = np.flatnonzero((highest == self.names[:len(highest)]) & (highest > 0))
        return at, np.searchsorted(self.ends, at, side="right")

    def surroundings(self, at: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The name of all that windows round these seeds span, and of the seed's place in it."""
        start, end = np.maximum(self.begins[doc], at - SEED), np.minimum(self.ends[doc], at + WINDOW)
        place = ((at - start) << 8 | (end - start)).astype(np.uint64)
        return mixed(mixed(mixed(self.names[start] * A + self.names[start + SEED]) * B + self.names[end - SEED]) * C + place)

    def halves(self, at: np.ndarray, doc: np.ndarray) -> list[np.ndarray]:
        """Names of the seed with 12 bytes before it and with 13 after it; 0 where the text is too short."""
        left = mixed(self.names[np.maximum(at - BEFORE, 0)] * B + self.names[at])
        right = mixed(self.names[at] * A + self.names[at + SEED - BEFORE])
        return [np.where(at - BEFORE >= self.begins[doc], left, np.uint64(0)), np.where(at + WINDOW - BEFORE <= self.ends[doc], right, np.uint64(0))]

    def windows(self, start: np.ndarray) -> np.ndarray:
        return mixed(self.names[start] * C + self.names[start + SEED])


def table(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for v in columns.values()], [*columns])


def seeds_of(batches: Iterator[pa.RecordBatch], places: bool) -> Iterator[pa.RecordBatch]:
    """Each document's seeds: with their places, or one row per seed and surroundings."""
    for whole in batches:
        for batch in slices(whole, "text", 1 << 20):
            texts = Texts(batch.column("text"))
            at, doc = texts.seeds()
            if places:
                ids = batch.column("id").to_numpy(zero_copy_only=False)
                yield table({"name": texts.names[at], "id": ids[doc], "at": (at - texts.begins[doc]).astype(np.int32)})
            else:
                both = np.stack([doc.astype(np.uint64), texts.names[at], texts.surroundings(at, doc)])
                order = np.lexsort(both)
                fresh = np.append(True, (np.diff(both[:, order], axis=1) != 0).any(axis=0))[:len(order)]
                yield table({"name": both[1, order[fresh]]})


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, concatenated, and their number per row."""
    return column.flatten().to_numpy(zero_copy_only=False), pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def surroundings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text", 1 << 20):
            texts, ids = Texts(batch.column("text")), batch.column("id").to_numpy(zero_copy_only=False)
            at, counts = lists(batch.column("at"))
            shared, _ = lists(batch.column("shared"))
            doc = np.repeat(np.arange(len(ids)), counts)
            place = at + texts.begins[doc]
            left, right = texts.halves(place, doc)
            yield table({"name": texts.surroundings(place, doc), "id": ids[doc], "at": at, "shared": shared, "left": left, "right": right})


def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text", 1 << 20):
            texts, ids = Texts(batch.column("text")), batch.column("id").to_numpy(zero_copy_only=False)
            (low, counts), (high, _) = lists(batch.column("low")), lists(batch.column("high"))
            doc = np.repeat(np.arange(len(ids)), counts)
            marks = np.zeros(len(texts.data) + 1, np.int64)
            low, high = np.maximum(low, 0) + texts.begins[doc], np.minimum(high + texts.begins[doc], texts.ends[doc] - WINDOW)
            np.add.at(marks, low[low <= high], 1)
            np.add.at(marks, high[low <= high] + 1, -1)
            start = np.flatnonzero(np.cumsum(marks) > 0)
            doc = np.searchsorted(texts.ends, start, side="right")
            yield table({"name": texts.windows(start), "id": ids[doc], "at": (start - texts.begins[doc]).astype(np.int32)})


def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated ``spans``, given as starts and ends."""
    for whole in batches:
        for batch in slices(whole, "text"):
            out = []
            starts, ends = batch.column("starts").to_pylist(), batch.column("ends").to_pylist()
            for text, a, b in zip(batch.column("text").to_pylist(), starts, ends):
                data = (text or "").encode("utf-8", "surrogatepass")
                if not a:
                    out.append((data, 0, 0))
                    continue
                marks = np.zeros(len(data) + 1, np.int64)
                np.add.at(marks, np.array(a), 1)
                np.add.at(marks, np.minimum(np.array(b), len(data)), -1)
                gone = np.cumsum(marks)[:-1] > 0
                out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            kept, removed, spans = zip(*out)
            columns = [c for c, n in zip(batch.columns, batch.schema.names) if n not in ("text", "starts", "ends")]
            names_ = [n for n in batch.schema.names if n not in ("text", "starts", "ends")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                             [*names_, "kept_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``kept_bytes``, ``n_removed`` and ``n_spans`` instead.

    Each byte goes that is covered by a 50-byte string which also starts in a document with a
    smaller id, judged on the whole input.  ``n_spans`` counts maximal removed runs.  What is left
    may begin or end inside a character.  Null texts count as empty; rows with a null id keep their
    text and cause no removal; rows that repeat an id don't affect each other.
    """
    plain = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    usable = plain.where("id is not null and length(text) > 12")  # 12 characters take 48 bytes at most

    seeds = usable.select("text").mapInArrow(lambda b: seeds_of(b, False), "name long")
    seeds = stored(seeds.groupBy("name").agg(F.count("*").alias("shared")).where("shared > 1"), "seeds")
    offered = usable.mapInArrow(lambda b: seeds_of(b, True), "name long, id long, at int")
    places = offered.join(seeds, "name").groupBy("id").agg(F.collect_list(F.struct("at", "shared")).alias("seeds"))
    places = stored(places.select("id", F.col("seeds.at").alias("at"), F.col("seeds.shared").alias("shared")), "places")

    spans = usable.join(places, "id").select("id", "text", "at", "shared").mapInArrow(surroundings_of, "name long, id long, at int, shared long, left long, right long")
    spans = stored(spans, "surroundings")
    discard(seeds, places)
    first = spans.select("name", "id").distinct().groupBy("name").agg(F.min("id").alias("first"), F.count("*").alias("same"))
    varied = (F.col("first") == F.col("id")) & (F.col("same") < F.col("shared"))
    settled = spans.join(first, "name").where((F.col("first") < F.col("id")) | varied)
    settled = stored(settled.select("id", "at", varied.alias("open"), *(F.when(varied, F.col(h)).alias(h) for h in ("left", "right"))), "settled")
    discard(spans)
    inner = settled.where("not open").select("id", F.greatest(F.lit(0), F.col("at") - SEED).alias("start"), (F.col("at") + WINDOW).alias("end"))

    sides = F.explode(F.array(F.struct(F.col("left").alias("name"), (F.col("at") - SEED).alias("low"), (F.col("at") - BEFORE).alias("high")),
                              F.struct(F.col("right").alias("name"), (F.col("at") - BEFORE).alias("low"), F.col("at").alias("high"))))
    halves = settled.where("open").select("id", sides.alias("side")).select("id", "side.*").where("name != 0")
    twice = halves.groupBy("name").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("name")
    ranges = halves.join(twice, "name").groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    ranges = stored(ranges.select("id", F.col("ranges.low").alias("low"), F.col("ranges.high").alias("high")), "ranges")
    windows = usable.join(ranges, "id").select("id", "text", "low", "high").mapInArrow(windows_of, "name long, id long, at int")
    windows = stored(windows, "windows")
    again = windows.groupBy("name").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("name", "first")
    outer = windows.join(again, "name").where("first < id").select("id", F.col("at").alias("start"), (F.col("at") + WINDOW).alias("end"))

    found = inner.unionByName(outer).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = stored(found.select(F.col("id").alias("__id"), F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")), "spans")
    discard(settled, ranges, windows)
    others = [c for c in docs.columns if c not in (text, "starts", "ends", "kept_bytes", "n_removed", "n_spans")]
    joined = docs.select(*others, F.col(text).alias("text")).join(found, F.col(doc_id) == F.col("__id"), "left").drop("__id")
    kept = [docs.schema[c] for c in others]
    return joined.mapInArrow(remaining, T.StructType([*kept, T.StructField("kept_bytes", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                                                      T.StructField("n_spans", T.LongType())]))
