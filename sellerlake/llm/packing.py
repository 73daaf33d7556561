"""Packing of tokenized documents into training windows with minimum bin slack.

Every document becomes its ids and an end id.  Whole windows are cut from its front; the remainders
wait in a pool.  For each new window, a bitset over sums tells which totals the pool's lengths can
reach, and backtracking from the highest one gives how many remainders of each length to take.  The
window found is repeated for as long as the pool has those lengths.

Each task packs what it reads, so nothing is shuffled, and keeps only a pool of bounded size.  At
its end one last window may stay open: it is cut into lengths that are powers of two, which train in
batches of their own and so need no padding.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sellerlake.llm.bpe import BytePairs, slices

#: A pool holds this many remainders at most; it is packed down to the second number in between.
POOL, FLOOR = 4096, 512


def best_fill(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``capacity``.

    ``lengths`` maps a length to the pieces there are.  The longest piece is always taken, so that
    long ones don't pile up.  Bit ``s`` of a mask says that the sum ``s`` can be reached.
    """
    longest = max(lengths)
    take, room = defaultdict(int, {longest: 1}), capacity - longest
    full = (1 << room + 1) - 1
    masks, steps = [1], []
    for length in sorted(lengths, reverse=True):
        left = min(lengths[length] - (length == longest), room // length)
        count = 1
        while left > 0:  # counts 1, 2, 4, ... and a rest make up every number of pieces
            count = min(count, left)
            steps.append((length, count))
            masks.append((masks[-1] | masks[-1] << length * count) & full)
            left, count = left - count, count * 2
        if masks[-1] >> room:
            break
    total = masks[-1].bit_length() - 1
    for (length, count), before in zip(reversed(steps), reversed(masks[:-1])):
        if not before >> total & 1:
            take[length] += count
            total -= length * count
    return dict(take)


class Packer:
    """Turns documents into pieces of windows, in one task."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, deque] = defaultdict(deque)
        self.waiting = 0
        self.out: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for row, start, ids, total in pieces:
            self.out.append((row, start, ids, total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, row, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self.close([(row, start, ids[start:start + self.capacity], len(ids))])
        if whole < len(ids):
            self.pool[len(ids) - whole].append((row, whole, ids[whole:].copy(), len(ids)))
            self.waiting += 1
        if self.waiting >= POOL:
            self.pack(FLOOR)

    def pack(self, floor: int) -> None:
        while self.waiting > floor:
            counts = {n: len(q) for n, q in self.pool.items() if q}
            take = best_fill(counts, self.capacity)
            total = sum(n * k for n, k in take.items())
            if total < self.capacity and self.waiting > sum(take.values()):
                self.cut(take, self.capacity - total)
                continue
            if total < self.capacity:
                break
            for _ in range(min(counts[n] // k for n, k in take.items())):
                self.close([self.pool[n].popleft() for n, k in take.items() for _ in range(k)])
                self.waiting -= sum(take.values())

    def cut(self, take: dict[int, int], gap: int) -> None:
        """Close a window that no whole piece completes with the front of the shortest piece left."""
        pieces = [self.pool[n].popleft() for n, k in take.items() for _ in range(k)]
        shortest = min(n for n, q in self.pool.items() if len(q) and n > gap)
        row, start, ids, total = self.pool[shortest].popleft()
        self.pool[shortest - gap].append((row, start + gap, ids[gap:], total))
        self.close([*pieces, (row, start, ids[:gap], total)])
        self.waiting -= len(pieces)

    def finish(self) -> None:
        """Pack the whole pool; the rest, shorter than a window, goes to sequences of powers of two."""
        self.pack(0)
        rest = deque(q.popleft() for q in self.pool.values() for _ in range(len(q)))
        left = sum(len(p[2]) for p in rest)
        while left:
            room, pieces = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                row, start, ids, total = rest.popleft()
                pieces.append((row, start, ids[:room], total))
                if len(ids) > room:
                    rest.appendleft((row, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self.close(pieces)
        self.waiting = 0


def pack(docs: DataFrame, vocabulary: str, keys: list[str], text: str = "text", capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of windows of ``capacity`` ids that together hold every document once.

    ``vocabulary`` is the text of a tokenizer file.  Returns, per piece, the ``keys`` columns of its
    document, ``start`` (ids of the document before it), ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Null and empty texts are just
    the end id; repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    chosen = docs.select(*keys, docs[text].alias("__text"))
    schema = T.StructType([*chosen.schema.fields[:-1], T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(spec.value)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)

        def flush() -> pa.RecordBatch | None:
            out, packer.out = packer.out, []
            if not out:
                return None
            rows, start, ids, total, sequence, offset = zip(*out)
            held = [pa.array([r[k] for r in rows], types[k]) for k in range(n)]
            return pa.RecordBatch.from_arrays([*held, pa.array(start, pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()),
                                               pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], names)

        names = schema.names
        for whole in batches:
            types = [whole.schema.field(k).type for k in range(n)]
            for batch in slices(whole, "__text"):
                ids, counts = coder.encode(batch.column(n))
                rows = zip(*(batch.column(k).to_pylist() for k in range(n)))
                at = 0
                for row, count in zip(rows, counts.tolist()):
                    packer.add(row, np.append(ids[at:at + count], np.uint32(end_id)).astype("<u4"))
                    at += count
                if (full := flush()) is not None:
                    yield full
        packer.finish()
        if (full := flush()) is not None:
            yield full

    return chosen.mapInArrow(run, schema)
