"""Subword encoding and decoding of whole corpora.

Spark counts the corpus's words; the most frequent ones are encoded once and compiled into a
transducer (:mod:`sellerlake.llm.lexicon`), which every executor gets as a file and maps into
memory.  All other words go through the vocabulary's merges, so the ids are exact for any text.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlake.llm.bpe import BytePairs, slices
from sellerlake.llm.lexicon import Lexicon, compile_words


def frequent_words(docs: DataFrame, text: str, size: int) -> list[str]:
    """The ``size`` most frequent words of all texts, each with the space before it."""
    words = docs.select(F.explode(F.split(F.col(text), " ")).alias("word")).where("word != '' and length(word) <= 64")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [f" {r.word}" for r in top.select("word").collect()]


def encode(docs: DataFrame, vocabulary: str, keys: list[str], text: str = "text", lexicon_words: int = 50_000) -> DataFrame:
    """Encode every whole text and decode it again.

    ``vocabulary`` is the text of a byte-level tokenizer file.  Returns the ``keys`` columns, ``ids``
    (little-endian unsigned 32-bit) and ``decoded``.  Null texts count as empty and have no ids;
    special tokens written out in a text get their own id; repeated rows give repeated results.
    ``lexicon_words`` bounds the transducer, not what can be encoded.
    """
    spark = docs.sparkSession
    coder = BytePairs(vocabulary)
    words = [w for w in frequent_words(docs, text, lexicon_words) if not coder.any_special.search(w)]
    ids, lengths = coder.encode_words(words)
    ends = np.append(0, np.cumsum(lengths))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    made = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(made, compile_words({w.encode(): ids[a:b].tolist() for w, a, b in zip(words, ends[:-1], ends[1:])}))
    spark.sparkContext.addFile(made)  # Spark copies it to every executor, new ones included
    spec = spark.sparkContext.broadcast(vocabulary)
    chosen = docs.select(*keys, docs[text].alias("__text"))
    schema = T.StructType([*chosen.schema.fields[:-1], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BytePairs(spec.value, Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")))
        for whole in batches:
            for batch in slices(whole, "__text"):
                ids, counts = own.encode(batch.column(n))
                flat, ends = ids.astype("<u4").tobytes(), np.append(0, 4 * np.cumsum(counts)).tolist()
                yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array([flat[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                                                  pa.array(own.decode(ids, counts), pa.string())], schema.names)

    return chosen.mapInArrow(run, schema)
