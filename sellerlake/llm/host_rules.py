"""Quality rules for documents and for the hosts they come from.

A document fails on its own when it is too short or repeats itself too much.  Hosts are judged by
how many of their documents fail: each host's rate is shrunk towards that of all hosts by a beta
prior fitted to them, so a host with few documents isn't condemned by one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlake.llm.shared import stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text: str | None, window: int = 5) -> tuple[int, int, int, int, int]:
    """The document's :data:`COUNTS`.  Words are runs of bytes other than ASCII white space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    joined = b"".join(words)
    chars = len(joined) - len(joined.translate(None, bytes(range(0x80)) + bytes(range(0xC0, 0x100))))
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated = 0
    if len(words) > window:
        ids: dict[bytes, int] = {}
        code = np.array([ids.setdefault(w, len(ids)) for w in words])
        name = code[:len(code) - window + 1]
        for k in range(1, window):  # windows get equal numbers exactly when all their words are equal
            _, name = np.unique(name * len(ids) + code[k:len(code) - window + 1 + k], return_inverse=True)
        twice = np.bincount(name)[name] > 1
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, np.flatnonzero(twice), 1)
        np.add.at(covered, np.flatnonzero(twice) + window, -1)
        repeated = int((np.cumsum(covered) > 0).sum())
    return len(words), chars, len(data) - len(data.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)), repeated


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with :data:`COUNTS` and ``base_failed``."""
    chosen = docs.select(*keep, F.col(text).alias("__text"))
    schema = T.StructType([*chosen.schema.fields[:-1], *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = pd.DataFrame([counts(t) for t in part.pop("__text")], columns=COUNTS, index=part.index, dtype="int64")
            yield pd.concat([part, found], axis=1)

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return chosen.mapInPandas(run, schema).withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, host: str, reject_above: float = 0.5) -> DataFrame:
    """Per host: documents, failures, ``host_rate`` after shrinkage and ``host_kept``.

    The prior is fitted by moments to the hosts' rates: the less hosts differ beyond chance, the
    more each is drawn to the common rate.  A null host is one host of its own.
    """
    hosts = measured.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("failed").alias("f"), F.sum("n").alias("d"), F.count("*").alias("k"), F.sum(F.col("n").cast("double") ** 2).alias("n2"),
                      F.sum(F.col("n") * rate * rate).alias("s2"))
    mean = (F.col("f") + 0.5) / (F.col("d") + 1)
    #: Variance of the rates between hosts, less what chance alone gives, by the weighted ANOVA estimate.
    spread = F.greatest(F.lit(0.0), F.col("s2") - F.col("f") * F.col("f") / F.col("d") - (F.col("k") - 1) * mean * (1 - mean))
    between = F.greatest(F.lit(1e-4), F.try_divide(spread, F.col("d") - F.col("n2") / F.col("d")))
    prior = total.select(mean.alias("mean"), F.greatest(F.lit(2.0), F.coalesce(mean * (1 - mean) / between - 1, F.lit(2.0))).alias("weight"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.join(F.broadcast(prior)).select(host, "n", "failed", shrunk.alias("host_rate"), (shrunk <= reject_above).alias("host_kept"))


def apply_rules(docs: DataFrame, keep: list[str], host: str = "source", text: str = "text", reject_above: float = 0.5) -> DataFrame:
    """Every document's counts, ``base_failed``, its host's rate and ``kept``.

    A document is kept if it passes by itself and its host isn't rejected.  Null texts have no
    words and fail; an empty table gives no rows.  Of the ``keep`` columns, those named like a result are replaced by it.
    """
    results = {*COUNTS, "base_failed", "host_rate", "host_kept", "kept"}
    keep = [c for c in keep if c not in results]
    measured = stored(measure(docs, [*dict.fromkeys([*keep, host])], text), "measured")
    verdicts = host_verdicts(measured, host, reject_above).select(F.col(host).alias("__host"), "host_rate", "host_kept")
    joined = measured.join(verdicts, measured[host].eqNullSafe(verdicts["__host"]), "left").drop("__host")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
