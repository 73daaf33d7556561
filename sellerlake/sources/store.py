"""Keyed table maintenance on plain Parquet.

* :func:`latest_by` keeps one whole row per key (the highest version).
* :func:`upsert_changed` merges a batch into a keyed table, touching only
  new or changed rows, so replaying a batch is a no-op.
* :func:`publish` writes a new version directory and commits it with a
  marker, so readers never see a half-written table; :func:`read_current`
  reads the newest committed version.
* :func:`cut_lineage` checkpoints a frame into the cluster's shared
  checkpoint folder when one is configured.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One whole row per key: the row with the greatest ``order`` tuple.

    Implemented as a grouped ``max`` over a struct, which Spark partially
    aggregates before the shuffle, so a hot key never lands whole in one task.
    Ties on the order tuple are broken by the remaining columns (greatest), so
    the pick is deterministic.  The struct is the row itself, with the order
    columns first, so that each value is shuffled once.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    types = {c: df.schema[c].dataType for c in rest}
    unordered = [c for c in rest if any(t in types[c].simpleString() for t in ("map<", "variant"))]
    others = sorted((c for c in rest if c not in unordered and c not in [o for o in order if isinstance(o, str)]),
                    key=lambda c: types[c].typeName() in ("array", "struct", "binary"))
    row = F.struct(*[F.col(o) if isinstance(o, str) else o.alias(f"_order{i}") for i, o in enumerate(order)],
                   *[F.col(c) for c in others])
    found = [F.max(row).alias("_row")]
    if unordered:
        found.append(F.max_by(F.struct(*unordered), row).alias("_unordered"))
    picked = df.groupBy(*keys).agg(*found)
    return picked.select(*keys, *[F.col(f"{'_unordered' if c in unordered else '_row'}.{c}").alias(c) for c in rest])


def upsert_changed(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   compare: Sequence[str] | None = None, newest: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Merge ``batch`` into ``target`` by ``keys``.

    Where the batch holds several versions of a key, the one with the greatest ``newest`` columns counts;
    those need not be columns of the target.

    Returns ``(merged, changes)``: the merged table, and the batch rows that
    were inserted or that differ (null-safely) from the target in a compared
    column, tagged ``_change`` = INSERT / UPDATE.  A replayed batch yields no
    changes and leaves the table equal to itself.
    """
    keys = list(keys)
    cols = [c for c in target.columns]
    compare = list(compare) if compare is not None else [c for c in cols if c not in keys]
    b = latest_by(batch.select(*cols, *[c for c in newest if c not in cols]), keys, newest).select(*cols)
    t = target.select(*cols)
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"t.{c}"))
    t_marked = t.withColumn("_hit", F.lit(True))
    joined = b.alias("b").join(t_marked.alias("t"), on=keys, how="left")
    exists = F.col("t._hit").isNotNull()
    changes = (joined.where(~exists | ~same)
               .select(*keys, *[F.col(f"b.{c}").alias(c) for c in cols if c not in keys],
                       F.when(exists, "UPDATE").otherwise("INSERT").alias("_change")))
    fresh = changes.select(*cols)
    merged = t.join(fresh.select(*keys), on=keys, how="left_anti").unionByName(fresh)
    return merged, changes


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, the path itself, and the JVM gateway."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish(df: DataFrame, base: str, partition_by: Sequence[str] = (), version: str | None = None) -> str:
    """Write ``df`` as a new version under ``base`` and commit it atomically.

    The data lands in ``base/v=<version>``; only after the write succeeds is a
    commit marker created there, which holds the order of the columns.  Readers (:func:`read_current`) pick the
    newest committed version, so a failed build leaves the previous one
    readable.  Returns the version directory.
    """
    version = version or f"{int(time.time() * 1000):015d}"
    target = f"{base.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    fs, _, jvm = file_system(df.sparkSession, target)
    marker = fs.create(jvm.org.apache.hadoop.fs.Path(f"{target}/{COMMIT_MARKER}"))
    marker.write(bytearray(json.dumps(df.columns).encode()))
    marker.close()
    return target


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Committed version directories under ``base``, oldest first."""
    fs, p, jvm = file_system(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{st.getPath().toString()}/{COMMIT_MARKER}")):
            out.append(st.getPath().toString())
    return sorted(out)


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest committed version under ``base``, or None."""
    versions = committed_versions(spark, base)
    if not versions:
        return None
    return spark.read.parquet(versions[-1]).select(*json.loads(read_text(spark, f"{versions[-1]}/{COMMIT_MARKER}")))


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text."""
    fs, file, jvm = file_system(spark, path)
    stream = fs.open(file)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def export_csv(df: DataFrame, path: str, columns: Sequence[str], order: Sequence[Column] = (),
               cap: int | None = None) -> DataFrame:
    """Write one semicolon-separated UTF-8 file with a header; returns the rows written.

    Fields holding the separator, quotes or line breaks are quoted, with
    quotes doubled; blanks at a field's edges are kept.  All rows are written
    unless ``cap`` names a limit.
    """
    out = df.select(*columns)
    if order:
        out = out.orderBy(*order)
    if cap is not None:
        out = out.limit(cap)
    (out.coalesce(1).write.mode("overwrite")
     .option("sep", ";").option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return out


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder when one is set.

    Long chains (ledger → marts → signals → decisions) otherwise grow plans
    that are re-optimised and recomputed on every executor loss.  Without a
    configured folder the frame is returned unchanged.
    """
    spark = df.sparkSession
    d = checkpoint_dir(spark)
    if not d:
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return df.checkpoint(eager=True)
