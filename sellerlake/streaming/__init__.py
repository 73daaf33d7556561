"""Incremental jobs on Structured Streaming.

Landings are read as file streams with explicit schemas.  Each micro-batch
is merged by key into a versioned Parquet table (see
:func:`sellerlake.sources.store.publish`), so late rows are kept, replayed
rows change nothing, and a restart from the checkpoint neither loses nor
repeats a batch.
"""
