"""Preparation of text corpora for language-model training, as Spark jobs.

One module per step: packing, subword encoding, exact and near duplicates, repeated passages, main
text of web pages, toxicity, quality, host rules and web archives.  Each operator takes and returns
DataFrames; :mod:`sellerlake.llm.jobs` applies them to a folder of tables.
"""
