"""Readers and writers: explicit-schema landings, uploads, keyed merges, mart publishing."""
