"""Structured Streaming versions of ingest, player_days and the daily aggregates.

Each stream reads a table folder with its declared schema, keeps its progress
in a checkpoint folder and writes results that a restart can neither lose nor
double: per-batch outputs are replaced by batch id, merges go through a
durable staging copy, and aggregates store summaries per batch that readers
add up.
"""
