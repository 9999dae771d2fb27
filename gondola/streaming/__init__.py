"""Structured Streaming jobs over landing feed lines and request logs.

Every job takes a checkpoint location; a restarted query resumes from it
without losing or repeating input.  Sinks are either Spark's exactly-once
file sink (append-only tables) or ``foreachBatch`` writers that are
idempotent per batch id (a replayed batch rewrites the same partition).
"""
