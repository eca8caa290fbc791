"""Structured Streaming jobs.

Each job reads a replayable file source, keeps its progress in its own checkpoint folder and
writes through Spark's file sink (or an idempotent per-batch write), so a stop and restart at any
point neither loses nor repeats output. The transformations are the same functions as the batch
jobs; only the reading, the watermark and the sink differ.
"""
