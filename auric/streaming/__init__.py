"""Structured Streaming jobs over folders where raw CSV files land.

Every job keeps its progress in a checkpoint folder: restarting a stopped query resumes
after the last committed micro-batch, so no file is read twice or skipped.  Sinks are either
Spark's exactly-once file sink (appends) or ``foreachBatch`` writers that are idempotent per
batch id (a replayed batch rewrites the same rows).
"""
