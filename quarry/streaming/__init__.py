"""Structured Streaming jobs: sales and customer changes as they arrive, and landed feed files.

Every query keeps its progress (and state, where it has any) in a checkpoint
folder, so a stopped query restarts where it left off. Sinks are exactly-once:
the file sink's commit log, or per-batch output folders that a replayed batch
overwrites with the same rows.
"""
