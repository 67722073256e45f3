"""Incremental loads as Structured Streaming jobs.

Each job returns its configured writer, so the caller can either run it continuously or process
the available data and stop. Checkpoints are stored in the warehouse alongside their target tables.
"""
