"""Structured Streaming jobs over landing folders of dump, text and review files.

Each job reads files as they land (``sources``), applies the same DataFrame plan as its batch
query, and writes to a sink that survives restarts (``sinks``): running aggregates go to a log of
per-batch updates keyed by batch id, row streams to Spark's exactly-once file sink. Every job keeps
its progress and state in a checkpoint folder, so a stopped job started again with the same folders
continues where it stopped, without losing or repeating rows.
"""
