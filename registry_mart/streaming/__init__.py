"""Structured Streaming jobs that ingest files as they arrive.

Each job stores its outputs and checkpoint in one directory and resumes from it with exactly-once
semantics. No job sets a watermark: registries receive records months late, and a watermark would
silently drop them. State is stored in RocksDB or Parquet, never on the heap.
"""
