"""Structured Streaming versions of the incremental jobs.

Extract files land in a folder as Parquet; each stream reads the folder with the raw schema,
applies the same column expressions as the batch cleaners, and keeps its progress (and any
aggregation state) in a checkpoint folder, so a stopped query resumes where it left off with no
rows lost or counted twice. No watermark is set: correction files land years late and must
still count.
"""
