"""Structured Streaming jobs over landing folders of raw rows.

Each job reads a landing folder as a file stream with the table's declared
schema and keeps its progress in a checkpoint folder, so a stopped or failed
job restarts where it left off. Sinks are idempotent per micro-batch.
"""
