"""Restartable Structured Streaming jobs built from the shared operators.

Each job keeps its progress and state in one checkpoint folder and writes
through idempotent sinks, so a stop at any moment, even between a table write
and the commit of its progress, is repaired by replaying the batch.
"""
