"""Structured Streaming: sinks, stateful operators and query runners.

Every sink here is idempotent by batch id, so a trigger replayed after a
failure or a restart from the checkpoint rewrites exactly what it wrote the
first time.
"""
