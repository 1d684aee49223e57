"""Structured Streaming versions of the landing jobs and rollups.

Every query keeps its progress and state in a checkpoint folder, so a
restart resumes exactly where it stopped.  Aggregates are kept as exact
partial sums in the state store and emitted in update mode; each
micro-batch then rewrites only the output partitions whose keys changed,
which is idempotent when a batch is replayed after a failure.
"""
