"""Structured Streaming versions of the staging, counting and upsert jobs.

Every job reads new files of a folder as they arrive (under the declared text
schema), keeps its progress and state in a checkpoint folder, and writes
through an idempotent sink: appends are exactly-once via the file sink's
log; upserts go through ``foreachBatch`` and are keyed by the micro-batch id,
so a replayed batch after a restart rewrites the same content.
"""
