"""Incremental, restartable jobs on Structured Streaming.

Every stream keeps its checkpoint beside the table it writes.  Streams that need
more than an append (keeping only the first version of a path, keyed upserts)
write through ``foreachBatch`` into a :class:`~rostra.streaming.batches.BatchTable`,
whose per-batch folders make a replayed micro-batch a no-op.
"""
