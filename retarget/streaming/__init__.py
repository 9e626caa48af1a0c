"""Structured Streaming jobs over the activity topic.

Every job takes a streaming DataFrame of raw messages (``read_activity_stream``),
a checkpoint location and output locations, and returns the started query.  Sinks
are exactly-once: either Spark's file sink, or ``foreachBatch`` writing each
micro-batch to its own ``batch_id`` partition once (an attempt folder renamed into
place), so a batch replayed after a failure finds its output committed and writes
nothing.  Readers resolve the latest state.
"""
