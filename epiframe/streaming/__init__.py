"""Structured Streaming versions of the windowed and stateful reports.

Streams read the tables (or landing files) through the file source, so a run can be replayed and
resumed from its checkpoint.  Results that are revised as data arrives are written per micro-batch
through ``foreachBatch`` into folders keyed by batch id; re-running a batch after a failure
overwrites exactly its own folders, so output is exactly-once, and readers resolve the newest
batch per key.
"""
