"""Structured Streaming: sources, checkpointed sinks and tables that streams change in place.

Jobs read tables or folders with ``readStream``, apply the same column logic
as the batch jobs, and write through a checkpointed sink, so a restarted query
resumes where it stopped.  File sinks are exactly-once; per-batch sinks write
each micro-batch to a folder named by its batch id, so replaying a batch after
a failure overwrites instead of duplicating.
"""
