"""Structured Streaming versions of the incremental jobs.

Every stream reads files as they land in a folder, keeps its progress (and
any aggregation state) in a checkpoint folder on shared storage, and writes
its output so that a batch replayed after a failure replaces, rather than
adds to, what the first attempt wrote.  Stopping a stream and starting it
again with the same checkpoint continues where it stopped.
"""
