"""Structured Streaming versions of the incremental jobs.

Each job keeps its progress and aggregation state in a checkpoint folder and
writes every micro-batch's changed keys to an epoch-named folder of a result
table.  A replayed micro-batch overwrites its own epoch folder, so a restart
after a failure never double-counts.  Readers merge the epochs with the same
monotone rule the stream uses (earliest time, latest scan, newest load), so
rows arriving late or twice change nothing.
"""
