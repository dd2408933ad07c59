"""Structured Streaming jobs over arriving prompt rows, rating updates and files.

Every job keeps its state in a checkpoint under the shared folder and
writes through an idempotent sink: each micro-batch overwrites its own
``batch_id=N`` partition, so a replayed batch after a restart rewrites
the same rows instead of adding copies. Tables that are updated in place
(current ratings, hourly KPIs, sessions) are stored as such changelogs
and read through a merge-on-read view that keeps the latest version of
each key.
"""
