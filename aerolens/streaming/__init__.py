"""Structured Streaming jobs: the recurring load and the daily rollup.

Both read newly landed files, process everything available and stop
(``availableNow``), and keep their progress in a checkpoint folder, so a
restarted job resumes where it stopped.  Each micro-batch is merged into a
keyed table by an idempotent merge, so a batch replayed after a failure
changes nothing.
"""
