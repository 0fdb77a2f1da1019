"""Incremental loads built on Structured Streaming.

Each job processes the files that have landed since its last run, then returns. Its checkpoint and
output are stored in the same lakehouse and must be kept together: rerunning the job against that
lakehouse, even after a crash, resumes without losing or duplicating rows. Spark replays the last
micro-batch after a crash, so every batch handler in this package is idempotent.
"""
