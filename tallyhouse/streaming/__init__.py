"""Streaming jobs that update tables incrementally as files arrive.

These jobs must not drop late rows, which rules out watermarks, and without a watermark Spark's state
store would hold all history on the executors. State therefore lives in the target table: each micro-batch is
pre-aggregated and then either appended, for the table to roll up, or merged into the affected day partitions.
Every write commits the batch ID along with the rows, so replaying a batch is idempotent.
"""
