"""Batch jobs and reports, one package per domain.

Every package has the same structure. Transformation modules map DataFrames to DataFrames. ``jobs`` writes
their results to tables. ``queries`` runs a job or report on a warehouse directory, as a function of
``(spark, data_dir)``, and ``sql`` provides the equivalent DuckDB queries for the tests.
"""

from datetime import datetime

# The default as-of time for queries, fixed so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 1, 30, 12)
