"""PySpark jobs for maintaining a data warehouse.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations and ``sources``
readers and writers. ``plans`` composes them into batch jobs and reports, with one package per domain,
and ``streaming`` updates the same tables incrementally as rows arrive.
"""

__version__ = "0.1.0"
