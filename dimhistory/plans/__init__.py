"""Batch jobs, grouped by subject area.

Each job takes ``(spark, data_dir)`` and optional keyword parameters, and returns its result as a
DataFrame. Input tables are read-only. Jobs that persist tables write them to the ``warehouse``
directory, or to a new directory under ``spark.checkpoint.dir`` if none is given. Jobs that only
query ``players``, ``actors`` or ``actors_scd`` read the warehouse table if it exists.

Each job has an accompanying ``<job>.sql`` with the equivalent DuckDB query, used by the tests.
"""
