"""Predefined queries. Each is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the Parquet tables listed in :mod:`doortime.sources.tables` and is never modified.
A query that runs a job gives it a new scratch directory and returns the output written there.
To keep a job's output, call the job directly with your own output directory.

Most queries also have a plain SQL equivalent in the ``sql`` directory; see :mod:`.definitions`.
"""
