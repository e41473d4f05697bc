"""The runnable jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. All other options are
keyword arguments that default to the thyroid-cancer study's values. A job that writes tables
takes a ``workspace``, and creates one in the shared folder if none is given. Terms shared across
jobs (cohort, broad and index lines, index date, fill) are defined by ``terms.Study``.

Where a job's result can be expressed in SQL, the ``<JOB>_SQL`` constant after it holds a simple
DuckDB reference query. Jobs never run that query; the tests validate their output against it.
"""
