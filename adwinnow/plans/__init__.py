"""Runnable jobs, grouped by domain.

Every job is called as ``job(spark, data_dir, ...)`` and returns a DataFrame. Jobs that persist
tables also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Input tables in ``data_dir`` are never modified.
"""
