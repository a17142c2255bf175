"""Runnable batch jobs and reports.

Each job takes ``(spark, inputs)``, where ``inputs`` is a directory of tables or a mapping from table name to path, and
returns its result. Jobs that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
