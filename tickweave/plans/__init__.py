"""Predefined queries and jobs over a data directory. Each takes ``(spark, data_dir)`` and returns its result.

Plans that write data take an optional ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Most plans have a reference SQL implementation in `sql`.
"""
