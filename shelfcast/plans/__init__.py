"""Named queries and jobs over a directory containing the six input tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules contain equivalent DuckDB queries, and the tests compare the results of the two.
"""
