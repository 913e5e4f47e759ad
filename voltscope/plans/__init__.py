"""Ready-to-run jobs. Each is a function that takes ``(spark, data_dir)`` and returns its result.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that persist tables write them to
a directory under ``spark.checkpoint.dir``; the ``registry`` and ``streaming`` packages provide the
same operations with configurable output directories.

Where the result of ``some_job`` can be expressed in SQL, ``SOME_JOB_SQL`` next to it is a simple
reference query in DuckDB's dialect. The tests compare each job's output against that query.
"""
