"""Profiling, cleaning, statistics and price models for vehicle registries, on Spark.

The packages build on one another:

``functions``  scalar and aggregate SQL expressions
``operators``  generic DataFrame transformations
``models``     generic regression, evaluation and tuning
``sources``    table readers, CSV ingestion and atomic writes
``registry``   the vehicle registry's rules, reports, charts, price models and maintenance
``streaming``  jobs that incrementally update tables from the registry's change feed
``plans``      ready-to-run jobs, each a function of ``(spark, data_dir)``
``llm``        optional operators that prepare text for training language models
"""

__version__ = "0.1.0"
