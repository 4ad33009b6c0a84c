"""tablewise: Spark-native ingest, profiling, correlation and fraud-model jobs.

The package is organised by what a piece of code does:

* ``sources``   -- readers and writers for CSV, JSON, text, Parquet and catalog tables
* ``functions`` -- Column-level helpers (tokens, composite keys, vector forms)
* ``operators`` -- DataFrame-to-DataFrame building blocks (splits, running totals,
  ranks, correlation, encoders, logistic regression, ROC)
* ``plans``     -- complete jobs over named tables, each ``f(spark, tables_dir)``
* ``streaming`` -- Structured Streaming jobs with checkpointed, idempotent sinks
"""

__version__ = "0.1.0"
