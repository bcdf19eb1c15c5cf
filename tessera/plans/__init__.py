"""Runnable jobs. Each takes ``(spark, folder)``, reads the input tables of
``folder`` (``<folder>/<table>.parquet``) with their declared schemas and
returns the job's result as a DataFrame. Jobs that write tables write under
the session's shared folder (``spark.checkpoint.dir``)."""
