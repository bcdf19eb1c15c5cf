"""tessera: card-transaction analytics and provider search on Apache Spark.

The package is organised by role:

* ``tessera.functions``  column expressions (time parsing, text folding, geodesy)
* ``tessera.sources``    declared schemas, readers and table sinks
* ``tessera.operators``  DataFrame-to-DataFrame operators, the core of the library
* ``tessera.streaming``  Structured Streaming jobs over landing folders
* ``tessera.plans``      runnable jobs that read a folder of tables and call operators
"""

__version__ = "0.1.0"
