"""pitwall: a Spark-native ELT and analytics library for motor-racing results.

The library moves twelve source tables of a racing results database through
three zones -- raw CSV, trusted Parquet, and a refined wide table published to
a warehouse -- and computes safety and performance analyses over them.

Packages:

* ``pitwall.functions`` -- column expressions: tolerant number casts, time-text
  parsing, name normalisation.
* ``pitwall.operators`` -- DataFrame -> DataFrame building blocks: column
  reshaping, lookups and joins, per-table cleaning specs.
* ``pitwall.sources`` -- readers and writers: source folders, lossless CSV,
  Parquet zones, JDBC, extraction into the raw zone.
* ``pitwall.plans`` -- whole jobs and analyses built from the operators.
* ``pitwall.streaming`` -- Structured Streaming jobs over the lap and result
  feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
