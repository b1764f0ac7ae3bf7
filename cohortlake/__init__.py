"""Spark-native cleaning, reconciliation and analysis of longitudinal cohort-study exports.

The package is organised by what code does:

* ``sources``   - reading export tables and CSV file families, writing results.
* ``functions`` - column expressions: value rendering, conflict rules, dates,
  the visit calendar and the clinical rule tables.
* ``operators`` - DataFrame-in, DataFrame-out building blocks (reconcile, merge,
  reshape, clean, quality, analysis), usable with ``DataFrame.transform``.
* ``plans``     - study jobs composed from operators, each taking
  ``(spark, root)`` where ``root`` is a folder of Parquet tables.
* ``streaming`` - incremental ingestion of export drops with Structured Streaming.
"""

__version__ = "0.1.0"
