"""txrisk: customer risk analytics for wallet transactions on Apache Spark.

The package turns raw transaction tables into customer features, proxy risk
labels, trained classifiers and risk scores, as Spark DataFrame jobs:

* ``sources``    - readers and writers for the raw tables, CSV exports and
  JSON scoring requests.
* ``functions``  - column expressions shared by many jobs (time parsing,
  bands, safe ratios).
* ``operators``  - DataFrame-to-DataFrame building blocks: version
  resolution, customer aggregates, profiling, exact quantiles, fitted
  transforms, clustering, weight of evidence, splits, metrics, training and
  scoring.
* ``plans``      - the named jobs, each a function ``(spark, data_dir)`` that
  reads the tables under ``data_dir`` and returns a DataFrame.
* ``streaming``  - Structured Streaming versions of ingest, customer features
  and scoring.
* ``session``    - session settings (UTC, adaptive execution, RocksDB state),
  the shared working folder under ``spark.checkpoint.dir`` and shipping the
  package to Python workers.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
