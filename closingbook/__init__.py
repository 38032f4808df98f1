"""closingbook: panel time-series analytics for closing-auction order books on Spark.

The package turns raw auction snapshots into a clean grid panel, derives row-wise,
windowed and cross-sectional features, builds leakage-safe splits and sequence
datasets, trains and evaluates Spark ML regressors, and scores a live feed with
Structured Streaming using the same feature definitions as the batch jobs.

Layout:
  sources/    declared schemas, readers, the grid panel, sinks
  functions/  column expressions (safe division, moments, row-wise features)
  operators/  DataFrame operators: windows, joins, fills, scaling, profiling, splits
  ml/         boosted-tree training, cross-validation, scoring
  plans/      the named jobs: each takes (spark, data_root) and returns a DataFrame
  streaming/  feed ingestion, keyed state and online scoring
"""

__version__ = "0.1.0"
