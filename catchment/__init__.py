"""Location analytics on Spark.

Extract college listings from HTML and stored service responses, clean and merge them into one record per
place, join places to nearby points of interest within a radius, load a small star schema and compute the
grouped statistics, correlations, samples and map tables of the study that asks whether a college's
attributes relate to the drink shops around it.

Subpackages:

- ``functions``: column expressions (text cleanup, number parsing, geodesy, JSON decoding).
- ``operators``: DataFrame-to-DataFrame building blocks (de-duplication, ordered ids, merges, radius join,
  nesting, statistics, sampling, map layers, response bookkeeping).
- ``sources``: tables, HTML pages, CSV staging, snapshots and catalog tables.
- ``plans``: the study's jobs, composed from the operators; each ``*_job(spark, data_dir)`` reads the raw
  tables under ``data_dir`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
