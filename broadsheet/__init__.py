"""Topic analytics over large archives of dated, noisy text, built on Spark.

The package is a set of plain functions from DataFrames (or Columns) to
DataFrames.  ``functions`` holds column expressions, ``sources`` readers and
writers, ``operators`` the corpus, text, topic and similarity operators,
``streaming`` the incremental jobs and ``plans`` the end-to-end jobs that read
the archive tables from a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
