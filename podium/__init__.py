"""podium: analytics over multi-sport competition results, built on Spark DataFrames.

Every analysis is a lazy function from DataFrames to a DataFrame made of Spark
built-ins, so Catalyst can push filters into the Parquet scan, prune columns and
plan partial aggregation before each shuffle. Jobs that save answers or keep
tables (reports, ingest, merges, streams) write under the session's shared
checkpoint folder or a folder the caller names.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
