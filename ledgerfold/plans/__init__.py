"""Ready-to-run jobs over an extract: a directory with one Parquet table per feed (see `plans.extract`).

Each job takes a SparkSession and that directory, and returns a DataFrame. A job that persists
tables writes them to a new directory in the shared scratch space and returns the stored data.
"""
