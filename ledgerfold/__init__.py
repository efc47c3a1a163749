"""Change data capture (CDC) jobs for Apache Spark, and a retail banking data warehouse built on them."""

__version__ = "0.2.0"
