"""Banking feeds, data quality rules, tables and reports, defined as functions of DataFrames and settings."""
