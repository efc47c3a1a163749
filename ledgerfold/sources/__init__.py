"""Data sources and storage: landing files, snapshots, tables and the catalog."""
