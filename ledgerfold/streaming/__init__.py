"""Streaming queries that write to tables, and idempotent batch writers that make retries safe."""
