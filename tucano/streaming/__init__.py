"""Structured Streaming jobs over the landed tables.

Sources are file streams over the landed Parquet tables.  Every sink is
idempotent per micro-batch (batch-id partition overwrite, or an anti-join on
natural keys), so together with the query checkpoint a job can be stopped and
restarted at any point without losing or repeating rows.
"""
