"""Jobs and queries.  Each public query takes ``(spark, tables_dir, ...)``."""
