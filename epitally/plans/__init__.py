"""Jobs and reports over a tables folder; each takes ``(spark, tables_dir, ...)``."""
