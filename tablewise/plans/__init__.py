"""Complete jobs over named tables. Every public job takes ``(spark, tables_dir)``."""
