"""Batch jobs over stored tables. Each takes ``(spark, tables_dir, ...)`` and
returns a DataFrame; jobs that write tables take or create their output folder."""
