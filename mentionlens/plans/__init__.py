"""Runnable jobs.  Each job takes ``(spark, folder)``, reads its input tables from
``folder`` (one ``<name>.parquet`` per table) and returns a DataFrame."""
