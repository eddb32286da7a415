"""Whole jobs. Each takes ``(spark, data_dir, ...)``, reads the tables it
needs with their declared schemas and returns a lazy DataFrame (jobs that
store results return what they stored)."""
