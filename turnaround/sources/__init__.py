"""Readers with declared schemas, partitioned sinks and the JDBC extract."""
