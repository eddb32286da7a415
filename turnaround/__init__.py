"""Routed turnaround reporting on Spark.

A daily report job selects a day's cohort of hospital discharges, attaches
patient, doctor and the latest qualifying discharge order, measures the time
from order to discharge, routes each row to a report by nursing station, and
produces per-report averages, table exports and an outbox of addressed HTML
messages. Every step is a DataFrame transformation built from Spark's own
functions, so Catalyst can push filters into the scans and the work spreads
over the cluster.

Subpackages
-----------
sources    declared schemas, table readers, partitioned sinks, JDBC extract
functions  Column-level helpers: clocks, elapsed time, text, predicates
operators  DataFrame-level steps: cohort, orders, routing, summaries, rendering
plans      whole jobs taking ``(spark, data_dir, ...)`` and returning a DataFrame
streaming  Structured Streaming versions of the feeds and the daily outbox
"""

from turnaround.config import ReportConfig

__all__ = ["ReportConfig"]
