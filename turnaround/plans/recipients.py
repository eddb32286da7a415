"""Who receives the reports: subscriptions and the routing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnaround.operators import routing
from turnaround.sources.tables import tables


def recipient_lookup(spark: SparkSession, data_dir: str, project_code: str = "DSCH-DAILY", domain: str = "example.org") -> DataFrame:
    """Addresses subscribed to a project's enabled schedules (repeats kept)."""
    t = tables(spark, data_dir)
    return routing.resolve_recipients(t.schedules, t.schedule_recipients, project_code, domain)


def project_recipient_lists(spark: SparkSession, data_dir: str, domain: str = "example.org") -> DataFrame:
    """Each project's subscriber addresses as one sorted ``;`` list."""
    t = tables(spark, data_dir)
    return routing.project_recipient_lists(t.schedules, t.schedule_recipients, domain)


def report_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's distinct addresses from the routing table."""
    return routing.report_addresses(tables(spark, data_dir).routes)


RECIPIENT_LOOKUP_SQL = """
SELECT r.schedule_id, r.recipient || '@example.org' AS recipient
FROM schedule_recipients r JOIN schedules s ON r.schedule_id = s.id
WHERE s.enabled = 1 AND s.project_code = 'DSCH-DAILY'
"""

PROJECT_RECIPIENT_LISTS_SQL = """
WITH e AS (SELECT id, project_code FROM schedules WHERE enabled = 1),
a AS (
  SELECT e.project_code, r.recipient || '@example.org' AS address
  FROM e JOIN schedule_recipients r ON r.schedule_id = e.id WHERE r.recipient IS NOT NULL
)
SELECT p.project_code,
  coalesce((SELECT string_agg(DISTINCT address, ';' ORDER BY address COLLATE "C") FROM a WHERE a.project_code = p.project_code), '') AS recipients,
  (SELECT count(DISTINCT address) FROM a WHERE a.project_code = p.project_code) AS n_addresses
FROM (SELECT DISTINCT project_code FROM e) p
"""

REPORT_RECIPIENTS_SQL = """
WITH p AS (
  SELECT report_name, station, trim(unnest(string_split(recipients, ';')), ' ') AS address FROM routes
)
SELECT report_name, address, count(DISTINCT station) AS n_stations FROM p WHERE address <> '' GROUP BY ALL
"""
