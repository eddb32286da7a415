"""The weekly digest: one message that compares every report with the week before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.text import html_escape
from turnaround.operators.cohort import reported_day
from turnaround.operators.common import stable_folder, stored
from turnaround.operators.routing import project_recipient_lists
from turnaround.plans.discharge import DEFAULT_FIRST_RUN, DEFAULT_LAST_RUN, backfill_rows
from turnaround.sources.sinks import read_partitioned, replace_partitions
from turnaround.sources.tables import tables

DIGEST_COLUMNS = ["week_start", "sender", "recipients", "subject", "body", "content_type"]


def digest_lines(detail: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """``week_start`` and ``line`` for every week (from Monday) and report of some
    detail rows: discharges, mean minutes, and their change since the week before."""
    minutes = F.col("order_to_discharge_minutes")
    weeks = detail.groupBy(F.trunc("discharge_date", "week").alias("week_start"), "report_name").agg(
        F.count("*").alias("n"), F.call_function("div", F.sum(minutes), F.nullif(F.count(minutes), F.lit(0))).alias("average"))
    # one row a week, so the row before is last week's unless that had none
    before = Window.partitionBy("report_name").orderBy("week_start")
    last = F.when(F.lag("week_start").over(before) == F.date_sub("week_start", 7), F.lag("average").over(before))
    text = lambda c: F.coalesce(c.cast("string"), F.lit(cfg.null_text))
    line = F.concat(html_escape("report_name"), F.lit(": "), text(F.col("n")), F.lit(" discharges, "), text(F.col("average")), F.lit(" minutes, change "),
                    text(F.col("average") - F.col("last")))
    return weeks.withColumn("last", last).select("week_start", "report_name", line.alias("line"))


def weekly_discharge_digest(spark: SparkSession, data_dir: str, project_code: str = "DSCH-WEEKLY", domain: str = "example.org",
                            first_run=DEFAULT_FIRST_RUN, last_run=DEFAULT_LAST_RUN, out_dir: str | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One message for each week of the period to the subscribers of a project, stored
    by week; another run replaces it. A project without subscribers gets none."""
    t = tables(spark, data_dir)
    lines = digest_lines(backfill_rows(spark, data_dir, first_run, last_run, cfg), cfg)
    bodies = lines.groupBy("week_start").agg(F.sort_array(F.collect_list(F.struct("report_name", "line"))).alias("lines"))  # a line for each report
    lists = project_recipient_lists(t.schedules, t.schedule_recipients, domain).where((F.col("project_code") == project_code) & (F.col("recipients") != ""))
    messages = bodies.join(F.broadcast(lists)).select(  # one row
        "week_start", F.lit(cfg.sender).alias("sender"), "recipients", F.concat(F.lit("Weekly Discharge Digest - "), F.col("week_start").cast("string")).alias("subject"),
        F.array_join("lines.line", "<br>").alias("body"), F.lit(cfg.content_type).alias("content_type"))
    table = out_dir or stable_folder(spark, "weekly_discharge_digest", f"{data_dir}|{project_code}")
    first, last = (day - dt.timedelta(days=day.weekday()) for day in (reported_day(first_run), reported_day(last_run)))
    weeks = [first + dt.timedelta(weeks=i) for i in range((last - first).days // 7 + 1)]
    messages = stored(messages, "digest")
    replace_partitions(messages, table, "week_start", weeks)
    return read_partitioned(spark, table, messages.schema, "week_start").where(F.col("week_start").isin(weeks)).select(*DIGEST_COLUMNS)


# ---------------------------------------------------------------- reference SQL

def _digest_sql() -> str:
    from turnaround.plans.analysis import BACKFILL_ROUTED_SQL

    return f"""
WITH w AS (
  SELECT date_trunc('week', CAST(discharge_date AS DATE))::DATE AS week_start, report_name, count(*) AS n,
    CAST(trunc(avg(order_to_discharge_minutes)) AS BIGINT) AS average FROM ({BACKFILL_ROUTED_SQL}) GROUP BY ALL
),
l AS (
  SELECT w.week_start, w.report_name, replace(replace(replace(w.report_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || ': ' || w.n || ' discharges, '
    || coalesce(CAST(w.average AS VARCHAR), 'None') || ' minutes, change ' || coalesce(CAST(w.average - b.average AS VARCHAR), 'None') AS line
  FROM w LEFT JOIN w b ON b.report_name = w.report_name AND b.week_start = w.week_start - 7
),
r AS (
  SELECT string_agg(a, ';' ORDER BY a) AS recipients FROM (SELECT DISTINCT recipient || '@example.org' AS a
    FROM schedule_recipients JOIN schedules ON schedule_id = id WHERE enabled = 1 AND project_code = 'DSCH-WEEKLY' AND recipient IS NOT NULL)
)
SELECT week_start, 'Discharge Reports <reports@example.org>' AS sender, recipients, 'Weekly Discharge Digest - ' || CAST(week_start AS VARCHAR) AS subject,
  string_agg(line, '<br>' ORDER BY report_name) AS body, 'text/html;charset=utf-8' AS content_type
FROM l CROSS JOIN r WHERE recipients IS NOT NULL GROUP BY ALL
"""


WEEKLY_DISCHARGE_DIGEST_SQL = _digest_sql()
