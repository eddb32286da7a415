"""Routing rows to reports, resolving subscribers, addressing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.text import trim_blanks


def report_addresses(routes: DataFrame) -> DataFrame:
    """Distinct (report, address) pairs from the ``;``-separated lists, with
    the number of the report's stations whose list holds the address."""
    pieces = routes.select(
        "report_name", "station", F.explode(F.split("recipients", ";")).alias("address")
    ).withColumn("address", trim_blanks("address"))
    pieces = pieces.where(F.col("address") != "")
    return pieces.groupBy("report_name", "address").agg(F.count_distinct("station").alias("n_stations"))


def resolve_recipients(
    schedules: DataFrame, subscriptions: DataFrame, project_code: str, domain: str
) -> DataFrame:
    """Addresses subscribed to a project's enabled schedules: inner join,
    repeats kept, a null recipient gives a null address."""
    s = schedules.where((F.col("enabled") == 1) & (F.col("project_code") == F.lit(project_code))).select(
        F.col("id").alias("schedule_id")
    )
    return subscriptions.join(s, "schedule_id", "inner").select(
        "schedule_id", F.concat(F.col("recipient"), F.lit("@" + domain)).alias("recipient")
    )


def project_recipient_lists(schedules: DataFrame, subscriptions: DataFrame, domain: str) -> DataFrame:
    """Per project with an enabled schedule: its distinct non-null addresses
    sorted by code point and joined with ``;``, and their number."""
    enabled = schedules.where(F.col("enabled") == 1).select(F.col("id").alias("schedule_id"), "project_code")
    addr = subscriptions.join(enabled, "schedule_id", "inner").select(
        "project_code", F.concat(F.col("recipient"), F.lit("@" + domain)).alias("address")
    )
    lists = addr.groupBy("project_code").agg(F.sort_array(F.collect_set("address")).alias("a"))
    projects = enabled.select("project_code").distinct()
    found = F.coalesce(F.col("a"), F.array().cast("array<string>"))
    return projects.join(lists, "project_code", "left").select(
        "project_code", F.array_join(found, ";").alias("recipients"), F.size(found).cast("long").alias("n_addresses")
    )


def address(reports: DataFrame, run_date, cfg: ReportConfig = DEFAULT, run_date_col: str | None = None) -> DataFrame:
    """Sender, recipients (the fixed audit address first), subject dated by
    the run date, and content type. ``reports`` carries ``report_name`` and
    ``recipients``; the run date is a literal or a column name."""
    rd = F.col(run_date_col) if run_date_col else F.lit(run_date).cast("date")
    return reports.select(
        rd.alias("run_date"),
        "report_name",
        F.lit(cfg.sender).alias("sender"),
        F.concat(F.lit(cfg.always_to + ";"), F.col("recipients")).alias("recipients"),
        F.concat(F.col("report_name"), F.lit(" - "), rd.cast("string")).alias("subject"),
        *([F.col("body")] if "body" in reports.columns else []),
        F.lit(cfg.content_type).alias("content_type"),
    )


def preview(outbox: DataFrame, skip: list[str], redirect_to: str) -> DataFrame:
    """A test copy of an outbox: drop messages whose subject contains any
    skipped text, send the rest to one address and name the real recipients
    at the top of the body."""
    keep = F.lit(True)
    for s in skip:
        keep = keep & ~F.col("subject").contains(s)
    return outbox.where(keep).withColumns(
        {
            "body": F.concat(F.lit("This report would go to: "), F.col("recipients"), F.lit(".<br><br>"), F.col("body")),
            "recipients": F.lit(redirect_to),
        }
    ).select(*outbox.columns)
