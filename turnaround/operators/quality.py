"""Data rules the discharge job depends on: ingest checks, quarantines and
counts of rule breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnaround.functions.clock import combine_date_time, is_valid_clock
from turnaround.functions.text import trim_blanks


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose test is true, else null."""
    expr = None
    for name, test in rules:
        cond = F.coalesce(test, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def visit_rules() -> list[tuple[str, Column]]:
    t = F.col("discharge_time")
    return [
        ("bad_discharge_time", t.isNotNull() & ~is_valid_clock(t)),
        ("discharge_time_without_date", t.isNotNull() & F.col("discharge_date").isNull()),
        ("discharge_before_admit", F.col("discharge_date") < F.col("admit_date")),
    ]


def check_visits(visits: DataFrame) -> DataFrame:
    """Visits with ``reason`` (null when valid) and ``discharge_ts``."""
    return visits.withColumn("reason", first_failure(visit_rules())).withColumn(
        "discharge_ts", combine_date_time("discharge_date", "discharge_time")
    )


ORDER_REQUIRED = ["entered_ts", "order_name", "order_status"]


def check_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``reason``: the first of the required columns that is null."""
    return orders.withColumn("reason", first_failure([(f"null_{c}", F.col(c).isNull()) for c in ORDER_REQUIRED]))


def flag_known(df: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the row's key is present in ``dim`` (keys are
    unique there, so no row is repeated)."""
    d = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(d, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def count_rows(rules: dict[str, Column]) -> list[Column]:
    return [F.sum(F.when(F.coalesce(c, F.lit(False)), 1).otherwise(0)).cast("long").alias(n) for n, c in rules.items()]


def unpivot_counts(wide: DataFrame, table: str, rules: list[str]) -> DataFrame:
    long = wide.unpivot(["total"], rules, "rule", "failing")
    return long.select(
        F.lit(table).alias("table_name"), "rule",
        F.coalesce(F.col("failing").cast("long"), F.lit(0).cast("long")).alias("failing"),
        F.coalesce(F.col("total").cast("long"), F.lit(0).cast("long")).alias("total"),
    )


def visit_rule_counts(visits: DataFrame, patients: DataFrame, doctors: DataFrame, routes: DataFrame) -> DataFrame:
    v = visits.withColumn("_station", trim_blanks("station"))
    v = flag_known(v, patients, "patient_id", "_has_patient")
    v = flag_known(v, doctors, "doctor_id", "_has_doctor")
    v = flag_known(v, routes.select(F.col("station").alias("_station")), "_station", "_routed")
    t = F.col("discharge_time")
    rules = {
        "bad_discharge_time": t.isNotNull() & ~is_valid_clock(t),
        "discharge_before_admit": F.col("discharge_date") < F.col("admit_date"),
        "stay_mismatch": F.col("length_of_stay") != F.datediff("discharge_date", "admit_date"),
        "unknown_patient": F.col("patient_id").isNotNull() & ~F.col("_has_patient"),
        "unknown_doctor": F.col("doctor_id").isNotNull() & ~F.col("_has_doctor"),
        "unrouted_station": F.col("_station").isNotNull() & ~F.col("_routed"),
    }
    wide = v.agg(F.count(F.lit(1)).alias("total"), *count_rows(rules))
    return unpivot_counts(wide, "visits", list(rules))


def order_rule_counts(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Orders are counted per admission before they meet the visits, and
    repeats per order number by themselves, so only counts are shuffled."""
    per_admission = orders.groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("entered_ts").isNull()).alias("null_ts")
    )
    by_admission = flag_known(per_admission, visits, "admission_id", "_has_visit").agg(
        F.sum("n").alias("total"),
        F.sum("null_ts").alias("null_entered_ts"),
        F.sum(F.when(~F.col("_has_visit"), F.col("n")).otherwise(0)).alias("unknown_admission"),
    )
    per_order = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    by_order = per_order.agg(F.sum("n").alias("total"), F.sum(F.col("n") - 1).alias("repeated_row"))
    return unpivot_counts(by_order, "care_orders", ["repeated_row"]).unionByName(
        unpivot_counts(by_admission, "care_orders", ["null_entered_ts", "unknown_admission"]))
