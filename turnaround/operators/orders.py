"""Discharge orders: which orders qualify, and the latest one per visit.

An order belongs to a visit when both its admission number and its patient
number equal the visit's. The name and status tests are part of that join,
so a visit without a qualifying order is kept with empty order fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.predicates import code_in_ignore_case, matches_padded_name

VISIT_KEYS = ["admission_id", "patient_id"]


def discharge_name_test(cfg: ReportConfig = DEFAULT, column: str = "order_name") -> Column:
    return matches_padded_name(column, cfg.order_phrase, cfg.order_name_width)


def qualifying_status_test(cfg: ReportConfig = DEFAULT, column: str = "order_status") -> Column:
    return code_in_ignore_case(column, cfg.order_statuses)


def qualifying_test(cfg: ReportConfig = DEFAULT) -> Column:
    return discharge_name_test(cfg) & qualifying_status_test(cfg)


def qualifying_orders(care_orders: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return care_orders.where(F.col("admission_id").isNotNull() & F.col("patient_id").isNotNull() & qualifying_test(cfg))


def reduce_to(rows: DataFrame, visits: DataFrame) -> DataFrame:
    """Keep the rows of the given visits."""
    return rows.join(visits.select(*VISIT_KEYS).where(F.col("patient_id").isNotNull()), VISIT_KEYS, "left_semi")


def latest_qualifying(care_orders: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per (admission_id, patient_id): entry time of the latest qualifying
    order (``latest_entered_ts``; null only when every entry time is null)
    and the number of distinct qualifying orders (``n_orders``).

    The aggregate is partial on the map side, so an admission holding a large
    share of all orders collapses to one row per task before the shuffle.
    """
    orders = qualifying_orders(care_orders, cfg).select(*VISIT_KEYS, "order_id", "entered_ts")
    return orders.groupBy(*VISIT_KEYS).agg(
        F.max("entered_ts").alias("latest_entered_ts"),
        F.count_distinct("order_id").alias("n_orders"),
    )


def latest_entry(care_orders: DataFrame, cfg: ReportConfig = DEFAULT, visits: DataFrame | None = None) -> DataFrame:
    """Like :func:`latest_qualifying` without the order count: one max per
    key, the cheapest aggregate (no distinct).

    With ``visits`` given, only theirs are kept. Spark moves this test before
    the aggregate when the visits are few enough to broadcast, so that no
    other order is shuffled; otherwise it meets one row per key."""
    orders = qualifying_orders(care_orders, cfg).select(*VISIT_KEYS, "entered_ts")
    latest = orders.groupBy(*VISIT_KEYS).agg(F.max("entered_ts").alias("latest_entered_ts"))
    return latest if visits is None else reduce_to(latest, visits)


def pair_qualifying(visits: DataFrame, care_orders: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Left join of visits to every qualifying order of the same admission
    and patient; a visit with none appears once with null order fields."""
    orders = reduce_to(qualifying_orders(care_orders, cfg).select(*VISIT_KEYS, "order_id", "entered_ts"), visits)
    return visits.join(orders, VISIT_KEYS, "left")


def rank_latest_first(df: DataFrame, key: str = "admission_id", ts: str = "entered_ts") -> DataFrame:
    """Number each key's rows 1, 2, ... from the latest entry time to the
    earliest, null times last (``rn``); ties by ``order_id``.

    The numbering is spread over range partitions, so an admission holding a
    large share of all orders is split over several tasks rather than
    sorted in one."""
    from turnaround.operators.positions import with_position

    order = [F.col(ts).desc_nulls_last(), F.col("order_id").asc_nulls_last()]
    return with_position(df, order, name="rn", within=key)
