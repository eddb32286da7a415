"""Rendering: HTML rows and bodies, display text for exports, column widths.

Cells are escaped (``&``, ``<``, ``>``) and a null prints as ``None``. The
body carries no carriage return or line feed, so it can travel as one
line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.clock import clock_label, twelve_hour_text
from turnaround.functions.text import cell_text, html_escape, no_line_breaks, strip_space
from turnaround.operators.detail import DETAIL_COLUMNS, ORDER_COLUMNS, order_clause

# Plain rows with a rule below each, read from left to right like a list.
STYLE = (
    "<style>.report{border-spacing:0;font:14px/1.5 system-ui,sans-serif;color:#1f2933}"
    ".report th{padding:6px 16px 6px 0;text-align:left;vertical-align:bottom;border-bottom:2px solid}"
    ".report td{padding:6px 16px 6px 0;border-bottom:1px solid #d9dee3}</style>"
)


def display_cells(cfg: ReportConfig = DEFAULT) -> list[Column]:
    """The 13 shown values as cell texts; times shortened to ``HH:mm``."""
    cells = []
    for name in DETAIL_COLUMNS:
        c = F.col(name)
        if name in ("order_time", "discharge_time"):
            c = clock_label(c)
        cells.append(cell_text(c, cfg.null_text, cfg.escape_html))
    return cells


def cells_array(cfg: ReportConfig = DEFAULT) -> Column:
    return F.array(*display_cells(cfg))


def row_html(cfg: ReportConfig = DEFAULT) -> Column:
    parts = [F.lit("<tr>")]
    for cell in display_cells(cfg):
        parts += [F.lit("<td>"), cell, F.lit("</td>")]
    parts.append(F.lit("</tr>"))
    return F.concat(*parts)


def header_html(cfg: ReportConfig = DEFAULT) -> str:
    return "<tr>" + "".join(f"<th>{t}</th>" for t in cfg.header_titles) + "</tr>"


def average_lines() -> list[Column]:
    return [
        F.when(F.col("avg_order_time").isNotNull(), F.concat(F.lit("Average Order Time: "), "avg_order_time"))
        .alias("order_line"),
        F.when(
            F.col("avg_discharge_time").isNotNull(), F.concat(F.lit("Average Discharge Time: "), "avg_discharge_time")
        ).alias("discharge_line"),
    ]


def ordered_rows_html(cfg: ReportConfig = DEFAULT) -> Column:
    """Aggregate: the group's row HTML concatenated in report order.

    Sorting happens inside the aggregate, because a shuffle does not keep an
    earlier sort.
    """
    return F.expr(f"listagg(_row_html, '') WITHIN GROUP (ORDER BY {order_clause()})")


def body_html(cfg: ReportConfig = DEFAULT) -> Column:
    """Style, table with header and rows, then the average lines that exist,
    each after a line break."""
    body = F.concat(
        F.lit(STYLE + '<table class="report">' + header_html(cfg)),
        F.coalesce(F.col("_rows_html"), F.lit("")),
        F.lit("</table><br>"),
        F.coalesce(F.concat(F.lit("<br>"), F.col("order_line")), F.lit("")),
        F.coalesce(F.concat(F.lit("<br>"), F.col("discharge_line")), F.lit("")),
    )
    return no_line_breaks(body)


def report_bodies(detail: DataFrame, by=("report_name",), cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per group with detail rows: counts, averages, average lines
    and the HTML body. Groups are whole reports of one day, so each body is
    built in one task, as a single message must be."""
    from turnaround.operators.summary import average_columns

    rows = detail.withColumn("_row_html", row_html(cfg))
    agg = rows.groupBy(*by).agg(*average_columns(), ordered_rows_html(cfg).alias("_rows_html"))
    agg = agg.select("*", *average_lines())
    return agg.withColumn("body", body_html(cfg)).drop("_rows_html")


def ordered_values(value: str) -> Column:
    """Aggregate: the group's ``value`` column as an array in report order,
    nulls kept as elements."""
    keys = []
    for c in ORDER_COLUMNS:
        keys += [F.col(c).isNull(), F.col(c)]
    packed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], F.col(value).alias("v"))
    return F.transform(F.sort_array(F.collect_list(packed)), lambda s: s["v"])


def formatted(df: DataFrame, strip_strings: bool = True) -> DataFrame:
    """Every column as display text by its type: dates ``yyyy-MM-dd``,
    timestamps ``yyyy-MM-dd hh:mm AM``, strings stripped of outer white
    space, numbers in plain decimal; nulls stay null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = twelve_hour_text(c)
        elif isinstance(f.dataType, T.StringType):
            c = strip_space(c) if strip_strings else c
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def column_widths(cells: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Per group and column: max(header length + 3, longest cell) + 3.

    One aggregate of per-column maxima, then an unpivot; a null cell counts
    as width 0. Lengths count characters, not bytes.
    """
    aggs = [
        (F.greatest(F.coalesce(F.max(F.char_length(c)), F.lit(0)), F.lit(len(c) + 3)) + 3).cast("int").alias(c)
        for c in columns
    ]
    wide = cells.groupBy(by).agg(*aggs)
    return wide.unpivot([by], columns, "column_name", "width")


__all__ = [
    "STYLE", "cells_array", "row_html", "report_bodies", "ordered_values", "formatted", "column_widths",
    "html_escape", "ORDER_COLUMNS",
]
