"""Predicates of the discharge report: fixed-width name test, code lists,
exact prefixes and prefix classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnaround.functions.text import col_of


def matches_padded_name(c, phrase: str, width: int) -> Column:
    """Fixed-width, case-blind name test.

    The first ``width`` characters of the upper-cased text, with trailing
    blanks removed, must equal ``phrase``. With the phrase 17 characters
    long and a width of 19, characters 18 and 19 must each be a blank or
    absent: ``Discharge Patient`` and ``DISCHARGE PATIENT  TODAY`` match,
    ``DISCHARGE PATIENT HOME`` and ``DISCHARGE PATIENTS`` do not. Only
    U+0020 counts as a blank.
    """
    return F.rtrim(F.substring(F.upper(col_of(c)), 1, width)) == F.lit(phrase)


def code_in_ignore_case(c, codes) -> Column:
    """Upper-cased code, trailing blanks removed, is one of ``codes``.
    A leading blank makes it fail; null gives null (not a match)."""
    return F.rtrim(F.upper(col_of(c))).isin(list(codes))


def normalized_code(c) -> Column:
    """Upper-cased code with trailing blanks removed (leading blanks kept)."""
    return F.rtrim(F.upper(col_of(c)))


def starts_with_exact(c, prefix: str) -> Column:
    """Case-sensitive prefix test; null fails. Pushed into parquet scans."""
    return col_of(c).startswith(prefix)


def classify_by_prefix(c, classes) -> Column:
    """First class whose prefix starts the text; null otherwise.

    ``classes`` is a sequence of ``(prefix, label)`` pairs, tried in order.
    """
    expr = None
    for prefix, label in classes:
        cond = col_of(c).startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# Disposition classes of a discharge: alive, or expired (two codes).
DISCHARGE_STATUS_CLASSES = (("A", "Alive"), ("D", "Expired"), ("C", "Expired"))
