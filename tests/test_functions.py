"""Column helpers checked against plain-Python versions on rows the test
builds, including odd rows (nulls, 24:00:00, fractions, negative gaps)."""

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.functions import clock, predicates, text
from turnaround.operators.positions import with_position


def estimate_py(start, end):
    if start is None or end is None:
        return None
    sign = 1 if end >= start else -1
    a, b = (start, end) if sign == 1 else (end, start)
    micros = lambda t: (t.hour * 3600 + t.minute * 60 + t.second) * 1_000_000 + t.microsecond
    s = micros(b) - micros(a)
    days, months, years = b.day - a.day, b.month - a.month, b.year - a.year
    if s < 0:
        s += 86_400_000_000
        days -= 1
    if days < 0:
        days += calendar.monthrange(a.year, a.month)[1]
        months -= 1
    if months < 0:
        months += 12
        years -= 1
    return sign * ((365 * years + 30 * months + days) * 1440 + s // 60_000_000)


def exact_py(start, end):
    if start is None or end is None:
        return None
    d = end - start
    micros = (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    return int(micros / 60_000_000)


stamps = st.datetimes(min_value=dt.datetime(2025, 1, 1), max_value=dt.datetime(2027, 12, 31))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=1, max_size=40))
def test_minutes_match_python(spark, pairs):
    pairs = pairs + [(None, dt.datetime(2026, 1, 1)), (dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 3, 1))]
    schema = T.StructType([T.StructField("a", T.TimestampNTZType()), T.StructField("b", T.TimestampNTZType())])
    df = spark.createDataFrame(pairs, schema)
    got = df.select(
        clock.elapsed_minutes("a", "b").alias("e"), clock.estimated_minutes("a", "b").alias("m")
    ).collect()
    for (a, b), r in zip(pairs, got):
        assert r.e == exact_py(a, b)
        assert r.m == estimate_py(a, b)


def test_combine_date_time_rejects_invalid_times(spark):
    rows = [(dt.date(2026, 3, 8), "02:30:00"), (dt.date(2026, 3, 1), "24:00:00"), (dt.date(2026, 3, 1), None),
            (None, "10:00:00"), (dt.date(2026, 3, 1), "10.05.07"), (dt.date(2026, 3, 1), "9:00:00")]
    df = spark.createDataFrame(rows, "d date, t string")
    got = [r[0] for r in df.select(clock.combine_date_time("d", "t")).collect()]
    assert got == [dt.datetime(2026, 3, 8, 2, 30), None, None, None, dt.datetime(2026, 3, 1, 10, 5, 7), None]


def test_text_parts_and_labels_are_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 15, 500000),)], "ts timestamp_ntz")
    r = df.select(clock.date_text("ts"), clock.dotted_time("ts"), clock.twelve_hour_text("ts"),
                  clock.clock_label(clock.dotted_time("ts"))).first()
    assert tuple(r) == ("2026-03-08", "02.30.15", "2026-03-08 02:30 AM", "02:30")


def test_mean_clock_averages_timestamps(spark):
    rows = [(dt.datetime(2024, 2, 29, 22, 0),), (dt.datetime(2024, 3, 1, 10, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    assert df.agg(clock.mean_clock(clock.epoch_seconds("ts"))).first()[0] == "04:00"


def test_name_test_is_fixed_width_and_case_blind(spark):
    names = ["DISCHARGE PATIENT", "Discharge Patient ", "discharge patient  today", "DISCHARGE PATIENT HOME",
             "DISCHARGE PATIENTS", " DISCHARGE PATIENT", "DISCHARGE PATIENT ", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(predicates.matches_padded_name("n", "DISCHARGE PATIENT", 19)).collect()]
    assert got == [True, True, True, False, False, False, False, None]


def test_strip_space_removes_all_white_space(spark):
    df = spark.createDataFrame([("\t a b  ",), ("  ",), (None,)], "s string")
    assert [r[0] for r in df.select(text.strip_space("s")).collect()] == ["a b", "", None]
    assert [r[0] for r in df.select(text.trim_blanks("s")).collect()] == ["\t a b  ", "", None]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.text("ab", max_size=2)), min_size=1, max_size=60))
def test_positions_are_dense_and_follow_the_order(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string").repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last()]
    got = sorted((r.position, r.k, r.s) for r in with_position(df, order).collect())
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    key = lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1])
    assert [(k, s) for _, k, s in got] == sorted(rows, key=key)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 9)),
                min_size=1, max_size=80))
def test_positions_within_a_key_restart_per_key(spark, rows):
    # key 1 is made hot: most rows share it
    rows = rows + [(1, i % 3, 100 + i) for i in range(30)]
    df = spark.createDataFrame(rows, "k int, t int, id int").repartition(4)
    order = [F.col("t").desc_nulls_last(), F.col("id").asc_nulls_last()]
    got = {(r.k, r.t, r.id, r.rn) for r in with_position(df, order, name="rn", within="k").collect()}
    want = set()
    for k in {r[0] for r in rows}:
        grp = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        want |= {(r[0], r[1], r[2], i + 1) for i, r in enumerate(grp)}
    assert got == want
