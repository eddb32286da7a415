"""Data for research: the same rows as with patient_ids, and keys that only the
secret explains. The patients and the secret are made up."""

import datetime as dt
import hmac

import pytest

import oracle
from turnaround.plans.research import IDENTIFIED_TURNAROUND_SQL, completed_years, deidentified_turnaround, keyed_hash


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_rows_equal_those_with_patient_ids(spark, data):
    path, secret = oracle.data_dir(data), "made up for this test"
    want = oracle.duck(path).execute(IDENTIFIED_TURNAROUND_SQL).fetchall()
    keyed = [(hmac.new(secret.encode(), r[0].encode(), "sha256").hexdigest(), *r[1:]) for r in want]
    got = [tuple(r) for r in deidentified_turnaround(spark, path, secret=secret).collect()]
    assert got and sorted(got, key=repr) == sorted(keyed, key=repr)


def test_keys_of_two_runs_without_a_secret_differ(spark):
    keys = [{r["patient_key"] for r in deidentified_turnaround(spark, oracle.data_dir("sf0.001")).collect()} for _ in range(2)]
    assert len(keys[0]) == len(keys[1]) and not keys[0] & keys[1]


def test_keyed_hash_takes_long_secrets(spark):
    for secret in ("", "é", "x" * 64, "y" * 65):
        row = spark.createDataFrame([("0000000001",)], "id string").select(keyed_hash("id", secret)).first()
        assert row[0] == hmac.new(secret.encode(), b"0000000001", "sha256").hexdigest()


def test_ages_around_leap_days(spark):
    leap, day = dt.date(2008, 2, 29), dt.date
    cases = [(leap, day(2026, 2, 28), 17), (leap, day(2026, 3, 1), 18), (leap, day(2028, 2, 28), 19), (leap, day(2028, 2, 29), 20),
             (leap, leap, 0), (leap, day(2008, 2, 28), None), (None, leap, None), (day(1961, 4, 2), day(2026, 4, 1), 64), (day(1961, 4, 2), day(2026, 4, 2), 65)]
    rows = spark.createDataFrame([(b, d, n) for n, (b, d, _) in enumerate(cases)], "b date, d date, n int").select("n", completed_years("b", "d").alias("y"))
    assert [r["y"] for r in rows.orderBy("n").collect()] == [years for _, _, years in cases]
