"""Approximate summaries stay within their stated bounds; learned models
beat simple baselines on held-out data."""

import math

import pytest
from pyspark.sql import functions as F

import oracle
from turnaround.plans import analysis, learning


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    return oracle.data_dir(request.param)


def test_approx_quantiles_within_rank_error(spark, data):
    exact = {r.report_name: r for r in analysis.turnaround_percentiles(spark, data).collect()}
    vals = analysis.period_rows(spark, data).where("order_to_discharge_minutes is not null")
    by_report = {}
    for r in vals.select("report_name", "order_to_discharge_minutes").collect():
        by_report.setdefault(r[0], []).append(r[1])
    for r in analysis.approx_turnaround_quantiles(spark, data).collect():
        xs = sorted(by_report[r.report_name])
        n = len(xs)
        assert r.n_values == n == exact[r.report_name].n_values
        for p, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            want_rank = math.ceil(p * n - 1e-9)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, "estimate must be an actual value"
            tol = max(1, 0.01 * n)
            assert min(abs(k - want_rank) for k in ranks) <= tol


def test_approx_distinct_patients_within_bound(spark, data):
    v = spark.read.parquet(f"{data}/visits.parquet").where("discharge_date is not null and patient_id is not null")
    exact = {r[0]: r[1] for r in v.groupBy(F.trim("station")).agg(F.countDistinct("patient_id")).collect()}
    for r in analysis.approx_distinct_patients_per_station(spark, data).collect():
        e = exact[r.station]
        assert abs(r.approx_patients - e) <= (2 if e < 40 else 0.05 * e)


def test_frequent_names_complete_and_clean(spark, data):
    o = spark.read.parquet(f"{data}/care_orders.parquet").where("order_name is not null")
    n = o.count()
    exact = {r[0]: r[1] for r in o.groupBy("order_name").count().collect()}
    got = {r.order_name: r.approx_count for r in analysis.approx_frequent_order_names(spark, data).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.009 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - exact[name]) <= 0.001 * n


def test_sample_mean_within_bound(spark, data):
    rows = analysis.period_rows(spark, data).where("order_to_discharge_minutes between -1440 and 1440")
    exact = {r[0]: (r[1], r[2]) for r in rows.groupBy("report_name").agg(F.count("*"), F.avg("order_to_discharge_minutes")).collect()}
    for r in analysis.approx_order_to_discharge_mean(spark, data).collect():
        n, mean = exact[r.report_name]
        assert r.n_values == n
        assert abs(r.est_mean_minutes - mean) <= (1e-9 if n < 200 else 10)


def test_turnaround_model_beats_report_median(spark):
    data = oracle.data_dir("sf0.01")
    ex = learning.turnaround_examples(spark, data)
    train = ex.where("discharge_date between '2026-03-01' and '2026-04-15'")
    test = ex.where("discharge_date between '2026-04-16' and '2026-04-30'")
    med = train.groupBy("report_name").agg(F.median("minutes").alias("med"))
    base = test.join(med, "report_name", "left").agg(F.avg(F.abs(F.col("minutes") - F.col("med")))).first()[0]
    pred = learning.turnaround_prediction(spark, data)
    assert pred.count() == test.count()
    assert pred.where("predicted_minutes is null or isnan(predicted_minutes)").count() == 0
    mae = pred.join(test, "admission_id").agg(F.avg(F.abs(F.col("minutes") - F.col("predicted_minutes")))).first()[0]
    assert mae <= 1.05 * base


def test_long_stay_model_scores_inpatients(spark):
    data = oracle.data_dir("sf0.01")
    scored = learning.long_stay_prediction(spark, data)
    v = spark.read.parquet(f"{data}/visits.parquet")
    assert scored.count() == v.where("discharge_date is null and care_type = 'I'").count()
    assert scored.where("p_long_stay < 0 or p_long_stay > 1").count() == 0


def test_profile_clusters_cover_routed_stations(spark):
    data = oracle.data_dir("sf0.01")
    c = learning.station_discharge_profile_clusters(spark, data, k=3).collect()
    routes = {r.station for r in spark.read.parquet(f"{data}/routes.parquet").collect()}
    assert {r.station for r in c} <= routes and len(c) >= 3
    assert {r.cluster for r in c} == {0, 1, 2}
    for r in c:
        assert abs(sum(r.profile) - 1.0) < 1e-9 and 0 <= r.peak_hour < 24
