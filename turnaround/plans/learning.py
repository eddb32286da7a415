"""Models learned from the report's data.

* ``turnaround_prediction`` predicts order-to-discharge minutes from the hour
  of the order and the report, by medians.
* ``long_stay_prediction`` estimates, from facts known at admission, the
  chance that a stay exceeds seven days, and scores inpatients in house.
* ``station_discharge_profile_clusters`` groups stations by the shape of
  their hourly discharge profile with k-means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.text import trim_blanks
from turnaround.operators.cohort import as_date
from turnaround.operators.common import stored
from turnaround.operators.detail import discharge_timestamp
from turnaround.plans.analysis import cohort_minutes
from turnaround.sources.tables import tables


def turnaround_examples(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cohort admissions with exact minutes, their report and the hour in which
    the discharge order was entered."""
    c = cohort_minutes(spark, data_dir, cfg).where(F.col("minutes").isNotNull())
    return c.select("admission_id", "report_name", "discharge_date", F.col("minutes").cast("double").alias("minutes"),
                    F.hour("latest_entered_ts").alias("order_hour"))


def turnaround_prediction(
    spark: SparkSession, data_dir: str, train_from="2026-03-01", train_to="2026-04-15",
    score_from="2026-04-16", score_to="2026-04-30", cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """Fit on discharges of the training days, predict minutes for the
    scoring days.

    The minutes have long tails (some orders precede the discharge by
    weeks), so the model minimises absolute error: it predicts the training
    median of discharges whose order was entered in the same hour of the
    day. For an hour without any it is the report's median, and for a report
    without any the overall one."""
    examples = stored(turnaround_examples(spark, data_dir, cfg), "turnaround-examples")
    train = examples.where(F.col("discharge_date").between(F.lit(as_date(train_from)), F.lit(as_date(train_to))))
    score = examples.where(F.col("discharge_date").between(F.lit(as_date(score_from)), F.lit(as_date(score_to))))
    by_hour = train.groupBy("order_hour").agg(F.median("minutes").alias("of_hour"))
    by_report = train.groupBy("report_name").agg(F.median("minutes").alias("of_report"))
    overall = train.agg(F.median("minutes")).first()[0]
    scored = score.join(by_hour, "order_hour", "left").join(by_report, "report_name", "left")
    return scored.select("admission_id", F.coalesce("of_hour", "of_report", F.lit(float(overall or 0.0))).alias("predicted_minutes"))


def long_stay_prediction(
    spark: SparkSession, data_dir: str, min_days: int = 7, as_of="2026-04-30", cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Probability that a stay exceeds ``min_days`` from admission-time
    facts (station, service, care type, age, weekday of admission), for
    inpatients still in house.

    It is learned on all stays that began more than ``min_days`` before
    ``as_of``. Their outcome is known, finished or not: a patient still in
    house has stayed longer."""
    t = tables(spark, data_dir)
    v = t.visits.join(t.patients.select("patient_id", "birth_date"), "patient_id", "left")
    until = F.coalesce("discharge_date", F.lit(as_date(as_of)))
    v = v.select(
        "admission_id", "discharge_date", "admit_date",
        F.coalesce(trim_blanks("station"), F.lit("?")).alias("station_key"),
        F.coalesce(trim_blanks("service"), F.lit("?")).alias("service_key"),
        F.coalesce(F.col("care_type"), F.lit("?")).alias("care_key"),
        F.coalesce(F.datediff("admit_date", "birth_date") / 365.25, F.lit(-1.0)).alias("age"),
        F.coalesce(F.dayofweek("admit_date"), F.lit(0)).cast("double").alias("admit_weekday"),
        (F.datediff(until, "admit_date") > min_days).cast("double").alias("label"),
        F.datediff(F.lit(as_date(as_of)), "admit_date").cast("int").alias("days_in_house"),
    )
    train = v.where(F.col("days_in_house") > min_days)
    current = v.where(F.col("discharge_date").isNull() & F.col("care_key").isin(list(cfg.care_types)))
    cats = ["station_key", "service_key", "care_key"]
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[c + "_ix" for c in cats], outputCols=[c + "_oh" for c in cats], handleInvalid="keep")
    features = VectorAssembler(inputCols=[c + "_oh" for c in cats] + ["age", "admit_weekday"], outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    scored = Pipeline(stages=[*indexers, encoder, features, lr]).fit(train).transform(current)
    return scored.select(
        "admission_id", F.col("station_key").alias("station"), "admit_date", "days_in_house",
        vector_to_array("probability")[1].alias("p_long_stay"),
        (F.col("prediction") == 1.0).alias("predicted_long_stay"),
    )


def hourly_profiles(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per routed station: share of its cohort discharges in each hour."""
    from turnaround.operators.cohort import cohort

    t = tables(spark, data_dir)
    c = cohort(t.visits, t.routes, cfg).where(discharge_timestamp().isNotNull())
    per_hour = c.groupBy("station", F.hour(discharge_timestamp()).alias("h")).agg(F.count(F.lit(1)).alias("n"))
    total = per_hour.groupBy("station").agg(F.sum("n").alias("total"))
    shares = per_hour.join(total, "station").select("station", "h", (F.col("n") / F.col("total")).alias("share"))
    wide = shares.groupBy("station").pivot("h", list(range(24))).agg(F.first("share"))
    hours = [str(h) for h in range(24)]
    return wide.select(
        "station", F.array(*[F.coalesce(F.col(f"`{h}`"), F.lit(0.0)) for h in hours]).alias("profile")
    ).join(total, "station")


def station_discharge_profile_clusters(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 11, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Cluster stations by the shape of their hourly discharge profile;
    k-means refines the centres iteratively (k-means|| start)."""
    from pyspark.ml.functions import array_to_vector

    p = hourly_profiles(spark, data_dir, cfg)
    p = p.withColumn("features", array_to_vector("profile"))
    n = p.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=50, featuresCol="features").fit(p)
    out = model.transform(p)
    peak = F.array_position(F.col("profile"), F.array_max("profile")) - 1
    return out.select(
        "station", F.col("prediction").cast("int").alias("cluster"), F.col("total").alias("n_discharges"),
        peak.cast("int").alias("peak_hour"), "profile",
    )
