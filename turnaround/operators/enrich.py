"""Attaching patient names and the attending doctor to visits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnaround.functions.text import trim_blanks


def patient_names(patients: DataFrame) -> DataFrame:
    return patients.select(
        "patient_id", trim_blanks("first_name").alias("first_name"), trim_blanks("last_name").alias("last_name")
    )


def doctor_names(doctors: DataFrame) -> DataFrame:
    return doctors.select("doctor_id", trim_blanks("doctor_name").alias("attending"))


def with_patient_doctor(visits: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Left joins on the unique patient and doctor keys: no visit is lost or
    repeated, and unknown or null keys give null names."""
    return visits.join(patient_names(patients), "patient_id", "left").join(doctor_names(doctors), "doctor_id", "left")
