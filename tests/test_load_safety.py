"""Loads, merges and parameters that must not lose, repeat or overwrite anything."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens import queries as Q
from cohortlens.plans import reports as R
from cohortlens.plans.model import SurveyModel
from cohortlens.streaming import merge as M
from tests.conftest import data_root


def test_an_older_survey_never_replaces_a_newer_profile(spark, tmp_path):
    accepted = Q._accepted(spark, os.path.join(data_root(), "sf0.001"))
    student = accepted.groupBy("student_id").agg(F.max("survey_number").alias("n")).where("n <= 3").first()["student_id"]
    store = str(tmp_path / "profile")
    M.write_profile(M.profile_from_scratch(accepted), store, 4)
    answer = lambda survey: spark.createDataFrame(
        [(student, survey, metric, 10.0) for metric in M.METRIC_IDS.values()],
        "student_id long, survey_number int, metric_id int, metric_value double",
    )
    for survey in (5, 4):
        M.merge_profile(spark, store, accepted, answer(survey), 4)
        row = M.read_profile(spark, store).where(F.col("student_id") == student).collect()
        assert [r.survey_number for r in row] == [5]


def test_account_times_keep_their_hour_in_any_session_zone(spark):
    created = dt.datetime(2024, 3, 10, 2, 30, 15, 250000)  # skipped by clocks in New York
    accounts = spark.createDataFrame(
        [(1, "a@b.example", "a", "x", created, "estudiante", None)],
        "user_id long, email string, user_name string, password string, created_at timestamp_ntz, role string, employee_id long",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        model = SurveyModel(accounts, accounts)
        assert model.dim_user.first()["created_at"] == created.replace(microsecond=0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_country_year_and_term_come_together(spark):
    with pytest.raises(ValueError):
        Q.parametric_report(spark, "unused", country="Chile")


def test_chart_labels_end_at_a_word_and_bubbles_are_relative(spark):
    rows = spark.createDataFrame(
        [("Short name", "Alto", 1.0, 2.0, 8), ("The Very Long Name of a School of Applied Arts", "Bajo", 1.0, 2.0, 2)],
        "university string, risk string, x double, y double, alerts long",
    )
    got = {r.label: r["size"] for r in R.chart_frame(rows, "matrix").collect()}
    assert got == {"Short name": 100.0, "The Very Long Name of a School…": 25.0}
