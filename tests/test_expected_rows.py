"""Reports and model tables on one small made-up survey, with the expected rows written out."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from cohortlens import queries as Q
from cohortlens.sources import schemas

from .panel_rows import answer, panel_frame

BORLAND = {"country": "Borland", "university": "Uni B", "development_level": "Underdeveloped", "poverty_rate_percent": D("40.00"), "field_of_study": "Arts"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Students 1 and 2 study at Uni A, 3 and 4 at Uni B; student 4 has no account. Employee 2
    has no account either, and account 10 belongs to an unknown employee."""
    path = tmp_path_factory.mktemp("survey")
    rows = [
        answer(1, 1), answer(1, 2), answer(1, 3, digital_addiction_score=D("30.00")), answer(2, 1, stress_level=D("8.00")),
        answer(3, 1, family_income_level=" HIGH ", **BORLAND), answer(4, 1, age=17, guardian_type="Father", guardian_consent="Yes", **BORLAND),
    ]
    created = dt.datetime(2024, 1, 1, 8)
    accounts = [(1000 + s, f"{s}@x.example", f"user{s}", "x", created, "estudiante", None) for s in (1, 2, 3, 5)]
    accounts += [(9, "9@x.example", "admin9", "x", created, "administrador", 1), (10, "10@x.example", "admin10", "x", created, "administrador", 99)]
    staff = [(1, "Ana", "One", created.date(), "Data Analyst"), (2, "Bo", "Two", created.date(), "Data Analyst")]
    panel_frame(spark, rows).write.parquet(f"{path}/survey_panel.parquet")
    for name, found in (("accounts", accounts), ("staff", staff), ("submissions", []), ("dropout_outcomes", [])):
        spark.createDataFrame(found, schemas.INPUT_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_model_tables(spark, folder):
    assert rows(Q.dim_country_indicator(spark, folder)) == [
        (1, 2025, D("10.00"), D("80.00"), D("50.00"), 1), (2, 2025, D("40.00"), D("80.00"), D("50.00"), 2),
    ]
    assert rows(Q.bridge_nationality(spark, folder)) == [(1, 1), (1, 2), (1, 3), (1, 4)]
    assert rows(Q.fk_resolution(spark, folder)) == [
        ("account", 10, "employee_id", 99), ("staff", 2, "account", None), ("student", 4, "user_id", 1004),
    ]
    assert dict(rows(Q.dq_counts(spark, folder))) == {
        "development_level": 2, "country": 2, "country_indicator": 2, "university": 2, "device_type": 1, "academic_period": 1,
        "field_of_study": 2, "metric_definition": 32, "user": 6, "student": 3, "adult_student": 3, "minor_student": 1,
        "nationality": 1, "student_nationality": 4, "employee": 1, "student_assessment": 6, "measure": 6 * 32,
    }


def test_counts_of_the_model(spark, folder):
    assert rows(Q.global_counts(spark, folder)) == [(3, 2, 5)]
    assert rows(Q.summary_counts(spark, folder)) == [(3, 2, 2, 6, 6 * 32)]


def test_reports_of_one_institution(spark, folder):
    sixty, ninety = D("60.00"), D("90.00")
    assert rows(Q.uni_trend(spark, folder, 1)) == [
        (1, "E1", D("10.00"), sixty, ninety, D("5.50"), "Bajo"), (2, "E2", D("10.00"), sixty, ninety, D("3.00"), "Bajo"),
        (3, "E3", D("30.00"), sixty, ninety, D("3.00"), "Bajo"),
    ]
    # Half of them meet the addiction condition, the other half the stress condition.
    assert rows(Q.uni_fields(spark, folder, 1)) == [("Law", 2, D("50.00"), D("0.00"), D("0.00"), D("50.00"), "Bajo")]
    # 1.3 * addiction + 7 * stress + 0.9 * (100 - wellbeing) + 0.8 * (100 - attendance)
    assert rows(Q.uni_students(spark, folder, 1)) == [
        (1, "EST-00001", "Law", D("30.00"), sixty, ninety, D("3.00"), D("104.00"), sixty, 1, "prevention", "Medio"),
        (2, "EST-00002", "Law", D("10.00"), sixty, ninety, D("8.00"), D("113.00"), sixty, 1, "prevention", "Medio"),
    ]


def test_headlines_and_categories(spark, folder):
    kpis = {r.report: (r.kpi, r.kpi_label) for r in Q.report_kpis(spark, folder).collect()}
    # No country or institution is large enough for its report.
    assert kpis["trend"] == (D("20.00"), None) and kpis["countries"] == kpis["universities"] == (None, None)
    assert kpis["fields"] == (D("100.00"), "Law")
    categories = [(r.student_id, r.conditions, r.category, r.quartile, round(r.pct_rank, 3)) for r in Q.executive_category(spark, folder).collect()]
    assert sorted(categories) == [(1, 1, "Medio", 2, 0.667), (2, 1, "Medio", 1, 1.0), (3, 0, "Bajo", 3, 0.0), (4, 0, "Bajo", 4, 0.0)]


def test_directory_and_parametric_report(spark, folder):
    found = [(r.user_id, r.user_role, r.student_id, r.university_name, r.country_name, r.field_of_study) for r in Q.user_directory(spark, folder).collect()]
    assert found == [
        (1001, "estudiante", 1, "Uni A", "Aland", "Law"), (1002, "estudiante", 2, "Uni A", "Aland", "Law"),
        (1003, "estudiante", 3, "Uni B", "Borland", "Arts"), (9, "administrador", None, None, None, None), (10, "administrador", None, None, None, None),
    ]
    report = lambda least: rows(Q.parametric_report(spark, folder, "Aland", 2024, 1, least))
    assert report(90) == [("Uni A", 4, D("90.00"), D("10.00"), D("60.00"), D("15.00"))]
    assert report(90.01) == []


def test_dropout_features(spark, folder):
    found = {r.student_id: r for r in Q.dropout_features(spark, folder).collect()}
    assert sorted(found) == [1, 2, 3]
    one, three = found[1], found[3]
    assert (one.survey_number, one.user_name, one.university, one.country, one.development_level, one.urban_rural, one.age) == (3, "user1", "Uni A", "Aland", "Developed", "Urban", 19)
    assert (three.poverty_rate_percent, three.development_level, three.family_income_level) == (D("40.00"), "Underdeveloped", D("3.00"))
