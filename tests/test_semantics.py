"""Hand-made sheets (made-up students) for the rules the reports must keep."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.plans import panel as P
from cohortlens.plans import profile as PF
from cohortlens.plans import reports as R
from cohortlens.plans.model import SurveyModel

from .panel_rows import answer, panel_frame


def test_latest_is_chosen_within_the_period(spark):
    rows = [answer(1, s) for s in range(1, 6)]
    accepted = P.accepted_answers(panel_frame(spark, rows))
    assert PF.risk_profile(accepted, "2025-1").first()["survey_number"] == 3
    assert PF.risk_profile(accepted, "Todos").first()["survey_number"] == 5
    assert PF.risk_profile(accepted, "2025-2").first()["survey_number"] == 5


def test_latest_without_metrics_does_not_fall_back(spark):
    empty = {"digital_addiction_score": None, "wellbeing_percent": None, "class_attendance_rate": None, "stress_level": None}
    rows = [answer(1, 1), answer(1, 2, **empty), answer(2, 1)]
    accepted = P.accepted_answers(panel_frame(spark, rows))
    assert [r["student_id"] for r in PF.risk_profile(accepted, "Todos").collect()] == [2]


def test_rejected_latest_row_is_not_replaced_by_an_older_one(spark):
    rows = [
        answer(1, 1, reception_date=datetime.date(2024, 3, 5), stress_level=Decimal("1.00")),
        answer(1, 1, reception_date=datetime.date(2024, 3, 9), device_access="Tablet"),
        answer(1, 1, reception_date=datetime.date(2024, 3, 9), device_access="Tablet"),
    ]
    panel = panel_frame(spark, rows)
    assert P.accepted_answers(panel).count() == 0
    assert [r["rules"] for r in P.violations(panel).collect()] == [["device_domain"]]


def test_null_reception_is_the_earliest(spark):
    rows = [answer(1, 1, reception_date=None, stress_level=Decimal("9.00")), answer(1, 1, stress_level=Decimal("2.00"))]
    assert P.accepted_answers(panel_frame(spark, rows)).first()["stress_level"] == Decimal("2.00")


def test_unknown_code_is_quarantined_with_raw_value(spark):
    rows = [answer(1, 1, late_night_usage=" Often "), answer(2, 1, late_night_usage="often"), answer(3, 1, late_night_usage=None)]
    panel = panel_frame(spark, rows)
    quarantine = P.code_quarantine(panel).collect()
    assert [(r["student_id"], r["metric_name"], r["raw_value"]) for r in quarantine] == [(2, "late_night_usage", "often")]
    codes = {r["student_id"]: r["late_night_usage"] for r in P.encode_codes(panel).collect()}
    assert codes == {1: Decimal("2.00"), 3: None}


def test_same_institution_name_in_two_countries_is_two_institutions(spark):
    rows = [answer(1, 1, country="Aland", university="Shared"), answer(2, 1, country="Borea", university="Shared")]
    model = SurveyModel(panel_frame(spark, rows))
    got = [(r["university_id"], r["university_name"], r["country_id"]) for r in model.dim_university.orderBy("university_id").collect()]
    assert got == [(1, "Shared", 1), (2, "Shared", 2)]


def test_age_at_first_survey_decides_the_subtype(spark):
    rows = [answer(1, 1, age=17, guardian_type="Mother", guardian_consent="Yes", financial_autonomy=None, is_employed=None),
            answer(1, 2, age=18), answer(2, 1, age=20)]
    model = SurveyModel(panel_frame(spark, rows))
    assert [r["student_id"] for r in model.sub_minor.collect()] == [1]
    assert [(r["adult_student_id"], r["student_id"]) for r in model.sub_adult.collect()] == [(1, 2)]


def test_risk_filter_applies_after_the_limit(spark):
    rows = []
    sid = 0
    # Four countries of 3 students: alert rates 100, 66.67, 33.33, 0.
    for country, alerts in [("A", 3), ("B", 2), ("C", 1), ("D", 0)]:
        for k in range(3):
            sid += 1
            bad = {"digital_addiction_score": Decimal("30.00")} if k < alerts else {}
            rows.append(answer(sid, 1, country=country, **bad))
    profile = PF.risk_profile(P.accepted_answers(panel_frame(spark, rows)), "2025-1")
    top3 = R.country_alerts(profile, min_students=1, min_rate=0, limit=3)
    assert [r["country"] for r in top3.collect()] == ["A", "B", "C"]
    high = R.country_alerts(profile, min_students=1, min_rate=0, limit=3, risk="Alto")
    assert [r["country"] for r in high.collect()] == ["A", "B"]
    low = R.country_alerts(profile, min_students=1, min_rate=0, limit=3, risk="Bajo")
    assert [r["country"] for r in low.collect()] == ["C"]


def test_ties_under_the_limit_are_broken_by_name(spark):
    rows = [answer(i, 1, country=c) for i, c in enumerate(["Z", "Y", "X", "W"], start=1)]
    profile = PF.risk_profile(P.accepted_answers(panel_frame(spark, rows)), "2025-1")
    got = R.country_alerts(profile, min_students=1, min_rate=0, limit=3)
    assert [r["country"] for r in got.collect()] == ["W", "X", "Y"]


def test_student_counts_once_in_the_field_of_its_latest_answer(spark):
    rows = [answer(1, 1, field_of_study="Law"), answer(1, 2, field_of_study="Arts"), answer(2, 1, field_of_study="Law")]
    profile = PF.risk_profile(P.accepted_answers(panel_frame(spark, rows)), "Todos")
    got = {r["field_of_study"]: r["students"] for r in R.field_heatmap(profile).collect()}
    assert got == {"Arts": 1, "Law": 1}


def test_trend_single_survey_gives_zero_delta(spark):
    rows = [answer(1, 1), answer(2, 1, digital_addiction_score=Decimal("11.00"))]
    answers = PF.answer_metrics(P.accepted_answers(panel_frame(spark, rows)), list(R.TREND_METRICS.values()))
    t = R.trend(answers, "Todos")
    row = t.first()
    assert row["addiction"] == Decimal("10.50") and row["label"] == "E1"
    d = R.trend_delta(t).first()
    assert (d["first_survey"], d["last_survey"], d["addiction_delta"]) == (1, 1, Decimal("0.00"))
    assert R.trend_delta(t.filter(F.lit(False))).count() == 0


def test_resolve_entity_prefers_exact_then_alphabetical(spark):
    df = spark.createDataFrame(
        [(1, "Beta College", "X"), (2, "Alpha College", "X"), (3, "college", "Y"), (4, "100% College", "Z")],
        "university_id int, university_name string, country string")
    assert PF.resolve_entity(df, "college").first()["university_id"] == 3
    assert PF.resolve_entity(df, "COLLEGE").first()["university_id"] == 4
    assert PF.resolve_entity(df, "0%").first()["university_id"] == 4
    assert PF.resolve_entity(df, "nothing").count() == 0


def test_an_account_named_by_two_students_keeps_one_row(spark):
    import os

    from cohortlens import queries as Q

    from .conftest import data_root

    folder = os.path.join(data_root(), "odd")
    out = Q.latest_field(spark, folder)
    assert out.count() == out.select("user_id").distinct().count() == Q.dim_user(spark, folder).count()
    directory = Q.user_directory(spark, folder)
    assert directory.count() == directory.select("user_id").distinct().count()
