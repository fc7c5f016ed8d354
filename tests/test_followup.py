"""Early warning and follow-up on small sheets of made-up students, with the expected rows
written out."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.plans import followup as FU
from cohortlens.plans import jobs as J
from cohortlens.plans import panel as P
from cohortlens.plans import profile as PF
from cohortlens.plans import reports as R
from cohortlens.plans import scoring as S
from cohortlens.plans.model import SurveyModel

from .panel_rows import answer, panel_frame

ON_ALERT = {"digital_addiction_score": Decimal("30.00")}
UNMEASURED = {"digital_addiction_score": None, "wellbeing_percent": None, "class_attendance_rate": None, "stress_level": None}


def accepted(spark, rows):
    return P.accepted_answers(panel_frame(spark, rows))


def test_alert_history_counts_streaks_over_unmeasured_answers(spark):
    rows = [
        answer(1, 1), answer(1, 2),
        answer(2, 1, **ON_ALERT), answer(2, 2),
        answer(3, 1), answer(3, 3, **ON_ALERT),
        answer(4, 1, **ON_ALERT), answer(4, 2, **UNMEASURED), answer(4, 3, **ON_ALERT), answer(4, 4, **UNMEASURED),
        answer(5, 1, **UNMEASURED),
    ]
    got = {r["student_id"]: tuple(r)[3:] for r in FU.alert_history(accepted(spark, rows)).collect()}
    assert got == {1: (2, 0, None, 0, "never"), 2: (2, 1, 1, 0, "over"), 3: (2, 1, 3, 1, "new"), 4: (2, 2, 1, 2, "lasting")}


def test_alert_rules_meet_the_outcome_known_at_the_time(spark):
    rows = [
        answer(1, 1, **ON_ALERT), answer(1, 2, academic_period="2025-1"),  # the second answer is later than the outcome
        answer(2, 1), answer(3, 1, digital_addiction_score=None), answer(4, 1, **UNMEASURED),
    ]
    day = datetime.date(2024, 9, 1)
    outcomes = [(1, "2024-2", 0, day), (1, "2024-2", 1, day + datetime.timedelta(30)), (2, "2024-1", 0, day), (2, "2024-1", 0, day),
                (3, "2024-1", 1, day), (4, "2024-1", 1, day), (9, "2024-1", 1, day)]
    frame = spark.createDataFrame(outcomes, "student_id long, observed_period string, dropped_out int, recorded_on date")
    got = {r["condition"]: tuple(r)[1:] for r in FU.alert_rule_outcomes(accepted(spark, rows), frame).collect()}
    assert got["addiction"] == (1, 1, Decimal("100.00"), 1, 0, Decimal("0.00"))
    assert got["stress"] == (0, 0, None, 3, 2, Decimal("66.67"))
    assert got["any"] == (1, 1, Decimal("100.00"), 2, 1, Decimal("50.00"))
    empty = FU.alert_rule_outcomes(accepted(spark, rows), frame.limit(0)).collect()
    assert len(empty) == 5 and all(r["met"] == r["unmet"] == 0 for r in empty)


def test_institution_dashboard(spark):
    rows = [
        answer(1, 1), answer(1, 3, digital_addiction_score=Decimal("40.00"), wellbeing_percent=Decimal("40.00"), field_of_study="Arts"),
        answer(2, 1, digital_addiction_score=Decimal("12.00")), answer(3, 1, country="Borea"),
    ]
    got = {r["country"]: tuple(r)[2:] for r in FU.institution_dashboards(accepted(spark, rows)).collect()}
    # Scores: 1.3 * 40 + 7 * 3 + 0.9 * 60 + 0.8 * 10 = 135.00 and 1.3 * 12 + 21 + 36 + 8 = 80.60.
    assert got["Aland"] == (2, 1, Decimal("50.00"), Decimal("107.80"), Decimal("29.00"), Decimal("-20.00"), "Arts", 1, 1, 0)
    assert got["Borea"] == (1, 0, Decimal("0.00"), Decimal("78.00"), Decimal("0.00"), Decimal("0.00"), "Law", 0, 1, 0)


def test_chart_classes(spark):
    alert = {**ON_ALERT, "wellbeing_percent": Decimal("46.00")}
    rows = [answer(1, 1, **alert), answer(2, 1, **alert), answer(3, 1, country="Borea"), answer(4, 1, country="Borea"), answer(5, 1, country="Ceres")]
    classes = R.chart_classes(PF.risk_profile(accepted(spark, rows), "Todos"), min_country=2, min_university=1)
    got = {(r["chart"], r["country"], r["university"]): r["colour"] for r in classes.collect()}
    assert got == {
        ("countries", "Aland", None): "red", ("countries", "Borea", None): "amber",
        ("matrix", "Aland", "Uni A"): "red", ("matrix", "Borea", "Uni A"): "blue", ("matrix", "Ceres", "Uni A"): "blue",
    }


def test_action_plan_keeps_both_risks_apart(spark, tmp_path):
    rows = [answer(1, 1), answer(2, 1, wellbeing_percent=Decimal("40.00")), answer(3, 1, university="Uñi " + "x" * 150)]
    scores = spark.createDataFrame([(1, "Alto", "call"), (2, "Bajo", "wait")], "student_id long, risk_level string, recommendation string")
    sheet = panel_frame(spark, rows)
    plan = FU.student_action_plan(PF.risk_profile(P.accepted_answers(sheet), "Todos"), scores)
    written = FU.write_action_plan(plan, SurveyModel(sheet).university_lookup, str(tmp_path / "plan"))
    got = {r["student_id"]: tuple(r)[5:] for r in written.collect()}
    assert got == {
        1: ("prevention", "Medio", "Seguimiento academico", "Alto", "Seguimiento inmediato"),
        2: ("critical", "Alto", "Tutoria y bienestar", "Bajo", "wait"),
        3: ("prevention", "Medio", "Seguimiento academico", None, None),
    }
    alone = spark.read.parquet(str(tmp_path / "plan" / "university_id=1"))
    assert sorted(r["student_id"] for r in alone.collect()) == [1, 2]


def made_up_accounts(spark):
    when = datetime.datetime(2024, 1, 1)
    rows = [
        (1001, "a@example.com", "a", "x", when, "estudiante", None), (1002, "b@example.com", "b", "x", when, "docente", None),
        (1003, "c@example.com", "c", "x", when, "estudiante", None), (1004, "c@example.com", "c", "x", when, "estudiante", None),
        (1005, "e@example.com", "e", "x", when, "administrador", 7),
    ]
    return spark.createDataFrame(
        rows, "user_id long, email string, user_name string, password string, created_at timestamp_ntz, role string, employee_id long")


def test_quarantine_names_the_rules_and_profiles_have_no_credentials(spark):
    day = datetime.date(2020, 1, 1)
    staff = spark.createDataFrame(
        [(7, "A", "B", day, "Data Analyst"), (8, "C", "D", day, "Data analyst")],
        "employee_id long, first_name string, last_name string, hire_date date, job_role string")
    model = SurveyModel(panel_frame(spark, [answer(1, 1), answer(2, 1)]), made_up_accounts(spark), staff)
    out = J.quarantine_tables(model)
    assert "password" not in out["rejected_accounts"].columns
    assert {r["user_id"]: r["rules"] for r in out["rejected_accounts"].collect()} == {
        1002: ["role_domain"], 1003: ["email_unique", "user_name_unique"], 1004: ["email_unique", "user_name_unique"]}
    assert {r["employee_id"]: r["rules"] for r in out["rejected_staff"].collect()} == {8: ["job_role_domain", "one_account"]}
    assert [(r["student_id"], r["rules"]) for r in out["rejected_students"].collect()] == [(2, ["valid_account"])]
    assert [tuple(r) for r in model.dim_employee.collect()] == [(7, "A", "B", day, "Data Analyst", 1005)]
    assert [tuple(r) for r in model.dim_student.collect()] == [(1, "Female", 1, 1, 1001)]

    profiles = J.account_profiles(model)
    assert "password" not in profiles.columns
    assert {r["user_id"]: r["context"] for r in profiles.collect()} == {1001: "Uni A / Law", 1005: None}
    assert J.account_profiles(model, "a@example.com").count() == 1
    assert J.account_profiles(model, "A@example.com").count() == 0


def test_saved_model_gives_its_own_probabilities(spark, tmp_path):
    # Made-up students whose motivation decides whether they leave.
    level = lambda n: Decimal(n % 10)
    rows = [answer(n, 1, academic_motivation=level(n), family_income_level="HIGH") for n in range(1, 61)]
    accounts = spark.range(1, 61).select(
        (F.col("id") + 1000).alias("user_id"), F.format_string("u%d@example.com", "id").alias("email"), F.format_string("u%d", "id").alias("user_name"),
        F.lit("x").alias("password"), F.lit("2024-01-01").cast("timestamp_ntz").alias("created_at"), F.lit("estudiante").alias("role"),
        F.lit(None).cast("long").alias("employee_id"))
    features = S.dropout_features(SurveyModel(panel_frame(spark, rows), accounts))
    outcomes = spark.range(1, 61).select(
        F.col("id").alias("student_id"), F.lit("2024-1").alias("observed_period"),
        ((F.col("id") % 10 < 4) != (F.col("id") % 7 == 0)).cast("int").alias("dropped_out"), F.lit("2024-09-01").cast("date").alias("recorded_on"))
    path = str(tmp_path / "model")
    fitted = S.fit_dropout(S.encode_features(features), outcomes, path)
    saved = {r["student_id"]: r["p"] for r in S.score_with_saved_model(features, path).collect()}
    formula = {r["student_id"]: r["p"] for r in S.score_students(features, fitted.coefficients).collect()}
    assert len(saved) == 60 and all(abs(saved[n] - formula[n]) < 1e-9 for n in saved)
    assert saved[1] > saved[8]
