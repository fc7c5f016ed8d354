"""Reports computed from a published model equal those computed from the raw sheet."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.plans import jobs as J
from cohortlens.plans import profile as PF
from cohortlens.plans import reports as R
from cohortlens.plans import stored as ST
from cohortlens.plans.model import SurveyModel, stage_answers
from cohortlens.sources.readers import Inputs
from cohortlens.sources.schemas import ACCOUNTS_SCHEMA

from .conftest import data_root
from .panel_rows import answer, panel_frame

ALERT = list(R.TREND_METRICS.values())


def test_reports_from_published_model(spark):
    folder = os.path.join(data_root(), "sf0.01")
    inp = Inputs(spark, folder)
    model = SurveyModel(inp.panel, inp.accounts, inp.staff, materialize=True)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    J.load_survey_model(model, target)
    tables = ST.read_published(spark, target)
    answers = ST.answers_from_model(tables, ALERT)

    plan = answers._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [metric_id" in plan and " IN (30,31,18,21)" in plan

    # The student table keeps students with an account; compare on those students.
    members = tables["student"].select("student_id")
    raw = model.accepted.join(members, "student_id", "left_semi")
    for period in ("2025-1", "Todos"):
        got = sorted(map(tuple, PF.risk_profile(answers, period).collect()))
        expected = sorted(map(tuple, PF.risk_profile(raw, period).collect()))
        assert got == expected
    got_trend = R.trend(answers, "Todos").collect()
    exp_trend = R.trend(PF.answer_metrics(raw, ALERT), "Todos").collect()
    assert got_trend == exp_trend
    assert answers.count() == raw.count()

    # The stored reports in long form hold the same figures, trend and fields over every answer.
    stored = {(r["report"], r["country"], r["label"], r["measure"]): r["value"] for r in ST.stored_reports(tables).collect()}
    expected = {
        ("trend", None, r["label"], m): r[m] for r in R.trend(PF.answer_metrics(model.accepted, ALERT)).collect() for m in R.TREND_METRICS
    } | {
        ("fields", None, r["field_of_study"], "students"): r["students"] for r in R.field_heatmap(PF.risk_profile(model.accepted)).collect()
    } | {
        ("universities", r["country"], r["university"], "score"): r["score"] for r in R.university_priority(PF.risk_profile(raw)).collect()
    }
    assert expected.items() <= stored.items()
    assert answers.filter(F.col("country").isNull()).count() == 0


def test_valid_accounts_are_derived_once_for_all_tables(spark):
    """The accounts are made up for the test."""
    made = datetime.datetime(2024, 1, 1)
    accounts = [(1001, "a@example.org", "a", "made-up", made, "estudiante", None), (1002, "b@example.org", "b", "made-up", made, "visitor", None)]
    panel = panel_frame(spark, [answer(1, 1)])
    model = SurveyModel(panel, spark.createDataFrame(accounts, ACCOUNTS_SCHEMA), materialize=True, staged=stage_answers(panel, 2))
    assert "Exchange" not in model.dim_user._jdf.queryExecution().executedPlan().toString()
    assert [r["user_id"] for r in model.dim_user.collect()] == [1001]
    assert "password" not in model.users_with_employee.columns
