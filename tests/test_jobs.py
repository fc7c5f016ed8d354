"""Load/export/validation jobs, round trips, account appends and the profile merge."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens import queries as Q
from cohortlens.plans import jobs as J
from cohortlens.plans import panel as P
from cohortlens.plans import profile as PF
from cohortlens.plans.model import SurveyModel
from cohortlens.sources.readers import Inputs
from cohortlens.sources.schemas import METRIC_NAMES, NUMERIC_METRICS
from cohortlens.streaming import merge as M

from .conftest import data_root


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def _model(spark, folder, materialize=True):
    inp = Inputs(spark, folder)
    return SurveyModel(inp.panel, inp.accounts, inp.staff, materialize)


def test_wide_rebuild_round_trips_the_accepted_answers(spark, small):
    model = _model(spark, small)
    rebuilt = J.wide_panel_rebuild(model.tables())
    accepted = model.accepted.select("student_id", "survey_number", *NUMERIC_METRICS)
    left = rebuilt.select("student_id", "survey_number", *NUMERIC_METRICS)
    assert rebuilt.count() == accepted.count()
    assert left.exceptAll(accepted).count() == 0 and accepted.exceptAll(left).count() == 0
    assert rebuilt.columns[8:] == METRIC_NAMES


def test_fact_measure_row_count_is_non_null_cells(spark, small):
    model = _model(spark, small)
    assert model.fact_measure.count() == model.row_count("measure").first()["rows"]
    back = model.fact_measure.groupBy("assessment_id").pivot("metric_id").agg(F.first("metric_value"))
    assert back.count() == model.fact_assessment.count()


def test_account_append_matches_a_direct_scan(spark, small):
    cutoff = "2024-06-01 00:00:00"
    got = J.account_append(Inputs(spark, small).accounts, cutoff).orderBy("new_user_id").collect()
    rows = Inputs(spark, small).accounts.collect()
    import datetime

    cut = datetime.datetime(2024, 6, 1)
    existing = [r for r in rows if r["created_at"] < cut and r["role"] in ("estudiante", "administrador")]
    seen_e = {r["email"] for r in existing}
    seen_n = {r["user_name"] for r in existing}
    top = max([r["user_id"] for r in existing], default=0)
    expected = []
    for r in sorted([r for r in rows if r["created_at"] >= cut], key=lambda r: (r["created_at"], r["user_name"], r["user_id"])):
        ok = r["role"] in ("estudiante", "administrador") and r["email"] not in seen_e and r["user_name"] not in seen_n
        seen_e.add(r["email"])
        seen_n.add(r["user_name"])
        if ok:
            expected.append((top + len(expected) + 1, r["email"], r["user_name"]))
    assert [(r["new_user_id"], r["email"], r["user_name"]) for r in got] == expected


def test_dashboard_summary_lists_eight_priority_institutions(spark):
    row = Q.dashboard_summary(spark, os.path.join(data_root(), "sf0.01")).first()
    assert row["students"] > 0 and row["latest_survey"] == 6
    assert len(row["priority_universities"]) == 8
    top = [r["university"] for r in Q.university_priority(spark, os.path.join(data_root(), "sf0.01"), period="Todos", limit=8).collect()]
    assert row["priority_universities"] == top


def test_university_dropout_ranking_not_found_is_an_error(spark, small):
    with pytest.raises(LookupError):
        J.university_dropout_ranking(_model(spark, small), "no institution has this name")
    res = J.university_dropout_ranking(_model(spark, small), "Universi", "mixed", 10)
    assert res.evaluated == sum(res.levels.values())
    assert res.rows.count() <= 10


def test_profile_merge_rewrites_a_bucket_that_empties(spark):
    from decimal import Decimal

    from .panel_rows import answer, panel_frame

    accepted = P.accepted_answers(panel_frame(spark, [answer(1, 1)]))
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/profile"
    M.write_profile(PF.risk_profile(accepted, "Todos"), store, 1)
    assert M.read_profile(spark, store).count() == 1
    # An ingested survey 2 without any of the four alert metrics makes it the latest answer.
    measures = spark.createDataFrame([(1, 2, 50, 20, Decimal("7.00"))],
                                     "student_id long, survey_number int, submission_id long, metric_id int, metric_value decimal(12,2)")
    M.merge_profile(spark, store, accepted, measures, 1)
    assert M.read_profile(spark, store).count() == 0


def test_panel_scan_quarantines_rejected_answers(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rejected"
    accepted = Q.panel_scan(spark, small, quarantine_dir=out)
    rejected = spark.read.parquet(out)
    assert rejected.filter(F.size("rules") == 0).count() == 0
    assert accepted.count() == Q.dq_complete_panel(spark, small).first()["assessments"]
    assert sorted(map(tuple, rejected.select("student_id", "survey_number", "rules").collect())) == sorted(
        map(tuple, Q.dq_violations(spark, small).collect()))
