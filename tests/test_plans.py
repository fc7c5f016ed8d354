"""Physical-plan properties the library relies on for scale."""

import os
import re

from pyspark.sql import functions as F

from cohortlens import queries as Q
from cohortlens.plans import model

from .conftest import data_root
from .panel_rows import answer, panel_frame


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_student_work_needs_no_shuffle(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(Q.risk_profile(spark, folder, "Todos"))
    assert "Exchange" not in plan
    assert "Bucketed: true" in plan or "SelectedBucketsCount" in plan


def test_ranked_reports_use_a_distributed_top_k(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = Q.country_alerts(spark, folder, min_students=1)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_whole_cohort_ranks_avoid_a_single_partition_window(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(Q.risk_quartiles(spark, folder))
    # Positions come from range partitions and per-range offsets, not NTILE over one task.
    assert "ntile" not in plan.lower()


def test_raw_scans_read_only_needed_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    df = Q.dq_foreign_keys(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The sheet is read once, for both of its references.
    assert plan.count("ReadSchema: struct<student_id:bigint,user_id:bigint>") == 1
    assert plan.count("survey_panel.parquet") == 1


def test_staged_answers_are_reused_within_a_session(spark):
    folder = os.path.join(data_root(), "sf0.001")
    a = Q._staged(spark, folder)
    b = Q._staged(spark, folder)
    assert a is b
    assert a.filter(F.size("rules") == 0).count() == Q.panel_scan(spark, folder).count()


def test_staged_answers_are_dealt_by_number_of_rows(spark, monkeypatch):
    # Exact copies take no room in a file, but they do in memory.
    monkeypatch.setattr(model, "ANSWERS_PER_BUCKET", 10)
    sheet = panel_frame(spark, [answer(n, 1) for n in range(1, 51)] * 5)
    staged = model.stage_answers(sheet)
    assert staged.count() == 50
    assert max(int(re.search(r"_(\d+)\.c\d+", f).group(1)) for f in staged.inputFiles()) >= 12


def test_comparing_rows_shuffles_no_wide_rows(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for query in (Q.panel_conflicts, Q.dq_keys):
        plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any("wellbeing_percent" in line for line in shuffles)


def test_measures_are_stored_in_compact_files(spark):
    files = Q.fact_measure(spark, os.path.join(data_root(), "sf0.001")).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
