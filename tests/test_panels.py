"""Metric correlations and missing surveys on small sheets of made-up students."""

import statistics
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from cohortlens.plans import panel as P
from cohortlens.plans.correlations import metric_correlations, pair_sums
from cohortlens.plans.gaps import missing_surveys

from .panel_rows import answer, panel_frame


def test_correlations_use_the_answers_that_hold_both_metrics(spark):
    hours = [1, 2, 3, 4, None]
    stress = [2, 4, 5, 9, 1]
    codes = ["LOW", " MIDDLE", "HIGH", "HIGH", "LOW"]
    rows = [
        answer(n, 1, study_hours_per_week=None if h is None else Decimal(h), stress_level=Decimal(s), family_income_level=code)
        for n, (h, s, code) in enumerate(zip(hours, stress, codes), 1)
    ]
    got = {(r["metric_a"], r["metric_b"]): (r["answers"], r["correlation"]) for r in metric_correlations(P.accepted_answers(panel_frame(spark, rows))).collect()}
    assert len(got) == 496
    answers, value = got["study_hours_per_week", "stress_level"]
    assert answers == 4 and value == pytest.approx(11 / (5 * 26) ** 0.5)
    answers, value = got["family_income_level", "stress_level"]
    assert answers == 5 and value == pytest.approx(11 / (4 * 38.8) ** 0.5)
    assert got["sleep_hours", "stress_level"] == (5, None)  # everybody sleeps alike


def test_correlations_of_an_empty_sheet(spark):
    rows = metric_correlations(P.accepted_answers(panel_frame(spark, []))).collect()
    assert len(rows) == 496 and all(r["answers"] == 0 and r["correlation"] is None for r in rows)


def test_missing_surveys(spark):
    keys = lambda rows: spark.createDataFrame(rows, "student_id long, survey_number int")
    complete = [(1, n) for n in range(1, 7)]
    sheet = keys([*complete, (2, 1), (2, 1), (2, 3), (3, 9), (3, None), (None, 1)])
    accepted = keys([*complete, (2, 1)])
    submissions = keys([(2, 4), (2, 5), (8, 1)])
    got = {tuple(r) for r in missing_surveys(sheet, accepted, submissions, keys([(2, 5)])).collect()}
    assert got == {
        (2, 2, "absent", 5), (2, 3, "rejected", 5), (2, 4, "rejected", 5), (2, 6, "absent", 5),
        *[(3, n, "absent", None) for n in range(1, 7)],
    }
    assert missing_surveys(keys([]), keys([]), submissions, keys([])).count() == 0


def test_correlations_combine_tasks_whose_answers_lie_far_apart(spark):
    rows = [
        answer(n, 1, study_hours_per_week=Decimal(9_000_000 * (n > 20) + n), stress_level=Decimal(n * n % 7) if n % 3 else None, sleep_hours=Decimal(1 + (n > 20)))
        for n in range(1, 41)
    ]
    frame = panel_frame(spark, rows).repartitionByRange(4, "student_id")
    got = {(r["metric_a"], r["metric_b"]): (r["answers"], r["correlation"]) for r in metric_correlations(frame).collect()}
    for a, b in (("study_hours_per_week", "stress_level"), ("study_hours_per_week", "sleep_hours"), ("sleep_hours", "stress_level")):
        held = [(float(r[a]), float(r[b])) for r in rows if r[a] is not None and r[b] is not None]
        assert got[a, b] == (len(held), pytest.approx(statistics.correlation(*zip(*held))))


def test_correlations_hand_on_one_row_for_each_pair_and_task():
    answers = pd.DataFrame(np.arange(12.0).reshape(4, 3))
    rows = pd.concat(pair_sums(iter([answers[:1], answers[1:]])))
    assert len(rows) == 3 and set(rows["n"]) == {4}
