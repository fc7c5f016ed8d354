"""Dropout scoring, ranked lists, quantiles and ranks against direct computations."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cohortlens import queries as Q
from cohortlens.plans import scoring as S
from cohortlens.sources.readers import Inputs

from .conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def scored(spark, folder):
    return Q._scored(spark, folder).cache()


def test_probability_matches_the_logistic_formula(scored):
    rows = scored.limit(200).collect()
    features = {r["student_id"]: r for r in scored.sparkSession.createDataFrame(rows).collect()}
    assert features
    frame = S.encode_features(Q.dropout_features(scored.sparkSession, os.path.join(data_root(), "sf0.01")))
    enc = {r["student_id"]: r for r in frame.collect()}
    c = S.DEFAULT_COEFFICIENTS
    for r in rows:
        x = enc[r["student_id"]]
        z = c["intercept"] + sum(c[f] * x[f] for f in S.FEATURES)
        p = 1 / (1 + math.exp(-z))
        assert abs(r["p"] - p) < 1e-12
        assert abs(r["dropout_probability"] - p) <= 0.00005 + 1e-12
        level = "Alto" if p >= 0.70 else "Medio" if p >= 0.35 else "Bajo"
        assert r["risk_level"] == level


def test_risk_mixed_takes_level_quotas_in_ranking_order(scored):
    rows = sorted(scored.collect(), key=lambda r: (-r["dropout_probability"], r["student_id"]))
    quota = {"Alto": 4, "Medio": 3, "Bajo": 3}
    taken = []
    for r in rows:
        if quota[r["risk_level"]] > 0:
            quota[r["risk_level"]] -= 1
            taken.append(r["student_id"])
    got = [r["student_id"] for r in S.risk_mixed(scored, None, 10).collect()]
    assert got == taken[:10]


def test_risk_top_and_counts(scored):
    rows = sorted(scored.collect(), key=lambda r: (-r["dropout_probability"], r["student_id"]))
    assert [r["student_id"] for r in S.risk_top(scored, None, 7).collect()] == [r["student_id"] for r in rows[:7]]
    for r in S.risk_counts(scored).collect():
        assert r["alto"] + r["medio"] + r["bajo"] == r["students_evaluated"]


def test_threshold_sweep_never_grows(scored):
    rows = S.threshold_sweep(scored, [0.1, 0.35, 0.5, 0.9]).orderBy("threshold").collect()
    flagged = [r["flagged"] for r in rows]
    assert flagged == sorted(flagged, reverse=True)
    n = scored.count()
    assert all(r["evaluated"] == n for r in rows)
    assert rows[1]["flagged"] == scored.filter(F.col("p") >= 0.35).count()


def test_fit_reaches_the_held_out_auc(spark, folder):
    rows = Q.feature_row(spark, folder)
    outcomes = Inputs(spark, folder).outcomes
    fitted = S.fit_dropout(rows, outcomes)
    assert set(fitted.coefficients) == set(S.FEATURES) | {"intercept"}
    ev = S.evaluate_dropout(fitted, rows, outcomes).orderBy("threshold").collect()
    floor = 0.70 if ev[0]["n_test"] >= 2000 else 0.60
    assert ev[0]["auc"] >= floor
    assert ev[0]["recall"] >= ev[1]["recall"]


def test_approx_quantiles_are_within_tolerance(spark, folder):
    profile = Q.risk_profile(spark, folder, "Todos").filter(F.col("score").isNotNull())
    by_country = {}
    for r in profile.select("country", "score").collect():
        by_country.setdefault(r["country"], []).append(float(r["score"]))
    got = Q.approx_score_quantiles(spark, folder).collect()
    assert len(got) == len(by_country)
    for r in got:
        values = sorted(by_country[r["country"]])
        n = len(values)
        assert r["n_scores"] == n
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1e-9


def test_percent_rank_laws(spark, folder):
    rows = Q.risk_percent_rank(spark, folder).collect()
    assert all(0.0 <= r["pct_rank"] <= 1.0 for r in rows)
    by_score = {}
    for r in rows:
        by_score.setdefault(r["score"], set()).add(r["pct_rank"])
    assert all(len(v) == 1 for v in by_score.values())


def test_mixed_list_of_every_institution_equals_the_single_institution_list(scored):
    by_inst = S.risk_mixed_by_institution(scored, 10).collect()
    some = sorted({r["university_id"] for r in by_inst})[:3]
    for uid in some:
        single = [r["student_id"] for r in S.risk_mixed(scored, uid, 10).collect()]
        many = [r["student_id"] for r in sorted((r for r in by_inst if r["university_id"] == uid), key=lambda r: r["rank"])]
        assert many == single


class _Fitted(Exception):
    pass


@pytest.mark.parametrize("query", [Q.fit_dropout, Q.dropout_model_evaluation, Q.saved_model_scores])
def test_features_are_derived_once_before_fitting(spark, folder, monkeypatch, query):
    def fit(rows, *_):
        raise _Fitted(rows._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(S, "fit_dropout", fit)
    with pytest.raises(_Fitted) as plan:
        query(spark, folder)
    assert "Exchange" not in str(plan.value)
