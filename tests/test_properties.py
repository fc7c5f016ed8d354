"""Property tests: whole-cohort ranks equal their textbook definitions on random
cohorts, including many equal scores (one score may hold most of the cohort)."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.plans import segments as SG

scores = st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=60)


def _profile(spark, values):
    rows = [(i + 1, Decimal(v).quantize(Decimal("0.0001"))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "student_id long, score decimal(18,4)")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=scores)
def test_quartiles_match_ntile(spark, values):
    got = {r["student_id"]: r["quartile"] for r in SG.risk_quartiles(_profile(spark, values)).collect()}
    order = sorted(range(len(values)), key=lambda i: (-values[i], i + 1))
    n = len(values)
    size, rem = divmod(n, 4)
    expected = {}
    pos = 0
    for g in range(4):
        for _ in range(size + (1 if g < rem else 0)):
            expected[order[pos] + 1] = g + 1
            pos += 1
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=scores)
def test_percent_rank_matches_definition(spark, values):
    got = {r["student_id"]: r["pct_rank"] for r in SG.risk_percent_rank(_profile(spark, values)).collect()}
    n = len(values)
    for i, v in enumerate(values):
        smaller = sum(1 for w in values if w < v)
        expected = 0.0 if n == 1 else smaller / (n - 1)
        assert abs(got[i + 1] - expected) < 1e-12
