"""Ranks from stored sketches against exact ranks, on made-up scores."""

import random
from bisect import bisect_right

from cohortlens.plans.newcomers import ranked_by_sketches, score_sketches

SCHEMA = "student_id long, country string, score double"


def test_ranks_come_close_to_exact_ones(spark, tmp_path):
    draw = random.Random(4)
    cohort = [(n, draw.choice("AAAAB"), draw.gauss(80, 15)) for n in range(20_000)] + [(-1, "B", None)]
    path = str(tmp_path / "sketches")
    score_sketches(spark.createDataFrame(cohort, SCHEMA).repartition(5)).write.parquet(path)
    stored = spark.read.parquet(path)
    assert {r.country: r.students for r in stored.collect()} == {c: sum(x[1] == c and x[2] is not None for x in cohort) for c in "AB"}

    new = [(n, "C", float(score)) for n, score in enumerate([-1000, 40, 65, 80, 95, 130, 1000])] + [(99, "C", None)]
    scores = sorted(score for *_, score in cohort if score is not None)
    found = {r.student_id: r for r in ranked_by_sketches(stored, spark.createDataFrame(new, SCHEMA)).collect()}
    assert sorted(found) == list(range(7))
    for student, _, score in new[:-1]:
        exact = bisect_right(scores, score) / len(scores)
        assert abs(found[student]["rank"] - exact) < 0.005
        assert found[student].quartile == min(4, int((1 - exact) * 4) + 1)
    nothing = ranked_by_sketches(stored.limit(0), spark.createDataFrame(new[:1], SCHEMA)).first()
    assert (nothing.quartile, nothing["rank"]) == (None, None)
