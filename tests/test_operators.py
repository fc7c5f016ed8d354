import random

from pyspark.sql import functions as F

from cohortlens.operators.dedup import keep_first, keep_latest
from cohortlens.operators.moves import repartition_wide
from cohortlens.operators.positions import ntile_from_position, with_global_position


def test_global_position_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score int")
    got = with_global_position(df, [F.col("score").desc(), F.col("id").asc()], name="pos", total_name="n").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_id = {r["id"]: (r["pos"], r["n"]) for r in got}
    for pos, (i, _) in enumerate(expected, start=1):
        assert by_id[i] == (pos, 500)


def test_global_position_running_weight(spark):
    rows = [(s, c) for s, c in [(5, 3), (1, 2), (9, 1), (3, 4)]]
    df = spark.createDataFrame(rows, "score int, c long")
    got = {r["score"]: r["cum"] for r in with_global_position(df, [F.col("score")], name="cum", weight=F.col("c")).collect()}
    assert got == {1: 2, 3: 6, 5: 9, 9: 10}


def test_global_position_empty(spark):
    df = spark.createDataFrame([], "id long")
    assert with_global_position(df, [F.col("id")]).count() == 0


def _ntile(n, buckets):
    size, rem = divmod(n, buckets)
    out = []
    for g in range(buckets):
        out += [g + 1] * (size + (1 if g < rem else 0))
    return out


def test_ntile_from_position_matches_definition(spark):
    rows = [(n, p) for n in range(1, 23) for p in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, p long")
    got = df.select("n", "p", ntile_from_position(F.col("p"), F.col("n"), 4).alias("q")).collect()
    for r in got:
        assert r["q"] == _ntile(r["n"], 4)[r["p"] - 1]


def test_keep_latest_null_is_earliest_and_copies_collapse(spark):
    rows = [(1, None, "a"), (1, "2024-01-02", "b"), (1, "2024-01-02", "b"), (2, None, "x"), (2, None, "y")]
    df = spark.createDataFrame(rows, "k int, d string, v string").withColumn("d", F.to_date("d"))
    got = {r["k"]: r["v"] for r in keep_latest(df, ["k"], ["d"]).collect()}
    assert got == {1: "b", 2: "y"}


def test_keep_first_takes_lowest(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b")], "k int, s int, v string")
    assert keep_first(df, ["k"], ["s"]).collect()[0]["v"] == "a"


def test_hot_key_is_limited_before_the_shuffle(spark):
    df = spark.range(0, 1000).select((F.col("id") % 2).alias("k"), F.col("id").alias("v"))
    plan = keep_latest(df, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_wide_rows_keep_their_texts_when_moved(spark):
    """Texts with control characters are made up for the test."""
    texts = [None, "", " ", "plain", "\x1e", "\x1f", "\x1e0", "\x1e1\x1f", "\x1f\x1e\x1e1", "añ\n\x00"]
    rows = [(i, a, i * 2, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    df = spark.createDataFrame(rows, "id long, a string, n int, b string")
    moved = repartition_wide(df, 3, "id")
    assert moved.columns == df.columns
    assert sorted(map(tuple, moved.collect())) == rows
