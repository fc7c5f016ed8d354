from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.functions import rules as R


def test_pseudonym_keeps_last_five_digits(spark):
    df = spark.createDataFrame([(7,), (123,), (1234567,), (99999,)], "id long")
    got = {r["id"]: r["l"] for r in df.select("id", R.pseudonym(F.col("id")).alias("l")).collect()}
    assert got == {7: "EST-00007", 123: "EST-00123", 1234567: "EST-34567", 99999: "EST-99999"}


def test_codes_trim_spaces_and_respect_case(spark):
    df = spark.createDataFrame([(" LOW ",), ("low",), ("HIGH",), (None,), ("N/A",)], "v string")
    got = df.select(R.code_value("family_income_level", F.col("v")).alias("c"),
                    R.code_unknown("family_income_level", F.col("v")).alias("u")).collect()
    assert [(r["c"], r["u"]) for r in got] == [
        (Decimal("1.00"), False), (None, True), (Decimal("3.00"), False), (None, False), (None, True)]


def test_alert_rule_treats_null_as_not_met(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), ("25", "50", "90", "1"), ("1", "44.99", "90", "1"), ("1", "60", "90", "7")],
        "a string, w string, t string, s string",
    ).select(*[F.col(c).cast("decimal(12,2)").alias(c) for c in "awts"])
    got = df.select(R.alert_flag(*[F.col(c) for c in "awts"]).alias("f"), R.alert_count(*[F.col(c) for c in "awts"]).alias("n")).collect()
    assert [(r["f"], r["n"]) for r in got] == [(0, 0), (1, 1), (1, 1), (1, 1)]


def test_priority_score_is_exact(spark):
    df = spark.createDataFrame([("10.00", "60.00", "90.00", "3.00")], "a string, w string, t string, s string").select(
        *[F.col(c).cast("decimal(12,2)").alias(c) for c in "awts"])
    score = df.select(R.priority_score(F.col("a"), F.col("w"), F.col("t"), F.col("s")).alias("x")).first()["x"]
    assert score == Decimal("13.0") + Decimal("21.0") + Decimal("36.0") + Decimal("8.0")


def test_mean_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([("0.12",), ("0.13",), (None,)], "v string").select(F.col("v").cast("decimal(12,2)").alias("v"))
    assert df.agg(R.mean_2dp(F.col("v")).alias("m")).first()["m"] == Decimal("0.13")
    empty = df.filter("v IS NULL").agg(R.mean_2dp(F.col("v")).alias("m")).first()["m"]
    assert empty is None


def test_levels_and_zones(spark):
    df = spark.createDataFrame([(58.0, 49.0), (56.0, 60.0), (10.0, None)], "x double, y double").select(
        F.col("x").cast("decimal(12,2)").alias("x"), F.col("y").cast("decimal(12,2)").alias("y"))
    got = df.select(R.rate_level(F.col("x")).alias("r"), R.institution_zone(F.col("x"), F.col("y")).alias("z")).collect()
    assert [(r["r"], r["z"]) for r in got] == [("Alto", "critical"), ("Medio", "prevention"), ("Bajo", "monitoring")]
    p = spark.createDataFrame([(0.7,), (0.35,), (0.3499,)], "p double")
    assert [r[0] for r in p.select(R.dropout_level(F.col("p"))).collect()] == ["Alto", "Medio", "Bajo"]
