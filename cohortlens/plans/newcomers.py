"""Where new students stand in a cohort that was summarised earlier.

Ranking a student exactly takes the scores of all others. A sketch of each country's scores is a
few kilobytes instead; sketches are stored once and grow by merging. Together they tell where the
cohort's scores lie, and so the rank of any score with an error of about half a percentage point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 800
#: Scores between which ranks are told apart.
STEPS = 1000


def score_sketches(profile: DataFrame) -> DataFrame:
    """(country, students, sketch) of the priority scores; students without a score don't count.
    Tasks sketch their own rows first, so a large country is no large group."""
    scored = profile.where("score IS NOT NULL").withColumn("score", F.col("score").cast("double"))
    return scored.groupBy("country").agg(F.count("*").alias("students"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch"))


def ranked_by_sketches(sketches: DataFrame, profile: DataFrame) -> DataFrame:
    """(student_id, score, quartile, rank): for every student of ``profile`` with a score, the
    share of the sketched scores at or below it, and the quarter of the cohort it falls into, 1
    being the quarter with the highest scores. Without any sketch both are null."""
    shares = F.array(*[F.lit((n + 0.5) / STEPS) for n in range(STEPS)])
    whole = sketches.agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    # The driver receives STEPS scores, whatever the number of students.
    steps = None if sketches.isEmpty() else whole.select(F.kll_sketch_get_quantile_double("sketch", shares)).first()[0]
    below = F.lit(None) if steps is None else F.size(F.filter(F.lit(steps), lambda step: step <= F.col("score"))) / STEPS
    rank = below.cast("double")
    ranked = profile.where("score IS NOT NULL").select("student_id", "score", rank.alias("rank"))
    quartile = F.least(F.lit(4), F.floor((1 - F.col("rank")) * 4) + 1).cast("int")
    return ranked.select("student_id", "score", F.when(F.col("rank").isNotNull(), quartile).alias("quartile"), "rank")
