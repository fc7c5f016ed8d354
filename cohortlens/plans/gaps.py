"""Follow-up list for students whose panel of surveys is incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.schemas import SURVEYS_PER_PANEL


def missing_surveys(sheet: DataFrame, accepted: DataFrame, submissions: DataFrame, ingested: DataFrame) -> DataFrame:
    """Every survey a student of the sheet still lacks: ``rejected`` when an answer came but
    was not taken, else ``absent``; with the last survey that the student does have.

    All four frames hold (student_id, survey_number): the rows of the sheet, its accepted
    answers, the messages received and those ingested. Only numbers within the panel are
    gathered, so a student takes a few bytes however often it answered."""
    parts = [(sheet, True, False), (accepted, True, True), (submissions, False, False), (ingested, False, True)]
    seen = None
    for frame, known, held in parts:
        rows = frame.select("student_id", "survey_number", F.lit(known).alias("known"), F.lit(held).alias("held"))
        seen = rows if seen is None else seen.unionByName(rows)
    number = F.when(F.col("survey_number").between(1, SURVEYS_PER_PANEL), F.col("survey_number"))
    students = (
        seen.where("student_id is not null").groupBy("student_id")
        .agg(F.max("known").alias("known"), F.collect_set(number).alias("came"), F.collect_set(F.when(F.col("held"), number)).alias("held"))
        .where("known")
    )
    panel = F.sequence(F.lit(1), F.lit(SURVEYS_PER_PANEL))
    return students.select(
        "student_id", F.explode(F.array_except(panel, "held")).alias("survey_number"), "came", F.array_max("held").alias("last_survey"),
    ).select("student_id", "survey_number", F.when(F.array_contains("came", F.col("survey_number")), "rejected").otherwise("absent").alias("reason"), "last_survey")
