"""Reports over a published model folder instead of the raw sheet.

Once ``load_survey_model`` has published a model, dashboards read the star schema:
the measure fact is filtered to the few metrics a report needs (the folder is
partitioned by metric_id, so the other metrics' files are never opened) and pivoted
back per assessment, then joined to the assessment fact and the dimensions. The
result has the columns of the cleaned answers the report functions take, so every
report runs unchanged on either input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortlens.plans import reports as R
from cohortlens.plans.model import MODEL_TABLES
from cohortlens.plans.profile import pivot_measures, risk_profile
from cohortlens.sources.writers import read_model


def read_published(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    return read_model(spark, target, list(MODEL_TABLES))


def answers_from_model(tables: dict[str, DataFrame], metrics: Sequence[str], every_assessment: bool = False) -> DataFrame:
    """One row per assessment of a student in the student table (with ``every_assessment``
    also of other students, without country and institution): student_id,
    survey_number, academic_period, field_of_study, the student's country and
    institution, and the chosen metrics (NULL when the assessment has no such measure).
    Assessments without any of the chosen measures are kept with NULL metrics."""
    measures = pivot_measures(tables["measure"], metrics)
    students = (
        tables["student"].select("student_id", "university_id")
        .join(tables["university"].select("university_id", F.col("university_name").alias("university"), "country_id"), "university_id")
        .join(tables["country"].select("country_id", F.col("country_name").alias("country")), "country_id")
        .select("student_id", "country", "university")
    )
    periods = tables["academic_period"].select(
        "academic_period_id",
        F.concat(F.col("period_year").cast("string"), F.lit("-"), F.col("period_term").cast("string")).alias("academic_period"),
    )
    return (
        tables["student_assessment"]
        .select("assessment_id", "student_id", F.col("survey_number").cast("int"), "field_of_study_id",
                "academic_period_id", "reception_date")
        .join(students, "student_id", "left" if every_assessment else "inner")
        .join(tables["field_of_study"], "field_of_study_id", "left")
        .join(periods, "academic_period_id", "left")
        .join(measures, "assessment_id", "left")
        .select(
            "student_id", "survey_number", "academic_period", "reception_date", "field_of_study", "country", "university",
            *[F.col(m).cast("decimal(12,2)").alias(m) for m in metrics],
        )
    )


def report_values(name: str, rows: DataFrame, country: str | None, label: str) -> DataFrame:
    """A report's rows in long form: one row per report row and numeric column."""
    measures = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and f.name != "survey_number"]
    named = rows.select(
        F.lit(name).alias("report"), (F.col(country) if country else F.lit(None).cast("string")).alias("country"),
        F.col(label).alias("label"), "risk", *[F.col(m).cast("decimal(14,2)").alias(m) for m in measures],
    )
    long = named.unpivot(["report", "country", "label", "risk"], measures, "measure", "value")
    return long.select("report", "country", "label", "measure", "value", "risk")


def stored_reports(tables: dict[str, DataFrame], period: str = "2025-1") -> DataFrame:
    """The five dashboard reports, in long form, from the tables of a published model.

    Trend and fields cover every stored assessment; the reports on countries and
    institutions cover the students of the student table, who have one."""
    metrics = list(R.TREND_METRICS.values())
    answers = answers_from_model(tables, metrics, every_assessment=True)
    profile = risk_profile(answers, period)
    placed = profile.where("university is not null")
    return (
        report_values("trend", R.trend(answers, period), None, "label")
        .unionByName(report_values("countries", R.country_alerts(placed), "country", "country"))
        .unionByName(report_values("universities", R.university_priority(placed), "country", "university"))
        .unionByName(report_values("fields", R.field_heatmap(profile), None, "field_of_study"))
        .unionByName(report_values("intervention", R.intervention_matrix(placed), "country", "university"))
    )
