"""Latest state of every student, shared by the dashboard reports.

The latest answer within a period and the student's baseline institution come
out of one grouping by student (``min``/``max`` of structs), so a profile costs a
single shuffle of the accepted answers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rules import (
    ALL,
    PERIOD_SURVEYS,
    alert_count,
    alert_flag,
    code_value,
    priority_score,
    pseudonym,
    survey_period_filter,
)
from cohortlens.plans.panel import ACCEPTED_ANSWERS_SQL
from cohortlens.sources.schemas import ALERT_METRICS, CODE_MAPS, METRIC_IDS

PROFILE_COLUMNS = [
    "student_id", "survey_number", "country", "university", "field_of_study",
    "addiction", "wellbeing", "attendance", "stress", "alert_flag", "alerts", "score",
]


def with_risk_columns(df: DataFrame) -> DataFrame:
    """Add alert_flag, alerts and score from addiction, wellbeing, attendance, stress."""
    a, w, t, s = (F.col(c) for c in ("addiction", "wellbeing", "attendance", "stress"))
    return df.withColumns(
        {"alert_flag": alert_flag(a, w, t, s), "alerts": alert_count(a, w, t, s), "score": priority_score(a, w, t, s)}
    )


def risk_profile(accepted: DataFrame, period: str = "2025-1") -> DataFrame:
    """One row per student: the latest accepted answer within ``period`` with its four
    alert metrics, alert flag, number of alerts and priority score; the institution is
    that of the student's first answer. Students whose chosen answer has all four
    metrics NULL are left out (no fall back to an older answer)."""
    in_period = survey_period_filter(F.col("survey_number"), period)
    latest = F.struct(
        F.col("survey_number"),
        F.col("field_of_study"),
        *[F.col(src).alias(name) for name, src in ALERT_METRICS.items()],
    )
    per_student = accepted.groupBy("student_id").agg(
        F.min(F.struct("survey_number", "country", "university")).alias("_base"),
        F.max(F.when(in_period, latest)).alias("_latest"),
    )
    rows = per_student.filter(F.col("_latest").isNotNull()).select(
        "student_id",
        F.col("_latest.survey_number").alias("survey_number"),
        F.col("_base.country").alias("country"),
        F.col("_base.university").alias("university"),
        F.col("_latest.field_of_study").alias("field_of_study"),
        *[F.col(f"_latest.{name}").cast("decimal(12,2)").alias(name) for name in ALERT_METRICS],
    )
    any_metric = F.lit(False)
    for name in ALERT_METRICS:
        any_metric = any_metric | F.col(name).isNotNull()
    return with_risk_columns(rows.filter(any_metric)).select(*PROFILE_COLUMNS)


def latest_per_student(answers: DataFrame, period: str = ALL, columns: Sequence[str] = ()) -> DataFrame:
    """The answer with the highest survey_number per student, the period filter applied first."""
    keep = [c for c in columns if c not in ("student_id", "survey_number")]
    filtered = answers.filter(survey_period_filter(F.col("survey_number"), period))
    out = filtered.groupBy("student_id").agg(F.max(F.struct("survey_number", *keep)).alias("_l"))
    return out.select("student_id", F.col("_l.survey_number").alias("survey_number"), *[F.col(f"_l.{c}").alias(c) for c in keep])


def latest_assessment(answers_with_ids: DataFrame, period: str = ALL) -> DataFrame:
    out = latest_per_student(answers_with_ids, period, ["assessment_id"])
    return out.select("student_id", "survey_number", F.col("assessment_id").cast("long"))


def student_of_account(dim_student: DataFrame) -> DataFrame:
    """One student per account (user_id): the smallest student_id when several students
    name the same account, so account-level outputs keep one row per account."""
    return dim_student.groupBy(F.col("usuario_id").alias("user_id")).agg(F.min("student_id").alias("student_id"))


def latest_field(dim_user: DataFrame, dim_student: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every account with its student (if any) and that student's latest field of study."""
    fields = latest_per_student(accepted, ALL, ["field_of_study"]).select("student_id", "field_of_study")
    students = student_of_account(dim_student)
    return (
        dim_user.select("user_id")
        .join(students, "user_id", "left")
        .join(fields, "student_id", "left")
        .select("user_id", "student_id", "field_of_study")
    )


def answer_metrics(accepted: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """(student_id, survey_number, metric columns) of accepted answers, coded answers as numbers."""
    cols = [(code_value(m, F.col(m)) if m in CODE_MAPS else F.col(m)).alias(m) for m in metrics]
    return accepted.select("student_id", "survey_number", *cols)


def pivot_measures(measure: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """EAV -> wide for the chosen metrics: one row per assessment_id with a column per metric."""
    ids = [METRIC_IDS[m] for m in metrics]
    chosen = measure.filter(F.col("metric_id").isin(ids))
    return chosen.groupBy("assessment_id").agg(
        *[F.max(F.when(F.col("metric_id") == METRIC_IDS[m], F.col("metric_value"))).alias(m) for m in metrics]
    )


def metric_profile(measure: DataFrame, latest: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Chosen metrics of each student's latest assessment, one row per student that has
    at least one of them."""
    wide = pivot_measures(measure, metrics)
    return latest.select("student_id", "assessment_id").join(wide, "assessment_id").select("student_id", *metrics)


def pseudonyms(accepted: DataFrame) -> DataFrame:
    return accepted.select("student_id").distinct().select("student_id", pseudonym(F.col("student_id")).alias("label"))


def resolve_entity(universities: DataFrame, text: str) -> DataFrame:
    """At most one institution for a typed name: exact match first, then a
    case-insensitive substring match; ties by name, then country (code point order).

    ``universities`` has university_id, university_name, country. ``text`` is taken
    literally (``%`` and ``_`` are ordinary characters) and its spaces are kept.
    """
    if not text:
        raise ValueError("text must be a non-empty institution name")
    name = F.col("university_name")
    exact = name == F.lit(text)
    contains = F.contains(F.lower(name), F.lower(F.lit(text)))
    return (
        universities.filter(exact | contains)
        .orderBy(F.when(exact, 0).otherwise(1), name.asc(), F.col("country").asc())
        .limit(1)
        .select("university_id", "university_name", "country")
    )


# ---- reference SQL (DuckDB) ----

def risk_profile_sql_cte(period: str = "2025-1") -> str:
    """DuckDB CTEs ending in ``profile`` for the given dashboard period."""
    lo, hi = PERIOD_SURVEYS.get(period, (1, 6))
    conds = [
        "coalesce(addiction >= 25, false)",
        "coalesce(wellbeing < 45, false)",
        "coalesce(attendance < 80, false)",
        "coalesce(stress >= 7, false)",
    ]
    return f"""{ACCEPTED_ANSWERS_SQL},
base AS (SELECT student_id, country, university FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY survey_number) AS _b FROM accepted) WHERE _b = 1),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY survey_number DESC) AS _l
  FROM accepted WHERE survey_number BETWEEN {lo} AND {hi}) WHERE _l = 1),
chosen AS (
  SELECT l.student_id, l.survey_number, b.country, b.university, l.field_of_study,
         l.digital_addiction_score AS addiction, l.wellbeing_percent AS wellbeing,
         l.class_attendance_rate AS attendance, l.stress_level AS stress
  FROM latest l JOIN base b USING (student_id)
  WHERE NOT (l.digital_addiction_score IS NULL AND l.wellbeing_percent IS NULL
             AND l.class_attendance_rate IS NULL AND l.stress_level IS NULL)),
profile AS (
  SELECT *, CASE WHEN {' OR '.join(conds)} THEN 1 ELSE 0 END AS alert_flag,
         ({' + '.join(f'CASE WHEN {c} THEN 1 ELSE 0 END' for c in conds)}) AS alerts,
         CAST(1.30 * addiction + 7.00 * stress + 0.90 * (100 - wellbeing) + 0.80 * (100 - attendance) AS DECIMAL(18,4)) AS score
  FROM chosen)"""


RISK_PROFILE_SQL = f"WITH {risk_profile_sql_cte('2025-1')}\nSELECT * FROM profile"

PSEUDONYMS_SQL = """WITH """ + ACCEPTED_ANSWERS_SQL + """
SELECT DISTINCT student_id, 'EST-' || right('00000' || CAST(student_id AS VARCHAR), 5) AS label FROM accepted"""
