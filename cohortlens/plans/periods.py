"""Analyses by academic period and by calendar: means per term, risk cross-tabs,
running year/quarter/month-to-date totals and the per-institution executive view.

Running totals are computed on pre-aggregated rows (one per institution and month
or day), so the window only ever sees small partitions even when one institution
holds a large share of all answers.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.rules import dec, mean_2dp
from cohortlens.plans.model import period_parts
from cohortlens.plans.panel import baseline_full
from cohortlens.sources.schemas import NUMERIC_METRICS

log = logging.getLogger(__name__)

EXECUTIVE_VIEW = "university_executive_view"


def with_institution(accepted: DataFrame) -> DataFrame:
    """Accepted answers tagged with the student's baseline institution (country, university)."""
    base = baseline_full(accepted).select("student_id", F.col("country").alias("_bc"), F.col("university").alias("_bu"))
    return (
        accepted.drop("country", "university")
        .join(base, "student_id")
        .withColumnRenamed("_bc", "country")
        .withColumnRenamed("_bu", "university")
    )


def wellbeing_by_period(accepted: DataFrame) -> DataFrame:
    w = F.col("wellbeing_percent")
    year, term = period_parts(F.col("academic_period"))
    return (
        accepted.filter(w.isNotNull())
        .groupBy("academic_period")
        .agg(F.count(w).cast("long").alias("answers"), mean_2dp(w).alias("wellbeing"))
        .select("academic_period", year.alias("period_year"), term.alias("period_term"), "answers", "wellbeing")
        .orderBy("period_year", "period_term")
    )


def risk_crosstab(accepted: DataFrame, cut_mid, cut_high) -> DataFrame:
    """Distinct students per period and addiction level (low < cut_mid <= medium < cut_high <= high)."""
    if cut_mid is None or cut_high is None or not (Decimal(str(cut_mid)) < Decimal(str(cut_high))):
        raise ValueError("cut_mid and cut_high are required and cut_mid must be below cut_high")
    score = F.col("digital_addiction_score")
    level = (
        F.when(score < dec(cut_mid), "riesgo_bajo").when(score < dec(cut_high), "riesgo_medio").otherwise("riesgo_alto")
    )
    leveled = accepted.filter(score.isNotNull()).select("academic_period", level.alias("level"), "student_id").distinct()
    levels = ["riesgo_bajo", "riesgo_medio", "riesgo_alto"]
    pivoted = leveled.groupBy("academic_period").pivot("level", levels).count()
    return pivoted.select(
        "academic_period", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in levels]
    ).orderBy("academic_period")


def _check_metric(metric: str) -> None:
    if metric not in NUMERIC_METRICS:
        raise ValueError(f"metric must be a numeric catalog metric, got {metric!r}")


def university_ytd(accepted: DataFrame, metric: str = "ads_clicked_per_week") -> DataFrame:
    _check_metric(metric)
    rows = with_institution(accepted).filter(F.col(metric).isNotNull())
    day = F.col("reception_date")
    monthly = rows.groupBy(
        "country", "university", F.year(day).alias("year"), F.month(day).alias("month")
    ).agg(F.sum(metric).cast("decimal(22,2)").alias("month_total"))
    w = Window.partitionBy("country", "university", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd", F.sum("month_total").over(w).cast("decimal(22,2)"))


def _to_date(accepted: DataFrame, metric: str, grain: str) -> DataFrame:
    _check_metric(metric)
    rows = with_institution(accepted).filter(F.col(metric).isNotNull())
    daily = rows.groupBy("country", "university", F.col("reception_date").alias("day")).agg(
        F.sum(metric).cast("decimal(22,2)").alias("day_total")
    )
    bucket = F.date_trunc(grain, F.col("day"))
    w = Window.partitionBy("country", "university", bucket).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("_to_date", F.sum("day_total").over(w).cast("decimal(22,2)"))


def metric_qtd(accepted: DataFrame, metric: str = "ads_clicked_per_week") -> DataFrame:
    return _to_date(accepted, metric, "quarter").withColumnRenamed("_to_date", "qtd")


def metric_mtd(accepted: DataFrame, metric: str = "ads_clicked_per_week") -> DataFrame:
    return _to_date(accepted, metric, "month").withColumnRenamed("_to_date", "mtd")


def university_executive_view(accepted: DataFrame) -> DataFrame:
    year, term = period_parts(F.col("academic_period"))
    return (
        with_institution(accepted)
        .groupBy("country", "university", "academic_period")
        .agg(
            F.count(F.lit(1)).cast("long").alias("answers"),
            mean_2dp(F.col("class_attendance_rate")).alias("attendance"),
            mean_2dp(F.col("productivity_score")).alias("productivity"),
            mean_2dp(F.col("wellbeing_percent")).alias("wellbeing"),
            mean_2dp(F.col("digital_addiction_score")).alias("addiction"),
        )
        .select(
            "country", "university", "academic_period", year.alias("period_year"), term.alias("period_term"),
            "answers", "attendance", "productivity", "wellbeing", "addiction",
        )
    )


def register_views(accepted: DataFrame) -> str:
    """Register the executive view for SQL users and reports; returns its name."""
    university_executive_view(accepted).createOrReplaceTempView(EXECUTIVE_VIEW)
    return EXECUTIVE_VIEW


PARAMETRIC_REPORT_SQL = f"""
SELECT university, answers, attendance, productivity, wellbeing, addiction
FROM {EXECUTIVE_VIEW}
WHERE country = :country AND period_year = :year AND period_term = :term
  AND attendance >= :min_attendance
ORDER BY university
"""

_HAS_DATA_SQL = f"""
SELECT count(*) AS n FROM {EXECUTIVE_VIEW}
WHERE country = :country AND period_year = :year AND period_term = :term
"""


def parametric_report(spark: SparkSession, country: str, year: int, term: int, min_attendance) -> DataFrame:
    """Institutions of one country and term whose mean attendance meets a threshold.

    Parameters are bound as values (never pasted into the SQL text). When the
    country has no answers in that term the result is empty and that is logged.
    """
    args = {"country": country, "year": int(year), "term": int(term)}
    n = spark.sql(_HAS_DATA_SQL, args=args).first()["n"]
    if not n:
        log.warning("no data for country %r in term %s-%s", country, year, term)
        return spark.sql(PARAMETRIC_REPORT_SQL, args={**args, "min_attendance": Decimal(str(min_attendance))}).limit(0)
    return spark.sql(PARAMETRIC_REPORT_SQL, args={**args, "min_attendance": Decimal(str(min_attendance))})


# ---- reference SQL (DuckDB) ----

def _sql():
    from cohortlens.plans.panel import ACCEPTED_ANSWERS_SQL, sql_mean_2dp

    return ACCEPTED_ANSWERS_SQL, sql_mean_2dp


_ACC, _MEAN = _sql()

_INSTITUTION_SQL = f"""{_ACC},
base AS (SELECT student_id, country AS b_country, university AS b_university FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY survey_number) AS _b FROM accepted) WHERE _b = 1),
answers AS (SELECT a.*, b.b_country, b.b_university FROM accepted a JOIN base b USING (student_id))"""

WELLBEING_BY_PERIOD_SQL = f"""WITH {_ACC}
SELECT academic_period, CAST(split_part(academic_period, '-', 1) AS SMALLINT) AS period_year,
  CAST(split_part(academic_period, '-', 2) AS SMALLINT) AS period_term,
  count(wellbeing_percent) AS answers, {_MEAN('wellbeing_percent')} AS wellbeing
FROM accepted WHERE wellbeing_percent IS NOT NULL GROUP BY academic_period ORDER BY 2, 3"""

RISK_CROSSTAB_SQL = f"""WITH {_ACC},
lv AS (SELECT DISTINCT academic_period, student_id,
  CASE WHEN digital_addiction_score < 15 THEN 'b' WHEN digital_addiction_score < 25 THEN 'm' ELSE 'a' END AS level
  FROM accepted WHERE digital_addiction_score IS NOT NULL)
SELECT academic_period, count(*) FILTER (WHERE level = 'b') AS riesgo_bajo,
  count(*) FILTER (WHERE level = 'm') AS riesgo_medio, count(*) FILTER (WHERE level = 'a') AS riesgo_alto
FROM lv GROUP BY academic_period ORDER BY academic_period"""

UNIVERSITY_YTD_SQL = f"""WITH {_INSTITUTION_SQL},
m AS (SELECT b_country AS country, b_university AS university, CAST(year(reception_date) AS INTEGER) AS year,
  CAST(month(reception_date) AS INTEGER) AS month, CAST(sum(ads_clicked_per_week) AS DECIMAL(22,2)) AS month_total
  FROM answers WHERE ads_clicked_per_week IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(month_total) OVER (PARTITION BY country, university, year ORDER BY month
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS ytd FROM m"""


def _to_date_sql(grain: str, name: str) -> str:
    return f"""WITH {_INSTITUTION_SQL},
d AS (SELECT b_country AS country, b_university AS university, reception_date AS day,
  CAST(sum(ads_clicked_per_week) AS DECIMAL(22,2)) AS day_total
  FROM answers WHERE ads_clicked_per_week IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(day_total) OVER (PARTITION BY country, university, date_trunc('{grain}', day) ORDER BY day
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS {name} FROM d"""


METRIC_QTD_SQL = _to_date_sql("quarter", "qtd")
METRIC_MTD_SQL = _to_date_sql("month", "mtd")

UNIVERSITY_EXECUTIVE_VIEW_SQL = f"""WITH {_INSTITUTION_SQL}
SELECT b_country AS country, b_university AS university, academic_period,
  CAST(split_part(academic_period, '-', 1) AS SMALLINT) AS period_year,
  CAST(split_part(academic_period, '-', 2) AS SMALLINT) AS period_term, count(*) AS answers,
  {_MEAN('class_attendance_rate')} AS attendance, {_MEAN('productivity_score')} AS productivity,
  {_MEAN('wellbeing_percent')} AS wellbeing, {_MEAN('digital_addiction_score')} AS addiction
FROM answers GROUP BY b_country, b_university, academic_period"""
