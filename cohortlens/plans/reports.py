"""Dashboard reports over the latest-state profile and the survey answers.

Every report is one logical plan: the group by country, institution or field runs
as a partial + final hash aggregate, TOP n is a distributed take-ordered, and
labels, zones and headline figures are columns of the same plan. Risk and zone
filters apply after the limit, so fewer than ``limit`` rows may come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.rules import (
    ALL,
    HIGH,
    LOW,
    MEDIUM,
    alert_conditions,
    check_choice,
    check_range,
    dec,
    institution_zone,
    mean_2dp,
    pct_2dp,
    pseudonym,
    rate_level,
    round_half_up,
    student_zone,
    survey_period_filter,
    zone_risk,
)

RISKS = [ALL, HIGH, MEDIUM, LOW]
ZONES = ["all", "critical", "prevention", "monitoring"]
TREND_METRICS = {
    "addiction": "digital_addiction_score",
    "wellbeing": "wellbeing_percent",
    "attendance": "class_attendance_rate",
    "stress": "stress_level",
}


def _risk_filter(df: DataFrame, risk: str, column: str = "risk") -> DataFrame:
    check_choice("risk", risk, RISKS)
    return df if risk == ALL else df.filter(F.col(column) == risk)


def trend(answers: DataFrame, period: str = "2025-1", risk: str = ALL) -> DataFrame:
    """Mean of the four alert metrics per survey number over every answer.

    ``answers`` has student_id, survey_number and the four metric columns (from the
    wide answers or from the measure fact pivoted by assessment).
    """
    filtered = answers.filter(survey_period_filter(F.col("survey_number"), period))
    any_metric = F.lit(False)
    for src in TREND_METRICS.values():
        any_metric = any_metric | F.col(src).isNotNull()
    out = (
        filtered.filter(any_metric)
        .groupBy("survey_number")
        .agg(*[mean_2dp(F.col(src)).alias(name) for name, src in TREND_METRICS.items()])
        .select(
            F.col("survey_number").cast("int"),
            F.concat(F.lit("E"), F.col("survey_number").cast("string")).alias("label"),
            *TREND_METRICS,
            rate_level(F.col("addiction")).alias("risk"),
        )
    )
    return _risk_filter(out, risk).orderBy("survey_number")


def trend_delta(trend_rows: DataFrame) -> DataFrame:
    """First-to-last change of the rounded addiction and wellbeing means (signed)."""
    agg = trend_rows.agg(
        F.min("survey_number").alias("first_survey"),
        F.max("survey_number").alias("last_survey"),
        F.min_by("addiction", "survey_number").alias("_a0"),
        F.max_by("addiction", "survey_number").alias("_a1"),
        F.min_by("wellbeing", "survey_number").alias("_w0"),
        F.max_by("wellbeing", "survey_number").alias("_w1"),
    )
    return agg.filter(F.col("first_survey").isNotNull()).select(
        F.col("first_survey").cast("int"),
        F.col("last_survey").cast("int"),
        (F.col("_a1") - F.col("_a0")).cast("decimal(12,2)").alias("addiction_delta"),
        (F.col("_w1") - F.col("_w0")).cast("decimal(12,2)").alias("wellbeing_delta"),
    )


def _group_rates(profile: DataFrame, keys: list[str], extra: list[Column] = ()) -> DataFrame:
    return profile.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("students"),
        F.sum("alert_flag").cast("long").alias("alerts"),
        *extra,
    ).withColumn("alert_rate", pct_2dp(F.col("alerts"), F.col("students")))


def country_alerts(profile: DataFrame, min_students: int = 80, min_rate: float = 55, limit: int = 12, risk: str = ALL) -> DataFrame:
    check_range("limit", limit, 3, 30)
    grouped = _group_rates(profile, ["country"])
    top = (
        grouped.filter((F.col("students") >= min_students) & (F.col("alert_rate") >= dec(min_rate)))
        .orderBy(F.col("alert_rate").desc(), F.col("alerts").desc(), F.col("country").asc())
        .limit(limit)
        .select("country", "students", "alerts", "alert_rate", rate_level(F.col("alert_rate")).alias("risk"))
    )
    return _risk_filter(top, risk)


def university_priority(profile: DataFrame, min_students: int = 25, limit: int = 12, risk: str = ALL) -> DataFrame:
    check_range("limit", limit, 3, 30)
    grouped = _group_rates(profile, ["country", "university"], [mean_2dp(F.col("score")).alias("score")])
    top = (
        grouped.filter(F.col("students") >= min_students)
        .orderBy(
            F.col("score").desc_nulls_last(), F.col("alert_rate").desc(), F.col("country").asc(), F.col("university").asc()
        )
        .limit(limit)
        .select(
            "country", "university", "students", "alerts", "alert_rate", "score",
            rate_level(F.col("alert_rate")).alias("risk"),
        )
    )
    return _risk_filter(top, risk)


def alert_load() -> Column:
    """Sum of a field's four alert percentages."""
    load = F.col("addiction_pct") + F.col("wellbeing_low_pct") + F.col("attendance_low_pct") + F.col("stress_high_pct")
    return load.cast("decimal(14,2)")


def _field_rows(profile: DataFrame, keys: list[str] = ()) -> DataFrame:
    a, w, t, s = alert_conditions(F.col("addiction"), F.col("wellbeing"), F.col("attendance"), F.col("stress"))
    counts = profile.groupBy(*keys, "field_of_study").agg(
        F.count(F.lit(1)).cast("long").alias("students"),
        *[F.sum(F.when(c, 1).otherwise(0)).alias(f"_{n}") for c, n in ((a, "a"), (w, "w"), (t, "t"), (s, "s"))],
    )
    out = counts.select(
        *keys,
        "field_of_study",
        "students",
        pct_2dp(F.col("_a"), F.col("students")).alias("addiction_pct"),
        pct_2dp(F.col("_w"), F.col("students")).alias("wellbeing_low_pct"),
        pct_2dp(F.col("_t"), F.col("students")).alias("attendance_low_pct"),
        pct_2dp(F.col("_s"), F.col("students")).alias("stress_high_pct"),
    )
    mean4 = (
        F.col("addiction_pct") + F.col("wellbeing_low_pct") + F.col("attendance_low_pct") + F.col("stress_high_pct")
    ) / dec(4)
    return out.withColumn("risk", rate_level(mean4))


def field_heatmap(profile: DataFrame, risk: str = ALL) -> DataFrame:
    return _risk_filter(_field_rows(profile), risk).orderBy("field_of_study")


def worst_field(heatmap: DataFrame) -> DataFrame:
    return (
        heatmap.select("field_of_study", alert_load().alias("load"))
        .orderBy(F.col("load").desc(), F.col("field_of_study").asc())
        .limit(1)
    )


def _institution_matrix(profile: DataFrame, min_students: int) -> DataFrame:
    grouped = _group_rates(profile, ["country", "university"], [mean_2dp(F.col("wellbeing")).alias("y")])
    return grouped.filter(F.col("students") >= min_students).withColumnRenamed("alert_rate", "x")


def intervention_matrix(
    profile: DataFrame, min_students: int = 25, limit: int = 12, zone: str = "all", risk: str = ALL
) -> DataFrame:
    check_range("limit", limit, 3, 30)
    check_choice("zone", zone, ZONES)
    top = (
        _institution_matrix(profile, min_students)
        .orderBy(F.col("x").desc(), F.col("y").asc_nulls_last(), F.col("country").asc(), F.col("university").asc())
        .limit(limit)
    )
    zoned = top.withColumn("zone", institution_zone(F.col("x"), F.col("y"))).withColumn("risk", zone_risk(F.col("zone")))
    out = zoned.select("country", "university", "students", "alerts", "x", "y", "zone", "risk")
    if zone != "all":
        out = out.filter(F.col("zone") == zone)
    return _risk_filter(out, risk)


def uni_students(profile: DataFrame, limit: int = 12, zone: str = "all", risk: str = ALL) -> DataFrame:
    """Top students of an (already restricted) profile by priority score."""
    check_range("limit", limit, 3, 30)
    check_choice("zone", zone, ZONES)
    top = profile.orderBy(F.col("score").desc_nulls_last(), F.col("student_id").asc()).limit(limit)
    x = round_half_up(F.col("score"))
    out = top.select(
        "student_id",
        pseudonym(F.col("student_id")).alias("label"),
        "field_of_study",
        "addiction",
        "wellbeing",
        "attendance",
        "stress",
        x.alias("x"),
        F.col("wellbeing").alias("y"),
        F.col("alerts").cast("int").alias("alerts"),
    )
    out = out.withColumn("zone", student_zone(F.col("x"), F.col("y"), F.col("attendance"))).withColumn(
        "risk", zone_risk(F.col("zone"))
    )
    if zone != "all":
        out = out.filter(F.col("zone") == zone)
    return _risk_filter(out, risk)


def report_kpis(profile: DataFrame, answers: DataFrame, period: str = "2025-1") -> DataFrame:
    """One headline per report, before the risk and zone filters."""
    trend_kpi = trend(answers, period).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("addiction", "survey_number").alias("_last"),
        F.min_by("addiction", "survey_number").alias("_first"),
    ).select(
        F.lit("trend").alias("report"),
        F.when(F.col("_n") == 0, F.lit(None)).otherwise(F.col("_last") - F.col("_first")).cast("decimal(14,2)").alias("kpi"),
        F.lit(None).cast("string").alias("kpi_label"),
    )
    # Both reports are ordered by their headline column first, so the first row holds its maximum.
    countries = _headline_max(country_alerts(profile), "countries", "alert_rate")
    universities = _headline_max(university_priority(profile), "universities", "score")
    worst = worst_field(field_heatmap(profile))
    fields = worst.agg(F.max("load").alias("kpi"), F.max("field_of_study").alias("kpi_label")).select(
        F.lit("fields").alias("report"), F.col("kpi").cast("decimal(14,2)"), "kpi_label"
    )
    matrix = intervention_matrix(profile)
    critical = matrix.agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(F.col("zone") == "critical", 1).otherwise(0)).alias("_c")
    ).select(
        F.lit("intervention").alias("report"),
        F.when(F.col("_n") == 0, F.lit(None)).otherwise(F.col("_c")).cast("decimal(14,2)").alias("kpi"),
        F.lit(None).cast("string").alias("kpi_label"),
    )
    return trend_kpi.unionByName(countries).unionByName(universities).unionByName(fields).unionByName(critical)


def _headline_max(report: DataFrame, name: str, column: str) -> DataFrame:
    return report.agg(F.max(column).alias("kpi")).select(
        F.lit(name).alias("report"), F.col("kpi").cast("decimal(14,2)"), F.lit(None).cast("string").alias("kpi_label")
    )


def chart_classes(profile: DataFrame, min_country: int = 80, min_university: int = 25) -> DataFrame:
    """Colour of every country and institution that is large enough to be charted."""
    rate, wellbeing = F.col("alert_rate"), F.coalesce("wellbeing", dec(0))
    colours = {
        "countries": F.when(rate >= 58, "red").otherwise("amber"),
        "matrix": F.when((rate >= 60) & (wellbeing < 50), "red").when(rate >= 55, "amber").otherwise("blue"),
    }

    def chart(name: str, keys: list[str], least: int, university: Column) -> DataFrame:
        rows = _group_rates(profile, keys, [mean_2dp(F.col("wellbeing")).alias("wellbeing")]).filter(F.col("students") >= least)
        return rows.select(
            F.lit(name).alias("chart"), "country", university.alias("university"), "students", "alert_rate", "wellbeing",
            colours[name].alias("colour"),
        )

    countries = chart("countries", ["country"], min_country, F.lit(None).cast("string"))
    return countries.unionByName(chart("matrix", ["country", "university"], min_university, F.col("university")))


#: Longest chart label, its ellipsis included.
LABEL_CHARS = 32


def chart_frame(report_rows: DataFrame, kind: str, metric: str = "all") -> DataFrame:
    """Chart-ready series of a report: one row per (label, series) point.

    Stress is multiplied by ten to share the 0..100 scale of the other metrics,
    ``metric`` picks one series (it never changes which report rows exist),
    long labels end at a whole word, and the size of a bubble is its share, in percent, of
    the most alerts that any bubble of the chart has.
    """
    check_choice("metric", metric, ["all", "addiction", "wellbeing", "attendance", "stress"])
    words = F.regexp_extract("_label", rf"^(.{{1,{LABEL_CHARS - 2}}})\s", 1)
    cut = F.when(words == "", F.left("_label", F.lit(LABEL_CHARS - 1))).otherwise(words)
    short = F.when(F.length("_label") <= LABEL_CHARS, F.col("_label")).otherwise(F.concat(cut, F.lit("…")))
    most = F.max("alerts").over(Window.partitionBy())
    size = F.when(most > 0, F.col("alerts") * 100 / most).otherwise(0).cast("double")
    if kind in ("trend", "uni_trend"):
        series = {"addiction": "addiction", "wellbeing": "wellbeing", "attendance": "attendance", "stress": "stress"}
        chosen = list(series) if metric == "all" else [metric]
        points = report_rows.select(
            F.col("survey_number").cast("double").alias("x"),
            F.col("label").alias("label"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(s).alias("series"),
                            (F.col(s) * dec(10) if s == "stress" else F.col(s)).cast("double").alias("y"),
                        )
                        for s in chosen
                    ]
                )
            ).alias("_p"),
        )
        return points.select("label", F.col("_p.series").alias("series"), "x", F.col("_p.y").alias("y"), F.lit(None).cast("double").alias("size"))
    if kind in ("fields", "uni_fields"):
        cols = {"addiction": "addiction_pct", "wellbeing": "wellbeing_low_pct", "attendance": "attendance_low_pct", "stress": "stress_high_pct"}
        chosen = list(cols) if metric == "all" else [metric]
        points = report_rows.select(
            F.col("field_of_study").alias("label"),
            F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.col(cols[s]).cast("double").alias("y")) for s in chosen])).alias("_p"),
        )
        return points.select("label", F.col("_p.series").alias("series"), F.lit(None).cast("double").alias("x"), F.col("_p.y").alias("y"), F.lit(None).cast("double").alias("size"))
    if kind == "countries":
        return report_rows.select(
            F.col("country").alias("_label"), F.col("alert_rate").cast("double").alias("x"), "risk"
        ).select(short.alias("label"), F.col("risk").alias("series"), "x", F.lit(None).cast("double").alias("y"), F.lit(None).cast("double").alias("size"))
    if kind == "universities":
        return report_rows.select(
            F.col("university").alias("_label"), F.col("score").cast("double").alias("x"), "risk"
        ).select(short.alias("label"), F.col("risk").alias("series"), "x", F.lit(None).cast("double").alias("y"), F.lit(None).cast("double").alias("size"))
    if kind == "uni_students":
        return report_rows.select(
            F.col("label"), F.col("field_of_study").alias("series"), F.col("x").cast("double").alias("x"),
            F.col("y").cast("double").alias("y"), size.alias("size"),
        )
    if kind in ("intervention", "matrix"):
        return report_rows.select(
            F.col("university").alias("_label"), "risk", "x", "y", size.alias("size")
        ).select(
            short.alias("label"), F.col("risk").alias("series"), F.col("x").cast("double").alias("x"),
            F.col("y").cast("double").alias("y"), "size",
        )
    raise ValueError(f"unknown report kind {kind!r}")


# ---- reference SQL (DuckDB) ----

def _sql_level(col: str) -> str:
    return f"CASE WHEN {col} >= 58 THEN 'Alto' WHEN {col} >= 50 THEN 'Medio' ELSE 'Bajo' END"


def _sql_score_mean(col: str) -> str:
    """DuckDB: mean of a non-negative 4-digit decimal rounded half up to 2 digits."""
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL ELSE CAST(CAST((2 * CAST(sum({col}) * 10000 AS HUGEINT) + 100 * count({col})) "
        f"// (200 * count({col})) AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) END"
    )


def _sql_parts():
    from cohortlens.plans.panel import ACCEPTED_ANSWERS_SQL, sql_mean_2dp, sql_pct_2dp
    from cohortlens.plans.profile import risk_profile_sql_cte

    return ACCEPTED_ANSWERS_SQL, sql_mean_2dp, sql_pct_2dp, risk_profile_sql_cte


_ACC, _MEAN, _PCT, _PROFILE = _sql_parts()

TREND_SQL = f"""WITH {_ACC}
SELECT survey_number, 'E' || CAST(survey_number AS VARCHAR) AS label,
  {_MEAN('digital_addiction_score')} AS addiction, {_MEAN('wellbeing_percent')} AS wellbeing,
  {_MEAN('class_attendance_rate')} AS attendance, {_MEAN('stress_level')} AS stress,
  {_sql_level(_MEAN('digital_addiction_score'))} AS risk
FROM accepted
WHERE survey_number BETWEEN 1 AND 3 AND NOT (digital_addiction_score IS NULL AND wellbeing_percent IS NULL
  AND class_attendance_rate IS NULL AND stress_level IS NULL)
GROUP BY survey_number ORDER BY survey_number"""

TREND_DELTA_SQL = f"""WITH {_ACC},
t AS (SELECT survey_number, {_MEAN('digital_addiction_score')} AS addiction, {_MEAN('wellbeing_percent')} AS wellbeing
  FROM accepted WHERE NOT (digital_addiction_score IS NULL AND wellbeing_percent IS NULL
  AND class_attendance_rate IS NULL AND stress_level IS NULL) GROUP BY survey_number)
SELECT min(survey_number) AS first_survey, max(survey_number) AS last_survey,
  CAST(arg_max(addiction, survey_number) - arg_min(addiction, survey_number) AS DECIMAL(12,2)) AS addiction_delta,
  CAST(arg_max(wellbeing, survey_number) - arg_min(wellbeing, survey_number) AS DECIMAL(12,2)) AS wellbeing_delta
FROM t HAVING count(*) > 0"""

COUNTRY_ALERTS_SQL = f"""WITH {_PROFILE('2025-1')},
g AS (SELECT country, count(*) AS students, sum(alert_flag) AS alerts FROM profile GROUP BY country),
r AS (SELECT country, students, CAST(alerts AS BIGINT) AS alerts, {_PCT('alerts', 'students')} AS alert_rate FROM g)
SELECT *, {_sql_level('alert_rate')} AS risk FROM r
WHERE students >= 80 AND alert_rate >= 55
ORDER BY alert_rate DESC, alerts DESC, country LIMIT 12"""

UNIVERSITY_PRIORITY_SQL = f"""WITH {_PROFILE('2025-1')},
g AS (SELECT country, university, count(*) AS students, CAST(sum(alert_flag) AS BIGINT) AS alerts,
  {_sql_score_mean('score')} AS score FROM profile GROUP BY country, university)
SELECT country, university, students, alerts, {_PCT('alerts', 'students')} AS alert_rate, score,
  {_sql_level(_PCT('alerts', 'students'))} AS risk
FROM g WHERE students >= 25
ORDER BY score DESC NULLS LAST, alert_rate DESC, country, university LIMIT 12"""

_FIELD_ROWS_SQL = f"""g AS (SELECT field_of_study, count(*) AS students,
  count(*) FILTER (WHERE coalesce(addiction >= 25, false)) AS a, count(*) FILTER (WHERE coalesce(wellbeing < 45, false)) AS w,
  count(*) FILTER (WHERE coalesce(attendance < 80, false)) AS t, count(*) FILTER (WHERE coalesce(stress >= 7, false)) AS s
  FROM profile GROUP BY field_of_study),
f AS (SELECT field_of_study, students, {_PCT('a', 'students')} AS addiction_pct, {_PCT('w', 'students')} AS wellbeing_low_pct,
  {_PCT('t', 'students')} AS attendance_low_pct, {_PCT('s', 'students')} AS stress_high_pct FROM g)"""

FIELD_HEATMAP_SQL = f"""WITH {_PROFILE('2025-1')},
{_FIELD_ROWS_SQL}
SELECT *, {_sql_level('(addiction_pct + wellbeing_low_pct + attendance_low_pct + stress_high_pct) / 4')} AS risk
FROM f ORDER BY field_of_study"""

WORST_FIELD_SQL = f"""WITH {_PROFILE('2025-1')},
{_FIELD_ROWS_SQL}
SELECT field_of_study, CAST(addiction_pct + wellbeing_low_pct + attendance_low_pct + stress_high_pct AS DECIMAL(14,2)) AS load
FROM f ORDER BY load DESC, field_of_study LIMIT 1"""

INTERVENTION_MATRIX_SQL = f"""WITH {_PROFILE('2025-1')},
g AS (SELECT country, university, count(*) AS students, CAST(sum(alert_flag) AS BIGINT) AS alerts,
  {_MEAN('wellbeing')} AS y FROM profile GROUP BY country, university),
m AS (SELECT country, university, students, alerts, {_PCT('alerts', 'students')} AS x, y FROM g WHERE students >= 25
  ORDER BY x DESC, y ASC NULLS LAST, country, university LIMIT 12),
z AS (SELECT *, CASE WHEN x >= 55 AND coalesce(y < 50, false) THEN 'critical'
  WHEN x >= 55 OR coalesce(y < 50, false) THEN 'prevention' ELSE 'monitoring' END AS zone FROM m)
SELECT *, CASE zone WHEN 'critical' THEN 'Alto' WHEN 'prevention' THEN 'Medio' ELSE 'Bajo' END AS risk FROM z"""
