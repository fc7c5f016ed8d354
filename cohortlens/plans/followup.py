"""Early warning and follow-up: how alerts develop, what they foresee, what every
institution should look at and what to do for each student.

Accepted answers hold at most six rows per student and are bucketed by student, so
everything per student here runs without a shuffle; what follows is grouped by
institution or by alert condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rules import (
    ALL,
    HIGH,
    LOW,
    MEDIUM,
    alert_conditions,
    alert_flag,
    mean_2dp,
    pct_2dp,
    pseudonym,
    round_half_up,
    student_zone,
    zone_risk,
)
from cohortlens.plans import profile as PF
from cohortlens.plans import reports as R
from cohortlens.plans.panel import baseline_rows

CONDITIONS = ["addiction", "wellbeing", "attendance", "stress"]
ACTIONS = {HIGH: "Tutoria y bienestar", MEDIUM: "Seguimiento academico", LOW: "Monitoreo regular"}
URGENT = "Seguimiento inmediato"


def _alert_metrics() -> list[Column]:
    return [F.col(R.TREND_METRICS[name]) for name in CONDITIONS]


def _zone() -> Column:
    return student_zone(round_half_up(F.col("score")), F.col("wellbeing"), F.col("attendance"))


def alert_history(accepted: DataFrame) -> DataFrame:
    """How often each student was on alert, and whether the alert is new, lasting or over.

    Answers without any alert metric don't count and don't break a streak."""
    metrics = _alert_metrics()
    measured, on_alert = F.coalesce(*metrics).isNotNull(), alert_flag(*metrics) == 1
    per_student = accepted.groupBy("student_id").agg(
        F.min(F.struct("survey_number", "country", "university")).alias("first"),
        F.count(F.when(measured, 1)).cast("int").alias("answers"),
        F.collect_list(F.when(on_alert, F.col("survey_number"))).alias("alerts"),
        F.max(F.when(measured & ~on_alert, F.col("survey_number"))).alias("last_calm"),
    )
    streak = F.size(F.filter("alerts", lambda survey: survey > F.coalesce("last_calm", F.lit(0))))
    status = F.when(F.col("on_alert") == 0, "never").when(F.col("streak") == 0, "over").when(F.col("streak") == 1, "new").otherwise("lasting")
    return per_student.where("answers > 0").select(
        "student_id", "first.country", "first.university", "answers", F.size("alerts").alias("on_alert"),
        F.array_min("alerts").cast("int").alias("first_alert"), streak.alias("streak"),
    ).withColumn("status", status)


def alert_rule_outcomes(accepted: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Observed dropout rate of the students who met each alert condition and of the others.

    A student counts with its latest recorded outcome and its latest answer up to the
    observed term. A missing metric puts it in neither group of that condition."""
    latest_outcome = outcomes.groupBy("student_id").agg(F.max(F.struct("recorded_on", "dropped_out", "observed_period")).alias("o"))
    named = [metric.alias(name) for name, metric in zip(CONDITIONS, _alert_metrics())]
    state = (
        accepted.join(latest_outcome.select("student_id", "o.*"), "student_id")
        .where("academic_period <= observed_period")
        .groupBy("student_id").agg(F.max(F.struct("survey_number", "dropped_out", *named)).alias("s"))
        .select("s.*")
    )
    metrics = [F.col(name) for name in CONDITIONS]
    tests = {name: F.when(metric.isNotNull(), met) for name, metric, met in zip(CONDITIONS, metrics, alert_conditions(*metrics))}
    tests["any"] = F.when(F.coalesce(*metrics).isNotNull(), alert_flag(*metrics) == 1)
    left = F.col("dropped_out") == 1
    counts = [
        F.struct(
            F.lit(name).alias("condition"),
            F.count_if(met).alias("met"), F.count_if(met & left).alias("met_dropouts"),
            F.count_if(~met).alias("unmet"), F.count_if(~met & left).alias("unmet_dropouts"),
        )
        for name, met in tests.items()
    ]
    return state.agg(F.array(*counts).alias("rows")).select(F.inline("rows")).select(
        "condition",
        "met", "met_dropouts", pct_2dp(F.col("met_dropouts"), F.col("met")).alias("met_rate"),
        "unmet", "unmet_dropouts", pct_2dp(F.col("unmet_dropouts"), F.col("unmet")).alias("unmet_rate"),
    )


def institution_dashboards(accepted: DataFrame) -> DataFrame:
    """Every institution's own dashboard in one row: size, alerts, score, change of the means
    from its first to its last survey, weakest field, and students per zone."""
    keys = ["country", "university"]
    profile = PF.risk_profile(accepted, ALL).withColumn("zone", _zone())
    sizes = R._group_rates(
        profile, keys,
        [mean_2dp(F.col("score")).alias("score"), *[F.count_if(F.col("zone") == zone).alias(zone) for zone in R.ZONES[1:]]],
    )
    fields = R._field_rows(profile, keys).groupBy(*keys).agg(
        F.min(F.struct((-R.alert_load()).alias("load"), "field_of_study")).alias("worst")
    )
    homes = baseline_rows(accepted).select("student_id", *keys)
    surveys = (
        accepted.where(F.coalesce(*_alert_metrics()).isNotNull()).drop(*keys).join(homes, "student_id")
        .groupBy(*keys, "survey_number")
        .agg(*[mean_2dp(F.col(R.TREND_METRICS[name])).alias(name) for name in ("addiction", "wellbeing")])
    )
    change = lambda name: F.max_by(name, "survey_number") - F.min_by(name, "survey_number")
    deltas = surveys.groupBy(*keys).agg(*[change(name).cast("decimal(12,2)").alias(f"{name}_delta") for name in ("addiction", "wellbeing")])
    return sizes.join(deltas, keys, "left").join(fields, keys, "left").select(
        *keys, "students", "alerts", "alert_rate", "score", "addiction_delta", "wellbeing_delta",
        F.col("worst.field_of_study").alias("worst_field"), *R.ZONES[1:],
    )


def student_action_plan(profile: DataFrame, scores: DataFrame) -> DataFrame:
    """Each student's zone and next action from the surveys, beside the level and follow-up
    of its dropout score (null for a student without one). Neither risk changes the other."""
    action = F.when(F.col("risk") == HIGH, ACTIONS[HIGH]).when(F.col("risk") == MEDIUM, ACTIONS[MEDIUM]).otherwise(ACTIONS[LOW])
    follow_up = F.when(F.col("dropout_level") == HIGH, URGENT).otherwise(F.col("recommendation"))
    levels = scores.select("student_id", F.col("risk_level").alias("dropout_level"), "recommendation")
    return (
        profile.withColumn("zone", _zone()).withColumn("risk", zone_risk(F.col("zone")))
        .join(levels, "student_id", "left")
        .select(
            "student_id", pseudonym(F.col("student_id")).alias("label"), "country", "university", "field_of_study",
            "zone", "risk", action.alias("action"), "dropout_level", follow_up.alias("follow_up"),
        )
    )


def write_action_plan(plan: DataFrame, universities: DataFrame, path: str) -> DataFrame:
    """Write the plan with a folder for each institution, and read it back.

    Folders carry the institution's number, as names can be too long for one. Rows are
    dealt by range, so a large institution is written by several tasks and a small one by
    a single task."""
    numbered = plan.join(universities.select("country", "university", "university_id"), ["country", "university"], "left").select(*plan.columns, "university_id")
    numbered.repartitionByRange("university_id", "student_id").write.partitionBy("university_id").parquet(path)
    return plan.sparkSession.read.schema(numbered.schema).parquet(path).select(*plan.columns)
