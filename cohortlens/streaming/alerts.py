"""Notifications about students whom a newly submitted survey puts on alert.

Submissions reach the stored model as a stream (see :mod:`cohortlens.streaming.ingest`). What the
model has taken in is judged by the alert rules, and a student's first alert becomes a
notification. Notifications are a table of the same model: they are published together or not at
all, and a student who has one gets no other, whatever is sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.rules import alert_count
from cohortlens.sources import versions as V
from cohortlens.sources.schemas import ALERT_METRICS, METRIC_IDS
from cohortlens.sources.versions import TableChange

NOTIFICATIONS = "notification"


def submitted_alerts(measures: DataFrame, messages: DataFrame, profile: DataFrame, baseline: DataFrame) -> DataFrame:
    """One row for each student whom a submission puts on alert, with the earliest submitted of
    these messages, its alert metrics and how many alert conditions they meet.

    ``measures`` and ``messages`` are what was taken in. Students whom ``profile`` already has on
    alert are left out; country and institution come from ``baseline``, null without a row."""
    metrics = [F.max(F.when(F.col("metric_id") == METRIC_IDS[m], F.col("metric_value"))).alias(name) for name, m in ALERT_METRICS.items()]
    judged = (
        measures.groupBy("submission_id").agg(*metrics)
        .withColumn("alerts", alert_count(*[F.col(name) for name in ALERT_METRICS]).cast("int")).where("alerts > 0")
        .join(messages.select("submission_id", "student_id", "survey_number", "submitted_at"), "submission_id")
        .join(profile.where("alert_flag = 1").select("student_id"), "student_id", "left_anti")
    )
    told = ["submission_id", "survey_number", "submitted_at"]
    row = F.struct(*told, *ALERT_METRICS, "alerts")
    first = judged.groupBy("student_id").agg(F.min_by(row, F.struct("submitted_at", "submission_id")).alias("m")).select("student_id", "m.*")
    return first.join(baseline.select("student_id", "country", "university"), "student_id", "left").select(
        "student_id", *told, "country", "university", *ALERT_METRICS, "alerts"
    )


def notify(spark: SparkSession, target: str, alerts: DataFrame) -> DataFrame:
    """Add the alerts of students who have no notification yet, and return all notifications."""
    version = V.current_version(spark, target)
    if NOTIFICATIONS in V.table_names(spark, target, version):
        alerts = alerts.join(V.read_table(spark, target, version, NOTIFICATIONS).select("student_id"), "student_id", "left_anti")
        if alerts.isEmpty():
            return V.read_table(spark, target, version, NOTIFICATIONS)
    version = V.change_tables(spark, target, {NOTIFICATIONS: TableChange(alerts)})
    return V.read_table(spark, target, version, NOTIFICATIONS)
