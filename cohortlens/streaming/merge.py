"""Keep a stored latest-state risk profile current with newly ingested answers.

The profile is stored as Parquet partitioned by a hash bucket of student_id. A
merge recomputes only the students whose latest answer changes, and rewrites only
the buckets holding them (dynamic partition overwrite); every other bucket is left
untouched. A student who leaves the profile is written as a tombstone row (hidden by
read_profile), so a bucket whose every student leaves is still rewritten. The new
bucket contents are checkpointed (reliably, in the shared folder) before the
overwrite, because they are computed from the same folder. Re-running a merge with the same input
recomputes the same rows, so the stored table does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.rules import ALL
from cohortlens.plans.profile import PROFILE_COLUMNS, latest_per_student, risk_profile, with_risk_columns
from cohortlens.plans.panel import baseline_full
from cohortlens.sources.schemas import ALERT_METRICS, METRIC_IDS

BUCKET = "_bucket"
DELETED = "_deleted"


def bucket_of(student_id, buckets: int):
    return F.pmod(F.xxhash64(student_id), F.lit(buckets)).cast("int")


def write_profile(profile: DataFrame, path: str, buckets: int = 64) -> None:
    """Initial write of a stored profile, partitioned by student bucket."""
    (
        profile.withColumn(BUCKET, bucket_of(F.col("student_id"), buckets))
        .withColumn(DELETED, F.lit(False))
        .write.mode("overwrite")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(~F.col(DELETED)).select(*PROFILE_COLUMNS)


def ingested_answers(measures: DataFrame) -> DataFrame:
    """One row per ingested (student, survey) with its four alert metrics (NULL when absent)."""
    ids = {name: METRIC_IDS[src] for name, src in ALERT_METRICS.items()}
    return measures.groupBy("student_id", "survey_number").agg(
        *[F.max(F.when(F.col("metric_id") == i, F.col("metric_value"))).cast("decimal(12,2)").alias(n) for n, i in ids.items()]
    )


def changed_rows(accepted: DataFrame, measures: DataFrame, stored: DataFrame) -> DataFrame:
    """New profile rows of the students whose latest answer is an ingested one: later than
    any in the sheet and than the one in the stored profile.

    ``keep`` is false when that answer has all four metrics NULL (the student then
    leaves the profile).
    """
    new = ingested_answers(measures)
    newest = new.groupBy("student_id").agg(F.max(F.struct("survey_number", *ALERT_METRICS)).alias("_n"))
    previous = latest_per_student(accepted, ALL, ["field_of_study"]).select(
        "student_id", F.col("survey_number").alias("_prev_survey"), "field_of_study"
    )
    base = baseline_full(accepted).select("student_id", "country", "university")
    rows = (
        newest.join(previous, "student_id", "left")
        .join(stored.select("student_id", F.col("survey_number").alias("_stored_survey")), "student_id", "left")
        .filter(F.col("_n.survey_number") > F.coalesce(F.greatest("_prev_survey", "_stored_survey"), F.lit(0)))
        .join(base, "student_id", "left")
        .select(
            "student_id",
            F.col("_n.survey_number").alias("survey_number"),
            "country",
            "university",
            "field_of_study",
            *[F.col(f"_n.{m}").alias(m) for m in ALERT_METRICS],
        )
    )
    any_metric = F.lit(False)
    for m in ALERT_METRICS:
        any_metric = any_metric | F.col(m).isNotNull()
    return with_risk_columns(rows).withColumn("keep", any_metric)


def merge_profile(spark: SparkSession, path: str, accepted: DataFrame, measures: DataFrame, buckets: int = 64) -> int:
    """Upsert the changed students into the stored profile; returns the buckets rewritten.

    ``buckets`` must be the count the profile was first written with.
    """
    stored = spark.read.parquet(path)
    changed = changed_rows(accepted, measures, stored)
    nb = buckets
    changed = changed.withColumn(BUCKET, bucket_of(F.col("student_id"), nb))
    touched = changed.select(BUCKET).distinct()
    kept_old = (
        stored.join(touched, BUCKET, "left_semi")
        .filter(~F.col(DELETED))
        .join(changed.select("student_id"), "student_id", "left_anti")
        .select(*PROFILE_COLUMNS, BUCKET, DELETED)
    )
    fresh = changed.select(*PROFILE_COLUMNS, BUCKET, (~F.col("keep")).alias(DELETED))
    rewritten = kept_old.unionByName(fresh).checkpoint(eager=True)
    n_buckets = rewritten.select(BUCKET).distinct().count()
    (
        rewritten.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
    return n_buckets


def profile_from_scratch(accepted: DataFrame) -> DataFrame:
    return risk_profile(accepted, ALL)
