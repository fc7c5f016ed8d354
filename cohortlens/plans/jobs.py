"""End-to-end jobs: load the model, export it, validate it, batch reports, the
home-dashboard summary, the dashboard entry point, the per-institution dropout
ranking, account appends, the user directory and the wide-panel rebuild.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.rules import ALL, PERIOD_SURVEYS, check_choice, check_range
from cohortlens.operators.positions import with_global_position
from cohortlens.plans import panel as P
from cohortlens.plans import profile as PF
from cohortlens.plans import quality as Q
from cohortlens.plans import reports as R
from cohortlens.plans import scoring as S
from cohortlens.plans.model import MODEL_TABLES, SHEET, SurveyModel, count_non_null_cells, period_parts
from cohortlens.plans.profile import pivot_measures
from cohortlens.sources import writers as W
from cohortlens.sources.schemas import CODE_MAPS, JOB_ROLES, METRIC_NAMES, USER_ROLES

log = logging.getLogger(__name__)


# ---- load, export, validation -------------------------------------------------------


def _broken(rules: dict[str, Column]) -> Column:
    """Names of the rules whose condition is true."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])).alias("rules")


def quarantine_tables(model: SurveyModel) -> dict[str, DataFrame]:
    """Answers, accounts, staff and students that the model leaves out, with the names of
    the rules each breaks."""
    accounts = model.accounts.drop("password").distinct()
    left_out = accounts.join(model.dim_user.select("user_id"), "user_id", "left_anti")
    for name in ("email", "user_name"):
        holders = accounts.groupBy(name).agg((F.countDistinct("user_id") > 1).alias(f"{name}_shared"))
        left_out = left_out.join(holders, name, "left")
    account_rules = {
        "role_domain": ~F.coalesce(F.col("role").isin(USER_ROLES), F.lit(False)),
        "email_unique": F.col("email_shared"), "user_name_unique": F.col("user_name_shared"),
    }
    carried = model.users_with_employee.groupBy("employee_id").agg(F.count("*").alias("carriers"))
    staff = model.staff.distinct().join(model.dim_employee.select("employee_id"), "employee_id", "left_anti").join(carried, "employee_id", "left")
    staff_rules = {
        "job_role_domain": ~F.coalesce(F.col("job_role").isin(JOB_ROLES), F.lit(False)),
        "one_account": F.coalesce("carriers", F.lit(0)) != 1,
    }
    students = model.baseline.join(model.dim_student.select("student_id"), "student_id", "left_anti")
    return {
        "rejected_answers": model.rejected,
        "rejected_accounts": left_out.select(*accounts.columns, _broken(account_rules)),
        "rejected_staff": staff.select(*model.staff.columns, _broken(staff_rules)),
        "rejected_students": students.select("student_id", "user_id", _broken({"valid_account": F.lit(True)})),
    }


MODEL_KEYS: dict[str, list[str]] = {
    "development_level": ["development_level_id"],
    "country": ["country_id"],
    "country_indicator": ["country_indicator_id"],
    "university": ["university_id"],
    "device_type": ["device_type_id"],
    "academic_period": ["academic_period_id"],
    "field_of_study": ["field_of_study_id"],
    "metric_definition": ["metric_id"],
    "user": ["user_id"],
    "student": ["student_id"],
    "adult_student": ["student_id"],
    "minor_student": ["student_id"],
    "nationality": ["nacionality_id"],
    "student_nationality": ["nacionality_id", "student_id"],
    "employee": ["employee_id"],
    "student_assessment": ["assessment_id"],
}
# The measure key (metric_id, assessment_id) holds by construction: one row per
# metric column of an assessment whose id is checked above; its row count is
# compared with the non-null cells of the accepted answers after publishing.


def key_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """Per model table: keys that are NULL or repeated (both must be 0 to load)."""
    out = None
    for name, keys in MODEL_KEYS.items():
        df = tables[name]
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        part = (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
            .agg(
                F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("null_keys"),
                F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).alias("repeated_keys"),
            )
            .select(F.lit(name).alias("table_name"), F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
                    F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def load_survey_model(model: SurveyModel, target: str, mode: str = "refuse") -> DataFrame:
    """Build, check and publish the 17-table model plus quarantines; returns row counts.

    Before anything is written, the raw inputs' keys and references are checked and
    logged, and answers breaking a domain rule are routed to the quarantine with
    their rule names. The tables are then staged under a new load folder; the
    staged model keys are verified from the written files (cheap to read back) and
    only then is the load published. A failure at any point publishes nothing.
    """
    spark = model.spark
    if mode == "refuse" and W.holds_data(spark, target):
        raise W.TargetNotEmptyError(f"{target} already holds a model; pass mode='replace' to overwrite it")
    # Repeated answer keys of the sheet are resolved by the cleaning rule (latest
    # reception wins) and listed by panel_conflicts; account and staff keys must hold.
    raw = {"accounts": model.accounts, "staff": model.staff}
    for row in Q.dq_keys_for(raw).collect():
        if row["null_keys"] or row["repeated_keys"]:
            log.warning("input key %s(%s): %s null, %s repeated", row["table_name"], row["key_columns"], row["null_keys"], row["repeated_keys"])
    broken = Q.fk_resolution(model.source, model.accounts, model.staff).groupBy("source", "missing").count().collect()
    for row in broken:
        log.warning("unresolved references from %s (%s): %d", row["source"], row["missing"], row["count"])
    log.info("input checks done")
    tables = model.tables()
    quarantine = quarantine_tables(model)
    log.info("model planned")
    load_id = W.write_model(
        spark, tables, target, mode,
        extra={f"_quarantine/{k}": v for k, v in quarantine.items()} | {SHEET: model.staged}, publish_now=False,
    )
    log.info("load %s written", load_id)
    staged = W.read_version(spark, target, load_id, list(MODEL_TABLES) + [f"_quarantine/{k}" for k in quarantine])
    problems = key_problems({name: staged[name] for name in MODEL_TABLES}).filter("null_keys > 0 OR repeated_keys > 0").collect()
    if problems:
        W.discard_version(spark, target, load_id)
        raise ValueError(f"model keys are not unique or contain NULLs: {[r.asDict() for r in problems]}")
    W.publish(spark, target, load_id)
    log.info("model keys verified, load published")
    # Students without an account are no rejected input rows: their answers are loaded.
    names = list(MODEL_TABLES) + [name for name in quarantine if name != "rejected_students"]
    counted = {r["table_name"]: r["rows"] for r in Q.table_counts(
        {name: staged[name if name in MODEL_TABLES else f"_quarantine/{name}"] for name in names}).collect()}
    counts = [(name, counted[name]) for name in names]
    for row in post_load_validation(model, target).collect():
        (log.info if row["passed"] else log.warning)(
            "post-load check %s: actual=%s expected=%s", row["check"], row["actual"], row["expected"]
        )
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def post_load_validation(model: SurveyModel, target: str) -> DataFrame:
    """Compare read-back row counts of the published tables with the inputs."""
    spark = model.spark
    written = W.read_model(spark, target, list(MODEL_TABLES))
    parts = []
    for name in MODEL_TABLES:
        actual = written[name].agg(F.count(F.lit(1)).alias("actual"))
        expected = model.row_count(name).withColumnRenamed("rows", "expected")
        parts.append((name, actual, expected))
    six = (
        written["student_assessment"].groupBy("student_id").agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum(F.when(F.col("_n") == 6, 1).otherwise(0)).alias("actual"))
    )
    parts.append(("complete_panel", six, written["student"].agg(F.count(F.lit(1)).alias("expected"))))
    parts.append((
        "measure_cells",
        written["measure"].agg(F.count(F.lit(1)).alias("actual")),
        count_non_null_cells(model.accepted).withColumnRenamed("cells", "expected"),
    ))
    out = None
    for name, actual, expected in parts:
        stacked = actual.select(F.lit("a").alias("_s"), F.col("actual").cast("long").alias("_v")).unionByName(
            expected.select(F.lit("e").alias("_s"), F.col("expected").cast("long").alias("_v"))
        )
        row = stacked.agg(
            F.max(F.when(F.col("_s") == "a", F.col("_v"))).alias("actual"),
            F.max(F.when(F.col("_s") == "e", F.col("_v"))).alias("expected"),
        ).select(F.lit(name).alias("check"), F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
                 F.coalesce("expected", F.lit(0)).cast("long").alias("expected"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("actual") == F.col("expected"))


def export_model_files(model: SurveyModel, folder: str) -> DataFrame:
    """Write the 17 tables as one folder each, replacing an earlier export."""
    spark = model.spark
    tables = model.tables()
    W.export_tables(tables, folder)
    counted = {r["table_name"]: r["rows"] for r in Q.table_counts(
        {name: spark.read.parquet(f"{folder}/{name}") for name in tables}).collect()}
    counts = [(name, counted[name]) for name in tables]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# ---- wide rebuild ----------------------------------------------------------------------


def wide_panel_rebuild(tables: dict[str, DataFrame]) -> DataFrame:
    """The wide one-row-per-answer table rebuilt from the normalised model tables."""
    measures = pivot_measures(tables["measure"], METRIC_NAMES)
    students = (
        tables["student"].select("student_id", "university_id")
        .join(tables["university"].select("university_id", F.col("university_name").alias("university"), "country_id"), "university_id", "left")
        .join(tables["country"].select("country_id", F.col("country_name").alias("country")), "country_id", "left")
        .select("student_id", "country", "university")
    )
    periods = tables["academic_period"].select(
        "academic_period_id",
        F.concat(F.col("period_year").cast("string"), F.lit("-"), F.col("period_term").cast("string")).alias("academic_period"),
    )
    devices = tables["device_type"].select("device_type_id", F.col("device_name").alias("device_access"))
    return (
        tables["student_assessment"]
        .join(students, "student_id", "left")
        .join(periods, "academic_period_id", "left")
        .join(devices, "device_type_id", "left")
        .join(tables["field_of_study"], "field_of_study_id", "left")
        .join(measures, "assessment_id", "left")
        .select(
            "student_id",
            F.col("survey_number").cast("int"),
            "country",
            "university",
            "academic_period",
            "device_access",
            "field_of_study",
            F.col("age").cast("int"),
            *[F.col(m).cast("decimal(12,2)").alias(m) for m in METRIC_NAMES],
        )
    )


# ---- report jobs -------------------------------------------------------------------------


def _first_row(df: DataFrame, order, value: str, label: str | None, name: str) -> DataFrame:
    top = df.orderBy(*order).limit(1)
    agg = top.agg(F.max(value).alias("kpi"), *( [F.max(label).alias("kpi_label")] if label else []))
    return agg.select(
        F.lit(name).alias("report"),
        F.col("kpi").cast("decimal(14,2)").alias("kpi"),
        (F.col("kpi_label") if label else F.lit(None)).cast("string").alias("kpi_label"),
    )


def batch_reports(profile: DataFrame, answers: DataFrame) -> dict[str, DataFrame]:
    """The five fixed reports on every student's latest answer (no period filter)."""
    countries = R._group_rates(profile, ["country"]).filter(F.col("students") >= 80)
    universities = R._group_rates(profile, ["country", "university"], [R.mean_2dp(F.col("score")).alias("score")]).filter(
        F.col("students") >= 25
    )
    matrix = R._institution_matrix(profile, 25).orderBy(F.col("x").desc(), F.col("y").asc_nulls_last(), "country", "university").limit(16)
    return {
        "trend": R.trend(answers, ALL),
        "countries": countries.orderBy(F.col("alert_rate").desc(), F.col("alerts").desc(), F.col("country").asc()),
        "universities": universities.orderBy(
            F.col("score").desc_nulls_last(), F.col("alert_rate").desc(), F.col("country").asc(), F.col("university").asc()
        ),
        "fields": R.field_heatmap(profile),
        "matrix": matrix,
    }


def batch_kpis(reports: dict[str, DataFrame]) -> DataFrame:
    trend_kpi = R.trend_delta(reports["trend"]).select(
        F.lit("trend").alias("report"), F.col("addiction_delta").cast("decimal(14,2)").alias("kpi"), F.lit(None).cast("string").alias("kpi_label")
    )
    empty_trend = reports["trend"].agg(F.count(F.lit(1)).alias("_n")).filter("_n = 0").select(
        F.lit("trend").alias("report"), F.lit(None).cast("decimal(14,2)").alias("kpi"), F.lit(None).cast("string").alias("kpi_label")
    )
    countries = _first_row(reports["countries"], [F.col("alert_rate").desc(), F.col("alerts").desc(), F.col("country").asc()], "alert_rate", "country", "countries")
    universities = _first_row(
        reports["universities"],
        [F.col("score").desc_nulls_last(), F.col("alert_rate").desc(), F.col("country").asc(), F.col("university").asc()],
        "alerts", "university", "universities",
    )
    worst = R.worst_field(reports["fields"])
    fields = worst.agg(F.max("load").alias("kpi"), F.max("field_of_study").alias("kpi_label")).select(
        F.lit("fields").alias("report"), F.col("kpi").cast("decimal(14,2)"), F.col("kpi_label").cast("string")
    )
    matrix = reports["matrix"].agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when((F.col("x") >= 55) & (F.col("y") < 50), 1).otherwise(0)).alias("_c"),
    ).select(
        F.lit("matrix").alias("report"),
        F.when(F.col("_n") > 0, F.col("_c")).cast("decimal(14,2)").alias("kpi"),
        F.lit(None).cast("string").alias("kpi_label"),
    )
    return trend_kpi.unionByName(empty_trend).unionByName(countries).unionByName(universities).unionByName(fields).unionByName(matrix)


def batch_report_summary(accepted: DataFrame, out_dir: str) -> DataFrame:
    """Write each report's rows as a table and one summary document of the headlines."""
    profile = PF.risk_profile(accepted, ALL)
    answers = PF.answer_metrics(accepted, list(R.TREND_METRICS.values()))
    reports = batch_reports(profile, answers)
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/reports/{name}")
    kpis = batch_kpis({name: accepted.sparkSession.read.parquet(f"{out_dir}/reports/{name}") for name in reports})
    W.report_to_json(kpis, f"{out_dir}/summary.json", single_file=True)
    return kpis


def dashboard_summary(model: SurveyModel) -> DataFrame:
    """One row: model sizes, latest survey means, first-to-last deltas, eight priority institutions."""
    counts = None
    for out, name in [("students", "student"), ("universities", "university"), ("countries", "country"),
                      ("assessments", "student_assessment"), ("metrics", "measure")]:
        part = model.row_count(name).select(F.col("rows").alias(out))
        counts = part if counts is None else counts.unionByName(part, allowMissingColumns=True)
    answers = PF.answer_metrics(model.source, list(R.TREND_METRICS.values()))
    t = R.trend(answers, ALL)
    latest = t.agg(
        F.max("survey_number").alias("latest_survey"),
        *[F.max_by(c, "survey_number").alias(f"latest_{c}") for c in R.TREND_METRICS],
    )
    deltas = R.trend_delta(t).select("addiction_delta", "wellbeing_delta")
    top8 = R.university_priority(PF.risk_profile(model.source, ALL), 25, 8).select("university", "score", "alert_rate", "country")
    ranked = top8.withColumn(
        "_r",
        F.row_number().over(
            Window.orderBy(F.col("score").desc_nulls_last(), F.col("alert_rate").desc(), F.col("country"), F.col("university"))
        ),
    )
    priority = ranked.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "university"))), lambda x: x["university"]).alias(
            "priority_universities"
        )
    )
    combined = (
        counts.unionByName(latest, allowMissingColumns=True)
        .unionByName(deltas, allowMissingColumns=True)
        .unionByName(priority, allowMissingColumns=True)
    )
    cols = ["students", "universities", "countries", "assessments", "metrics", "latest_survey", "latest_addiction",
            "latest_wellbeing", "latest_attendance", "latest_stress", "addiction_delta", "wellbeing_delta", "priority_universities"]
    out = combined.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
    return out.select(
        *[F.col(c).cast("long") for c in cols[:5]],
        F.col("latest_survey").cast("int"),
        *[F.col(c).cast("decimal(12,2)") for c in cols[6:12]],
        F.coalesce(F.col("priority_universities"), F.array().cast("array<string>")).alias("priority_universities"),
    )


REPORT_KINDS = ["trend", "countries", "universities", "fields", "intervention", "uni_trend", "uni_fields", "uni_students"]


@dataclass
class DashboardReport:
    kind: str
    rows: DataFrame
    headline: DataFrame


def dashboard_report(
    model: SurveyModel,
    kind: str = "countries",
    period: str = "2025-1",
    risk: str = ALL,
    zone: str = "all",
    limit: int = 12,
    university_id: int | None = None,
    university_text: str | None = None,
) -> DashboardReport:
    """Pick one of eight report kinds; returns its rows and its headline figure."""
    check_choice("kind", kind, REPORT_KINDS)
    check_choice("period", period, list(PERIOD_SURVEYS) + [ALL])
    check_range("limit", limit, 3, 30)
    accepted = model.source
    if kind.startswith("uni_"):
        if university_id is None:
            if not university_text:
                raise ValueError("institution reports need university_id or university_text")
            universities = model.university_lookup.select("university_id", F.col("university").alias("university_name"), "country")
            found = PF.resolve_entity(universities, university_text).first()
            if found is None:
                raise LookupError(f"no institution matches {university_text!r}")
            university_id = found["university_id"]
        inst = model.university_lookup.filter(F.col("university_id") == int(university_id)).select("country", "university")
        members = model.baseline.join(F.broadcast(inst), ["country", "university"]).select("student_id")
        accepted = accepted.join(members, "student_id", "left_semi")
    answers = PF.answer_metrics(accepted, list(R.TREND_METRICS.values()))
    profile = PF.risk_profile(accepted, period)
    if kind in ("trend", "uni_trend"):
        full = R.trend(answers, period)
        rows = R.trend(answers, period, risk)
        head = full.agg(F.count(F.lit(1)).alias("_n"), F.max_by("addiction", "survey_number").alias("_l"),
                        F.min_by("addiction", "survey_number").alias("_f")).select(
            F.when(F.col("_n") > 0, F.col("_l") - F.col("_f")).cast("decimal(14,2)").alias("kpi"), F.lit(None).cast("string").alias("kpi_label"))
    elif kind == "countries":
        full = R.country_alerts(profile, limit=limit)
        rows = R.country_alerts(profile, limit=limit, risk=risk)
        head = full.agg(F.max("alert_rate").cast("decimal(14,2)").alias("kpi")).withColumn("kpi_label", F.lit(None).cast("string"))
    elif kind == "universities":
        full = R.university_priority(profile, limit=limit)
        rows = R.university_priority(profile, limit=limit, risk=risk)
        head = full.agg(F.max("score").cast("decimal(14,2)").alias("kpi")).withColumn("kpi_label", F.lit(None).cast("string"))
    elif kind in ("fields", "uni_fields"):
        full = R.field_heatmap(profile)
        rows = R.field_heatmap(profile, risk)
        head = R.worst_field(full).agg(F.max("load").cast("decimal(14,2)").alias("kpi"), F.max("field_of_study").alias("kpi_label"))
    elif kind == "intervention":
        full = R.intervention_matrix(profile, limit=limit)
        rows = R.intervention_matrix(profile, limit=limit, zone=zone, risk=risk)
        head = full.agg(F.sum(F.when(F.col("zone") == "critical", 1).otherwise(0)).cast("decimal(14,2)").alias("kpi")).withColumn(
            "kpi_label", F.lit(None).cast("string"))
    else:
        zoned = R.uni_students(profile, limit=limit, zone=zone)
        rows = R.uni_students(profile, limit=limit, zone=zone, risk=risk)
        head = zoned.agg(F.count(F.lit(1)).cast("decimal(14,2)").alias("kpi")).withColumn("kpi_label", F.lit(None).cast("string"))
    return DashboardReport(kind, rows, head.select("kpi", "kpi_label"))


# ---- dropout ranking job ------------------------------------------------------------------


@dataclass
class RankingResult:
    university_id: int
    university: str
    evaluated: int
    levels: dict
    rows: DataFrame


def university_dropout_ranking(model: SurveyModel, text: str, view: str = "top", limit: int = 10, coefficients=None) -> RankingResult:
    """Resolve a typed institution name, score its students and return the chosen list."""
    check_choice("view", view, ["top", "mixed"])
    if not 1 <= limit <= 100:
        raise ValueError("limit must be within 1..100")
    universities = model.university_lookup.select("university_id", F.col("university").alias("university_name"), "country")
    found = PF.resolve_entity(universities, text).first()
    if found is None:
        raise LookupError(f"no institution matches {text!r}")
    uid = int(found["university_id"])
    scored = S.score_students(S.dropout_features(model, uid), coefficients)
    counts = S.risk_counts(scored).first()
    evaluated = int(counts["students_evaluated"]) if counts else 0
    levels = {k: int(counts[k]) if counts else 0 for k in ("alto", "medio", "bajo")}
    log.info("institution %s: %d students evaluated, levels %s", found["university_name"], evaluated, levels)
    rows = S.risk_top(scored, None, limit) if view == "top" else S.risk_mixed(scored, None, limit)
    return RankingResult(uid, found["university_name"], evaluated, levels, rows)


# ---- accounts ---------------------------------------------------------------------------


def account_append(accounts: DataFrame, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Accounts created at or after ``cutoff`` appended with the next free user ids.

    An arrival is rejected for an unknown role or when its email or user_name is
    already used by an existing user or by an earlier arrival.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    acc = accounts.select("user_id", "email", "user_name", "role", "created_at")
    existing = acc.filter((F.col("created_at") < cut) & F.col("role").isin(USER_ROLES))
    arrivals = acc.filter(F.col("created_at") >= cut)
    order_key = F.struct("created_at", "user_name", "user_id")

    def first_holder(col: str) -> DataFrame:
        return arrivals.groupBy(col).agg(F.min(order_key).alias(f"_first_{col}"))

    marked = (
        arrivals.withColumn("_key", order_key)
        .join(first_holder("email"), "email", "left")
        .join(first_holder("user_name"), "user_name", "left")
    )
    accepted = (
        marked.filter(F.col("role").isin(USER_ROLES))
        .filter(F.col("_key") == F.col("_first_email"))
        .filter(F.col("_key") == F.col("_first_user_name"))
        .join(existing.select("email").distinct(), "email", "left_anti")
        .join(existing.select("user_name").distinct(), "user_name", "left_anti")
        .select("user_id", "email", "user_name", "role", "created_at")
    )
    top = existing.agg(F.max("user_id").alias("m")).first()["m"] or 0
    numbered = with_global_position(
        accepted, [F.col("created_at"), F.col("user_name"), F.col("user_id")], name="_pos"
    )
    return numbered.select(
        (F.col("_pos") + F.lit(int(top))).cast("long").alias("new_user_id"),
        "email",
        "user_name",
        F.col("role").alias("user_role"),
        "created_at",
    )


def user_directory(model: SurveyModel, n: int = 3) -> DataFrame:
    """All administrators and the first ``n`` students (by user_id), without credentials."""
    users = model.dim_user
    admins = users.filter(F.col("user_role") == "administrador")
    students = users.filter(F.col("user_role") == "estudiante").orderBy("user_id").limit(n)
    return account_details(model, admins.unionByName(students)).orderBy(F.when(F.col("user_role") == "estudiante", 0).otherwise(1), "user_id")


def account_details(model: SurveyModel, users: DataFrame) -> DataFrame:
    """The given accounts with their student's institution, country and latest field."""
    student = PF.student_of_account(model.dim_student).join(
        model.dim_student.select("student_id", "university_id", "country_id"), "student_id"
    )
    uni = model.dim_university.select("university_id", "university_name")
    country = model.dim_country.select("country_id", "country_name")
    fields = PF.latest_per_student(model.source, ALL, ["field_of_study"]).select("student_id", "field_of_study")
    return (
        users.join(student, "user_id", "left")
        .join(uni, "university_id", "left")
        .join(country, "country_id", "left")
        .join(fields, "student_id", "left")
        .select("user_id", "email", "user_name", "user_role", "student_id", "university_name", "country_name", "field_of_study")
    )


def account_profiles(model: SurveyModel, email: str | None = None) -> DataFrame:
    """Portal profile of every account, or of the one with exactly this ``email``: its details
    and a display line of institution and field (or country, where there is no field)."""
    users = model.dim_user if email is None else model.dim_user.filter(F.col("email") == email)
    filled = lambda name: F.nullif(F.col(name), F.lit(""))
    line = F.concat_ws(" / ", filled("university_name"), F.coalesce(filled("field_of_study"), filled("country_name")))
    return account_details(model, users).withColumn("context", F.nullif(line, F.lit("")))
