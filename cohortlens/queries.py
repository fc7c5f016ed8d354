"""Named queries over a folder of raw input tables.

Every function takes ``(spark, data_dir, **parameters)``, reads the raw tables it
needs from ``data_dir`` (``<data_dir>/<table>.parquet``) with their declared
schemas and returns a DataFrame. Parameters have the defaults of the dashboards.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.rules import ALL
from cohortlens.plans import followup as FU
from cohortlens.plans import panel as P
from cohortlens.plans import periods as PR
from cohortlens.plans import profile as PF
from cohortlens.plans import quality as Q
from cohortlens.plans import reports as R
from cohortlens.plans import scoring as S
from cohortlens.plans import segments as SG
from cohortlens.plans.model import SurveyModel, period_parts, stage_answers, student_offsets
from cohortlens.sources.readers import Inputs
from cohortlens.sources.versions import COMPRESSION, open_partitions

log = logging.getLogger(__name__)


# Deduplicated, rule-checked answers per application and state of the input, written once to the
# shared work folder and reused by every query of the session: the wide sheet is
# deduplicated and validated once, and reports read the staged Parquet with column
# pruning. A sheet that was replaced since is staged anew.
_STAGED: dict[tuple, DataFrame] = {}


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.session import stored_state

    sheet = f"{data_dir.rstrip('/')}/survey_panel.parquet"
    key = (spark.sparkContext.applicationId, sheet, stored_state(spark, sheet))
    if key not in _STAGED:
        _STAGED[key] = stage_answers(Inputs(spark, data_dir).panel)
    return _STAGED[key]


_OFFSETS: dict[tuple, DataFrame] = {}


def _offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students' id offsets, computed once per session from the staged answers."""
    staged = _staged(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), tuple(sorted(staged.inputFiles())))
    if key not in _OFFSETS:
        _OFFSETS[key] = student_offsets(P.accepted_from(staged))
    return _OFFSETS[key]


def forget_staged() -> None:
    """Drop the session's staged answers (their files stay in the work folder)."""
    _STAGED.clear()
    _OFFSETS.clear()


def _model(spark: SparkSession, data_dir: str, materialize: bool = False) -> SurveyModel:
    """Model over the session's staged answers; ``materialize`` also prepares the ids."""
    inp = Inputs(spark, data_dir)
    offsets = _offsets(spark, data_dir) if materialize else None
    return SurveyModel(inp.panel, inp.accounts, inp.staff, materialize, staged=_staged(spark, data_dir), offsets=offsets)


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated answers with the names of the rules each breaks."""
    return _staged(spark, data_dir)


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.accepted_from(_checked(spark, data_dir))


# ---- cleaning ---------------------------------------------------------------


def panel_scan(spark, data_dir, quarantine_dir: str | None = None):
    """Accepted answers: one row per (student, survey), every panel column unchanged.

    The rejected answers, with the names of the rules they break, are written to
    ``quarantine_dir`` (a new folder under the shared work folder when not given).
    """
    from cohortlens.session import work_dir

    checked = _checked(spark, data_dir)
    P.rejected_from(checked).write.mode("errorifexists").parquet(quarantine_dir or work_dir(spark, "rejected-answers"))
    return P.accepted_from(checked)


def panel_conflicts(spark, data_dir):
    """Answer keys entered more than once with differing contents, with copy counts and reception range."""
    return P.panel_conflicts(Inputs(spark, data_dir).panel)


def baseline_rows(spark, data_dir):
    """Each student's first accepted answer (lowest survey number): the student-level attributes."""
    return P.baseline_rows(_accepted(spark, data_dir))


def encode_codes(spark, data_dir):
    """The four coded answers as numbers, for answers whose codes are all known."""
    return P.encode_codes_from(_checked(spark, data_dir).drop("rules"))


def code_quarantine(spark, data_dir):
    """Coded answers matching no known code, with the value as stored."""
    return P.code_quarantine_from(_checked(spark, data_dir))


# ---- model tables -------------------------------------------------------------


def dim_development_level(spark, data_dir):
    """Development levels numbered in name order."""
    return _model(spark, data_dir).dim_development_level


def dim_country(spark, data_dir):
    """Countries numbered in name order, with their development level id."""
    return _model(spark, data_dir).dim_country


def dim_country_indicator(spark, data_dir):
    """Country indicators for the indicator year, from each country's lowest-numbered student."""
    return _model(spark, data_dir).dim_country_indicator


def dim_university(spark, data_dir):
    """Institutions keyed by (country, name), numbered in that order."""
    return _model(spark, data_dir).dim_university


def dim_device(spark, data_dir):
    """Device types numbered in name order."""
    return _model(spark, data_dir).dim_device


def dim_field(spark, data_dir):
    """Fields of study numbered in name order."""
    return _model(spark, data_dir).dim_field


def dim_period(spark, data_dir):
    """Academic periods with year, term and dates, numbered chronologically."""
    return _model(spark, data_dir).dim_period


def dim_nationality(spark, data_dir):
    """Nationalities numbered in name order."""
    return _model(spark, data_dir).dim_nationality


def bridge_nationality(spark, data_dir):
    """Student-to-nationality pairs of the model."""
    return _model(spark, data_dir).bridge_nationality


def metric_catalog(spark, data_dir):
    """The 32 survey metrics with id, category and unit."""
    return _model(spark, data_dir).metric_catalog


def assessment_ids(spark, data_dir):
    """Dense assessment ids of the accepted answers in (student, survey) order."""
    return _model(spark, data_dir, materialize=True).assessment_ids()


def fact_assessment(spark, data_dir):
    """Assessment fact: one row per accepted answer with its dimension keys and dates."""
    return _model(spark, data_dir, materialize=True).fact_assessment


def fact_measure(spark, data_dir, out_dir: str | None = None):
    """The long measure fact, written partitioned by metric_id (to ``out_dir``, or a new
    folder under the shared work folder) and read back from there."""
    from cohortlens.session import work_dir

    path = out_dir or work_dir(spark, "measure")
    measures = _model(spark, data_dir, materialize=True).fact_measure
    with open_partitions(spark):
        measures.write.option("compression", COMPRESSION).partitionBy("metric_id").parquet(path)
    back = spark.read.parquet(path)
    return back.select(F.col("metric_id").cast("int"), "assessment_id", "metric_value")


def dim_user(spark, data_dir):
    """Accounts with a known role and unshared e-mail and user name, without credentials."""
    return _model(spark, data_dir).dim_user


def dim_student(spark, data_dir):
    """Students with an account: gender, institution, country and account id."""
    return _model(spark, data_dir).dim_student


def dim_employee(spark, data_dir):
    """Staff members linked to exactly one account, with a known job role."""
    return _model(spark, data_dir).dim_employee


def sub_adult(spark, data_dir):
    """Students aged 18 or more at their first survey, numbered by student id."""
    return _model(spark, data_dir, materialize=True).sub_adult


def sub_minor(spark, data_dir):
    """Students under 18 at their first survey, numbered by student id."""
    return _model(spark, data_dir, materialize=True).sub_minor


def fk_resolution(spark, data_dir):
    """References between students, accounts and staff that find no parent."""
    inp = Inputs(spark, data_dir)
    return Q.fk_resolution(_accepted(spark, data_dir), inp.accounts, inp.staff)


# ---- data quality -------------------------------------------------------------


def _raw_tables(spark, data_dir) -> dict[str, DataFrame]:
    inp = Inputs(spark, data_dir)
    return {t: inp.table(t) for t in ("survey_panel", "accounts", "staff", "submissions", "dropout_outcomes")}


def dq_counts(spark, data_dir):
    """Row count of every model table."""
    model = _model(spark, data_dir, materialize=True)
    out = None
    from cohortlens.plans.model import MODEL_TABLES

    for name in MODEL_TABLES:
        part = model.row_count(name).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def dq_complete_panel(spark, data_dir):
    """Students, complete six-survey panels, incomplete panels and accepted answers."""
    return Q.dq_complete_panel(_accepted(spark, data_dir))


def dq_keys(spark, data_dir):
    """Null and repeated identifying keys of every raw input."""
    return Q.dq_keys(_raw_tables(spark, data_dir))


def dq_unique(spark, data_dir):
    """Violations of each uniqueness rule the model declares, on the raw inputs."""
    inp = Inputs(spark, data_dir)
    return Q.dq_unique(inp.panel, inp.accounts)


def dq_foreign_keys(spark, data_dir):
    """Orphan values and rows of each reference between raw inputs."""
    return Q.dq_foreign_keys(_raw_tables(spark, data_dir))


def dq_domains(spark, data_dir):
    """Number of deduplicated answers breaking each domain rule."""
    return P.domain_counts_from(_checked(spark, data_dir))


def dq_violations(spark, data_dir):
    """Deduplicated answers breaking at least one rule, with the rule names."""
    return P.rejected_from(_checked(spark, data_dir)).select("student_id", "survey_number", "rules")


# ---- latest state ---------------------------------------------------------------


def risk_profile(spark, data_dir, period: str = "2025-1"):
    """Latest answer per student in a period with alert flag, alert count and priority score."""
    return PF.risk_profile(_accepted(spark, data_dir), period)


def latest_assessment(spark, data_dir, period: str = ALL):
    """Latest assessment id per student, the period applied before choosing."""
    model = _model(spark, data_dir, materialize=True)
    return PF.latest_assessment(model.accepted_with_ids, period)


def latest_field(spark, data_dir):
    """Every account with its student and that student's latest field of study."""
    model = _model(spark, data_dir)
    return PF.latest_field(model.dim_user, model.dim_student, model.source)


DEFAULT_PROFILE_METRICS = ["digital_addiction_score", "wellbeing_percent", "class_attendance_rate", "stress_level"]


def metric_profile(spark, data_dir, period: str = ALL, metrics=None):
    """Chosen metrics of each student's latest assessment, one row per student."""
    metrics = list(metrics or DEFAULT_PROFILE_METRICS)
    model = _model(spark, data_dir, materialize=True)
    latest = PF.latest_assessment(model.accepted_with_ids, period)
    wide = model.assessment_metrics(metrics)
    return latest.join(wide, "assessment_id").select("student_id", *metrics)


def pseudonyms(spark, data_dir):
    """Display label 'EST-' plus the last five digits of the zero-padded student id."""
    return PF.pseudonyms(_accepted(spark, data_dir))


def _universities_named(model: SurveyModel) -> DataFrame:
    return model.university_lookup.select(
        "university_id", F.col("university").alias("university_name"), "country"
    )


def resolve_entity(spark, data_dir, text: str = "Universi"):
    """The one institution a typed name means: exact match first, then substring."""
    return PF.resolve_entity(_universities_named(_model(spark, data_dir)), text)


def country_term_reports(spark, data_dir, min_attendance: float = 80):
    """The report on well-attended institutions for every country and term, in one query."""
    from cohortlens.plans.report_function import reports_for

    accepted = _accepted(spark, data_dir)
    year, term = period_parts(F.col("academic_period"))
    asked = accepted.select("country", year.alias("period_year"), term.alias("period_term")).distinct()
    return reports_for(accepted, asked.withColumn("min_attendance", F.lit(min_attendance)))


# ---- dashboard reports -------------------------------------------------------------


def _trend_answers(model: SurveyModel) -> DataFrame:
    return PF.answer_metrics(model.source, list(R.TREND_METRICS.values()))


def trend(spark, data_dir, period: str = "2025-1", risk: str = ALL):
    """Mean alert metrics per survey number with a risk label."""
    return R.trend(_trend_answers(_model(spark, data_dir)), period, risk)


def trend_delta(spark, data_dir, period: str = ALL):
    """First-to-last change of the mean addiction and wellbeing."""
    return R.trend_delta(trend(spark, data_dir, period))


def country_alerts(spark, data_dir, period="2025-1", min_students=80, min_rate=55, limit=12, risk=ALL):
    """Countries ranked by the share of students on alert."""
    return R.country_alerts(risk_profile(spark, data_dir, period), min_students, min_rate, limit, risk)


def university_priority(spark, data_dir, period="2025-1", min_students=25, limit=12, risk=ALL):
    """Institutions ranked by the mean priority score of their students."""
    return R.university_priority(risk_profile(spark, data_dir, period), min_students, limit, risk)


def field_heatmap(spark, data_dir, period="2025-1", risk=ALL):
    """Per field, the share of students meeting each alert condition."""
    return R.field_heatmap(risk_profile(spark, data_dir, period), risk)


def worst_field(spark, data_dir, period="2025-1"):
    """The field with the largest combined alert load."""
    return R.worst_field(field_heatmap(spark, data_dir, period))


def intervention_matrix(spark, data_dir, period="2025-1", min_students=25, limit=12, zone="all", risk=ALL):
    """Institutions placed by alert rate and mean wellbeing into intervention zones."""
    return R.intervention_matrix(risk_profile(spark, data_dir, period), min_students, limit, zone, risk)


def _students_of(model: SurveyModel, rows: DataFrame, university_id: int) -> DataFrame:
    """Keep the rows of students whose baseline institution has ``university_id``."""
    inst = model.university_lookup.filter(F.col("university_id") == int(university_id)).select("country", "university")
    members = model.baseline.join(F.broadcast(inst), ["country", "university"]).select("student_id")
    return rows.join(members, "student_id", "left_semi")


def uni_trend(spark, data_dir, university_id: int = 1, period="2025-1", risk=ALL):
    """Survey trend of the alert metrics for one institution's students."""
    model = _model(spark, data_dir)
    answers = _students_of(model, _trend_answers(model), university_id)
    return R.trend(answers, period, risk)


def uni_fields(spark, data_dir, university_id: int = 1, period="2025-1", risk=ALL):
    """Field heat map for one institution's students."""
    model = _model(spark, data_dir)
    accepted = _students_of(model, model.source, university_id)
    return R.field_heatmap(PF.risk_profile(accepted, period), risk)


def uni_students(spark, data_dir, university_id: int = 1, period="2025-1", limit=12, zone="all", risk=ALL):
    """One institution's top students by priority score, with pseudonym and zone."""
    model = _model(spark, data_dir)
    accepted = _students_of(model, model.source, university_id)
    return R.uni_students(PF.risk_profile(accepted, period), limit, zone, risk)


def report_kpis(spark, data_dir, period="2025-1"):
    """Headline figure of each dashboard report."""
    model = _model(spark, data_dir)
    return R.report_kpis(PF.risk_profile(model.source, period), _trend_answers(model), period)


def chart_frame(spark, data_dir, kind: str = "countries", period="2025-1", metric: str = "all"):
    """A report's rows as chart-ready series (stress on the 0..100 scale, short labels, sizes)."""
    builders = {
        "trend": lambda: trend(spark, data_dir, period),
        "countries": lambda: country_alerts(spark, data_dir, period),
        "universities": lambda: university_priority(spark, data_dir, period),
        "fields": lambda: field_heatmap(spark, data_dir, period),
        "intervention": lambda: intervention_matrix(spark, data_dir, period),
        "uni_trend": lambda: uni_trend(spark, data_dir, period=period),
        "uni_fields": lambda: uni_fields(spark, data_dir, period=period),
        "uni_students": lambda: uni_students(spark, data_dir, period=period),
    }
    if kind not in builders:
        raise ValueError(f"kind must be one of {sorted(builders)}")
    return R.chart_frame(builders[kind](), kind, metric)


def chart_classes(spark, data_dir, min_country: int = 80, min_university: int = 25):
    """Colour class of every country and institution on the published charts."""
    return R.chart_classes(risk_profile(spark, data_dir, ALL), min_country, min_university)


def reports_from_stored_model(spark, data_dir, model_dir: str | None = None, period: str = "2025-1"):
    """The five dashboard reports, in long form, from a published model alone; without
    ``model_dir``, one is loaded and published first."""
    from cohortlens.plans import stored as ST
    from cohortlens.session import work_dir

    if model_dir is None:
        model_dir = work_dir(spark, "survey-model")
        load_survey_model(spark, data_dir, model_dir)
    return ST.stored_reports(ST.read_published(spark, model_dir), period)


def global_counts(spark, data_dir):
    """Students with assessments, their institutions and their assessments."""
    model = _model(spark, data_dir, materialize=True)
    joined = (
        model.dim_student.select("student_id", "university_id")
        .join(model.dim_university.select("university_id"), "university_id")
        .join(model.source.select("student_id", "survey_number"), "student_id")
    )
    return joined.agg(
        F.countDistinct("student_id").cast("long").alias("students"),
        F.countDistinct("university_id").cast("long").alias("universities"),
        F.count(F.lit(1)).cast("long").alias("assessments"),
    )


def summary_counts(spark, data_dir):
    """Sizes of the student, institution, country, assessment and measure tables."""
    model = _model(spark, data_dir, materialize=True)
    parts = {
        "students": model.row_count("student"),
        "universities": model.row_count("university"),
        "countries": model.row_count("country"),
        "assessments": model.row_count("student_assessment"),
        "metrics": model.row_count("measure"),
    }
    stacked = None
    for name, frame in parts.items():
        f = frame.select(F.lit(name).alias("_name"), "rows")
        stacked = f if stacked is None else stacked.unionByName(f)
    return stacked.agg(*[F.max(F.when(F.col("_name") == n, F.col("rows"))).cast("long").alias(n) for n in parts])


# ---- periods ----------------------------------------------------------------------


def wellbeing_by_period(spark, data_dir):
    """Mean wellbeing per academic period over every answer."""
    return PR.wellbeing_by_period(_accepted(spark, data_dir))


def risk_crosstab(spark, data_dir, cut_mid=15, cut_high=25):
    """Distinct students per academic period and addiction level."""
    return PR.risk_crosstab(_accepted(spark, data_dir), cut_mid, cut_high)


def university_ytd(spark, data_dir, metric="ads_clicked_per_week"):
    """Year-to-date running total of a metric per institution and month."""
    return PR.university_ytd(_accepted(spark, data_dir), metric)


def metric_qtd(spark, data_dir, metric="ads_clicked_per_week"):
    """Quarter-to-date running total of a metric per institution and day."""
    return PR.metric_qtd(_accepted(spark, data_dir), metric)


def metric_mtd(spark, data_dir, metric="ads_clicked_per_week"):
    """Month-to-date running total of a metric per institution and day."""
    return PR.metric_mtd(_accepted(spark, data_dir), metric)


def university_executive_view(spark, data_dir):
    """Per institution and period means of attendance, productivity, wellbeing and addiction, as a named view."""
    accepted = _accepted(spark, data_dir)
    name = PR.register_views(accepted)
    return spark.table(name)


def parametric_report(spark, data_dir, country: str | None = None, year: int | None = None, term: int | None = None, min_attendance=80):
    """Institutions of one country and term; without any of country, year and term, of the
    country with most answers in the latest term."""
    if len({value is None for value in (country, year, term)}) > 1:
        raise ValueError("give country, year and term together, or none of them")
    view = university_executive_view(spark, data_dir)
    if country is None:
        busiest = (
            view.groupBy("country", "period_year", "period_term")
            .agg(F.sum("answers").alias("_n"))
            .orderBy(F.col("period_year").desc(), F.col("period_term").desc(), F.col("_n").desc(), F.col("country"))
            .first()
        )
        if busiest is None:
            return view.select("university", "answers", "attendance", "productivity", "wellbeing", "addiction").limit(0)
        country, year, term = busiest["country"], busiest["period_year"], busiest["period_term"]
    return PR.parametric_report(spark, country, year, term, min_attendance)


# ---- segments ---------------------------------------------------------------------


def risk_quartiles(spark, data_dir):
    """Quartile of every student's priority score over the whole cohort."""
    return SG.risk_quartiles(risk_profile(spark, data_dir, ALL))


def risk_percent_rank(spark, data_dir):
    """Percent rank of every student's priority score over the whole cohort."""
    return SG.risk_percent_rank(risk_profile(spark, data_dir, ALL))


def executive_category(spark, data_dir, addiction_cut=25, stress_cut=7, wellbeing_cut=45):
    """Executive risk category per student with quartile and percent rank."""
    return SG.executive_category(risk_profile(spark, data_dir, ALL), addiction_cut, stress_cut, wellbeing_cut)


def newcomer_ranks(spark, data_dir, cutoff: str = "2023-01-01"):
    """Quartile and rank of students whose first answer came from ``cutoff`` on, among the scores
    of all earlier students, which are kept as sketches."""
    from cohortlens.plans.newcomers import ranked_by_sketches, score_sketches
    from cohortlens.session import work_dir

    first = _accepted(spark, data_dir).groupBy("student_id").agg(F.min("reception_date").alias("first"))
    profile = risk_profile(spark, data_dir, ALL).join(first, "student_id")
    new = F.col("first") >= F.lit(cutoff).cast("date")
    path = work_dir(spark, "score-sketches")
    score_sketches(profile.where(~new)).write.parquet(path)
    return ranked_by_sketches(spark.read.parquet(path), profile.where(new))


def approx_score_quantiles(spark, data_dir):
    """Approximate priority-score quartiles and 90th percentile per country."""
    return SG.approx_score_quantiles(risk_profile(spark, data_dir, ALL))


# ---- dropout scoring ---------------------------------------------------------------


def dropout_features(spark, data_dir, university_id: int | None = None):
    """Dropout model input per student: latest answer, eight metrics, country indicators."""
    return S.dropout_features(_model(spark, data_dir), university_id)


def feature_row(spark, data_dir):
    """The fixed 14-column numeric model input per student."""
    return S.encode_features(dropout_features(spark, data_dir))


def _scored(spark, data_dir, coefficients=None):
    return S.score_students(dropout_features(spark, data_dir), coefficients)


def dropout_scores(spark, data_dir, coefficients=None):
    """Dropout probability, level and recommendation for every student."""
    return S.dropout_scores(_scored(spark, data_dir, coefficients))


def risk_top(spark, data_dir, university_id: int | None = None, limit: int = 10):
    """Highest dropout-risk students, of one institution or all."""
    return S.risk_top(_scored(spark, data_dir), university_id, limit)


def risk_mixed(spark, data_dir, university_id: int | None = None, limit: int = 10):
    """Up to four high, three medium and three low risk students, in ranking order."""
    return S.risk_mixed(_scored(spark, data_dir), university_id, limit)


def risk_mixed_by_institution(spark, data_dir, limit: int = 10):
    """Quota-mixed dropout list (4 high, 3 medium, 3 low) of every institution at once."""
    return S.risk_mixed_by_institution(_scored(spark, data_dir), limit)


def risk_counts(spark, data_dir):
    """Students evaluated and per risk level, for every institution."""
    return S.risk_counts(_scored(spark, data_dir))


def threshold_sweep(spark, data_dir, thresholds=(0.35, 0.5)):
    """Students a dropout alert would flag at each candidate cut-off."""
    return S.threshold_sweep(_scored(spark, data_dir), thresholds)


def fit_dropout(spark, data_dir, model_path: str | None = None):
    """Fit the logistic model on observed outcomes; the fitted pipeline is saved for scoring."""
    from cohortlens.session import work_dir, write_once

    # Fitting goes over the rows more than once.
    rows = write_once(feature_row(spark, data_dir), "features")
    fitted = S.fit_dropout(rows, Inputs(spark, data_dir).outcomes, model_path or work_dir(spark, "dropout-model"))
    return S.coefficient_rows(spark, fitted)


def saved_model_scores(spark, data_dir, model_path: str | None = None):
    """Dropout scores of every student from a fitted and saved model; without ``model_path``,
    one is fitted and saved first."""
    from cohortlens.session import work_dir, write_once

    features = dropout_features(spark, data_dir)
    if model_path is None:
        model_path = work_dir(spark, "dropout-model")
        features = write_once(features, "features")
        S.fit_dropout(S.encode_features(features), Inputs(spark, data_dir).outcomes, model_path)
    return S.dropout_scores(S.score_with_saved_model(features, model_path))


def dropout_model_evaluation(spark, data_dir, model_path: str | None = None, thresholds=(0.35, 0.5)):
    """AUC, recall and precision of the dropout model on held-out students at each cut-off."""
    from pyspark.ml import PipelineModel

    from cohortlens.session import write_once

    rows = write_once(feature_row(spark, data_dir), "features")
    outcomes = Inputs(spark, data_dir).outcomes
    if model_path:
        fitted = S.FittedDropoutModel(PipelineModel.load(model_path), {})
    else:
        fitted = S.fit_dropout(rows, outcomes)
    return S.evaluate_dropout(fitted, rows, outcomes, thresholds)


# ---- jobs ----------------------------------------------------------------------------


def load_survey_model(spark, data_dir, target: str | None = None, mode: str = "refuse"):
    """Load the model into ``target`` (a new folder under the checkpoint dir when not given)."""
    from cohortlens.plans import jobs as J
    from cohortlens.session import work_dir

    return J.load_survey_model(_model(spark, data_dir, materialize=True), target or work_dir(spark, "survey-model"), mode)


def export_model_files(spark, data_dir, folder: str | None = None):
    """Write the 17 model tables as one folder each, replacing an earlier export; returns rows written."""
    from cohortlens.plans import jobs as J
    from cohortlens.session import work_dir

    return J.export_model_files(_model(spark, data_dir, materialize=True), folder or work_dir(spark, "model-export"))


def post_load_validation(spark, data_dir, target: str | None = None):
    """Validate a published model against the inputs; without ``target``, load one first."""
    from cohortlens.plans import jobs as J
    from cohortlens.session import work_dir

    model = _model(spark, data_dir, materialize=True)
    if target is None:
        target = work_dir(spark, "survey-model")
        J.load_survey_model(model, target, "refuse")
    return J.post_load_validation(model, target)


def wide_panel_rebuild(spark, data_dir):
    """The wide one-row-per-answer table rebuilt from the model tables."""
    from cohortlens.plans import jobs as J

    return J.wide_panel_rebuild(_model(spark, data_dir, materialize=True).tables())


def batch_report_summary(spark, data_dir, out_dir: str | None = None):
    """The five fixed reports on every student's latest answer, written as tables plus a JSON summary of their headlines."""
    from cohortlens.plans import jobs as J
    from cohortlens.session import work_dir

    return J.batch_report_summary(_accepted(spark, data_dir), out_dir or work_dir(spark, "batch-reports"))


def dashboard_summary(spark, data_dir):
    """Home dashboard: model sizes, latest means, deltas and eight priority institutions."""
    from cohortlens.plans import jobs as J

    return J.dashboard_summary(_model(spark, data_dir, materialize=True))


def dashboard_report(spark, data_dir, kind="countries", period="2025-1", risk=ALL, zone="all", limit=12,
                     university_id=None, university_text=None):
    """Rows of the chosen report kind (its headline is on the library's DashboardReport)."""
    from cohortlens.plans import jobs as J

    return J.dashboard_report(_model(spark, data_dir), kind, period, risk, zone, limit, university_id, university_text).rows


def university_dropout_ranking(spark, data_dir, text: str = "Universi", view: str = "top", limit: int = 10):
    """Dropout list of the institution a typed name resolves to; unknown names are an error."""
    from cohortlens.plans import jobs as J

    return J.university_dropout_ranking(_model(spark, data_dir), text, view, limit).rows


def account_append(spark, data_dir, cutoff: str = "2025-01-01 00:00:00"):
    """Accounts created after a cutoff appended with the next free user ids."""
    from cohortlens.plans import jobs as J

    return J.account_append(Inputs(spark, data_dir).accounts, cutoff)


def user_directory(spark, data_dir, n: int = 3):
    """All administrators and the first students with institution, country and latest field."""
    from cohortlens.plans import jobs as J

    return J.user_directory(_model(spark, data_dir), n)


def account_profiles(spark, data_dir, email: str | None = None):
    """Portal profile of every account, or of the one with this e-mail, without credentials."""
    from cohortlens.plans import jobs as J

    return J.account_profiles(_model(spark, data_dir), email)


# ---- follow-up -----------------------------------------------------------------------


def alert_history(spark, data_dir):
    """How often each student was on alert, and whether the alert is new, lasting or over."""
    return FU.alert_history(_accepted(spark, data_dir))


def alert_rule_outcomes(spark, data_dir):
    """Observed dropout rate of students who met each alert condition and of those who didn't."""
    return FU.alert_rule_outcomes(_accepted(spark, data_dir), Inputs(spark, data_dir).outcomes)


def institution_dashboards(spark, data_dir):
    """Every institution's own dashboard, all institutions at once."""
    return FU.institution_dashboards(_accepted(spark, data_dir))


def student_action_plan(spark, data_dir, out_dir: str | None = None):
    """Next action and dropout follow-up for every student, written with a folder for each
    institution (to ``out_dir``, or a new folder under the shared work folder)."""
    from cohortlens.session import work_dir

    plan = FU.student_action_plan(risk_profile(spark, data_dir, ALL), dropout_scores(spark, data_dir))
    return FU.write_action_plan(plan, _model(spark, data_dir).university_lookup, out_dir or work_dir(spark, "action-plan"))


def metric_correlations(spark, data_dir):
    """Correlation of every pair of survey metrics, to find habits tied to stress or addiction."""
    from cohortlens.plans.correlations import metric_correlations

    return metric_correlations(_accepted(spark, data_dir))


# ---- streaming -----------------------------------------------------------------------
