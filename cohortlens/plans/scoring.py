"""Dropout risk: feature table, 14-column model input, logistic scoring of every
student in one pass, ranked and quota lists, level counts, cut-off sweep, and
fitting/evaluating the model with pyspark.ml.

Scoring is a native expression (``1 / (1 + exp(-z))``) evaluated per row batch in
whole-stage codegen; nothing is brought to the driver but the final short lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.rules import HIGH, LOW, MEDIUM, code_value, dropout_level, recommendation
from cohortlens.operators.dedup import keep_latest
from cohortlens.plans.model import SurveyModel
from cohortlens.sources.schemas import CODE_MAPS

MODEL_METRICS = [
    "internet_access_hours",
    "academic_motivation",
    "education_content_hours",
    "brain_rot_level",
    "attention_span_minutes",
    "study_hours_per_week",
    "class_attendance_rate",
    "family_income_level",
]

NUMERIC_FEATURES = [
    "poverty_rate_percent",
    "internet_infrastructure_index",
    "age",
    "internet_access_hours",
    "academic_motivation",
    "education_content_hours",
    "brain_rot_level",
    "attention_span_minutes",
    "study_hours_per_week",
    "class_attendance_rate",
]
DUMMY_FEATURES = [
    "development_level_name_underdeveloped",
    "urban_rural_urban",
    "family_income_level_low",
    "family_income_level_middle",
]
FEATURES = NUMERIC_FEATURES + DUMMY_FEATURES

# Default logistic coefficients used when no fitted model is given.
DEFAULT_COEFFICIENTS: dict[str, float] = {
    "intercept": 1.0,
    "poverty_rate_percent": 0.02,
    "internet_infrastructure_index": -0.01,
    "age": 0.03,
    "internet_access_hours": 0.05,
    "academic_motivation": -0.25,
    "education_content_hours": -0.1,
    "brain_rot_level": 0.03,
    "attention_span_minutes": -0.02,
    "study_hours_per_week": -0.04,
    "class_attendance_rate": -0.01,
    "development_level_name_underdeveloped": 0.4,
    "urban_rural_urban": -0.2,
    "family_income_level_low": 0.5,
    "family_income_level_middle": 0.2,
}

SCORE_COLUMNS = [
    "student_id", "student", "university", "field_of_study", "country", "survey_number",
    "dropout_probability", "dropout_probability_percent", "risk_level", "recommendation",
]


def dropout_features(model: SurveyModel, university_id: int | None = None) -> DataFrame:
    """One row per student: latest assessment, eight measures, country indicators and level.

    The latest assessment and its measures are read from the accepted answers in one
    grouping by student (the measure fact holds exactly these cells), so no join of
    the long fact is needed; coded answers are numbers as in the fact.
    """
    students = model.dim_student
    if university_id is not None:
        students = students.filter(F.col("university_id") == int(university_id))
    cells = [(code_value(m, F.col(m)) if m in CODE_MAPS else F.col(m)).alias(m) for m in MODEL_METRICS]
    answers = model.accepted.select("student_id", "survey_number", "urban_rural", "age", "field_of_study", *cells)
    latest = (
        answers.join(students.select("student_id"), "student_id", "left_semi")
        .groupBy("student_id")
        .agg(F.max(F.struct("survey_number", "urban_rural", "age", "field_of_study", *MODEL_METRICS)).alias("_l"))
        .select("student_id", "_l.*")
    )
    any_metric = F.lit(False)
    for m in MODEL_METRICS:
        any_metric = any_metric | F.col(m).isNotNull()
    countries = model.dim_country.join(
        model.dim_development_level.withColumnRenamed("development_level_id", "development_id"), "development_id", "left"
    ).select("country_id", F.col("country_name").alias("country"), F.col("development_level_name").alias("development_level"))
    indicators = model.dim_country_indicator.select("country_id", "poverty_rate_percent", "internet_infrastructure_index")
    return (
        latest.filter(any_metric)
        .join(students, "student_id")
        .join(model.dim_user.select(F.col("user_id").alias("usuario_id"), "user_name"), "usuario_id", "left")
        .join(model.dim_university.select("university_id", F.col("university_name").alias("university")), "university_id", "left")
        .join(countries, "country_id", "left")
        .join(indicators, "country_id", "left")
        .select(
            "student_id", "user_name", "university_id", "university", "field_of_study", "country", "development_level",
            "poverty_rate_percent", "internet_infrastructure_index",
            F.col("survey_number").cast("int"), "urban_rural", F.col("age").cast("int"),
            *MODEL_METRICS,
        )
    )


def encode_features(features: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The fixed 14-column numeric model input (base levels: Developed, Rural, High income)."""
    required = NUMERIC_FEATURES + ["family_income_level"]
    complete = features
    for c in required:
        complete = complete.filter(F.col(c).isNotNull())
    income = F.col("family_income_level")
    dummies = {
        "development_level_name_underdeveloped": F.when(F.col("development_level") == "Underdeveloped", 1.0).otherwise(0.0),
        "urban_rural_urban": F.when(F.col("urban_rural") == "Urban", 1.0).otherwise(0.0),
        "family_income_level_low": F.when(income <= 1, 1.0).otherwise(0.0),
        "family_income_level_middle": F.when((income > 1) & (income <= 2), 1.0).otherwise(0.0),
    }
    return complete.select(
        "student_id",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[expr.alias(name) for name, expr in dummies.items()],
        *keep,
    )


def logistic_probability(coefficients: dict[str, float]):
    z = F.lit(float(coefficients.get("intercept", 0.0)))
    for name in FEATURES:
        z = z + F.lit(float(coefficients.get(name, 0.0))) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


KEPT = ["user_name", "university_id", "university", "field_of_study", "country", "survey_number"]


def score_students(features: DataFrame, coefficients: dict[str, float] | None = None) -> DataFrame:
    """Probability, level and recommendation for every encodable student (keeps university_id and p)."""
    p = logistic_probability(coefficients or DEFAULT_COEFFICIENTS)
    return _graded(encode_features(features, KEPT).withColumn("_p", p))


def score_with_saved_model(features: DataFrame, model_path: str) -> DataFrame:
    """The same columns, with the probabilities of a pipeline that ``fit_dropout`` saved."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    rows = PipelineModel.load(model_path).transform(encode_features(features, KEPT))
    return _graded(rows.withColumn("_p", vector_to_array("probability").getItem(1)))


def _graded(scored: DataFrame) -> DataFrame:
    """Rounded probabilities, risk level and recommendation from the probability ``_p``."""
    return scored.select(
        "student_id",
        F.col("user_name").alias("student"),
        "university_id",
        "university",
        "field_of_study",
        "country",
        "survey_number",
        F.col("_p").alias("p"),
        F.round(F.col("_p"), 4).alias("dropout_probability"),
        F.round(F.col("_p") * 100, 2).alias("dropout_probability_percent"),
        dropout_level(F.col("_p")).alias("risk_level"),
    ).withColumn("recommendation", recommendation(F.col("risk_level")))


def dropout_scores(scored: DataFrame) -> DataFrame:
    return scored.select(*SCORE_COLUMNS)


def _restrict(scored: DataFrame, university_id: int | None) -> DataFrame:
    return scored if university_id is None else scored.filter(F.col("university_id") == int(university_id))


def _ranking():
    return [F.col("dropout_probability").desc(), F.col("student_id").asc()]


def risk_top(scored: DataFrame, university_id: int | None = None, limit: int = 10) -> DataFrame:
    if not 1 <= limit <= 100:
        raise ValueError("limit must be within 1..100")
    return _restrict(scored, university_id).orderBy(*_ranking()).limit(limit).select(*SCORE_COLUMNS)


QUOTAS = {HIGH: 4, MEDIUM: 3, LOW: 3}


def risk_mixed(scored: DataFrame, university_id: int | None = None, limit: int = 10, quotas: dict | None = None) -> DataFrame:
    """Up to 4 Alto, 3 Medio and 3 Bajo students in ranking order, then the first ``limit``."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must be within 1..100")
    quotas = quotas or QUOTAS
    biggest = max(quotas.values())
    rn = F.row_number().over(Window.partitionBy("risk_level").orderBy(*_ranking()))
    quota = None
    for level, q in quotas.items():
        quota = F.when(F.col("risk_level") == level, q) if quota is None else quota.when(F.col("risk_level") == level, q)
    # The literal bound lets Spark cut each level to its top rows before the shuffle.
    taken = (
        _restrict(scored, university_id)
        .withColumn("_rn", rn)
        .filter(F.col("_rn") <= biggest)
        .filter(F.col("_rn") <= quota.otherwise(0))
    )
    return taken.orderBy(*_ranking()).limit(limit).select(*SCORE_COLUMNS)


def risk_mixed_by_institution(scored: DataFrame, limit: int = 10, quotas: dict | None = None) -> DataFrame:
    """The quota-mixed list of every institution at once: per institution up to 4 Alto,
    3 Medio and 3 Bajo students in ranking order, then its first ``limit``.

    Both windows are cut by literal bounds, so Spark keeps only the top rows of each
    (institution, level) per map task before shuffling; an institution holding a large
    share of all students is reduced early.
    """
    if not 1 <= limit <= 100:
        raise ValueError("limit must be within 1..100")
    quotas = quotas or QUOTAS
    quota = None
    for level, q in quotas.items():
        quota = F.when(F.col("risk_level") == level, q) if quota is None else quota.when(F.col("risk_level") == level, q)
    per_level = F.row_number().over(Window.partitionBy("university_id", "risk_level").orderBy(*_ranking()))
    taken = (
        scored.withColumn("_rn", per_level)
        .filter(F.col("_rn") <= max(quotas.values()))
        .filter(F.col("_rn") <= quota.otherwise(0))
    )
    rank = F.row_number().over(Window.partitionBy("university_id").orderBy(*_ranking()))
    return (
        taken.withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .select("university_id", F.col("rank").cast("int"), *SCORE_COLUMNS)
    )


def risk_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("university_id", "university").agg(
        F.count(F.lit(1)).cast("long").alias("students_evaluated"),
        F.sum(F.when(F.col("risk_level") == HIGH, 1).otherwise(0)).cast("long").alias("alto"),
        F.sum(F.when(F.col("risk_level") == MEDIUM, 1).otherwise(0)).cast("long").alias("medio"),
        F.sum(F.when(F.col("risk_level") == LOW, 1).otherwise(0)).cast("long").alias("bajo"),
    )


def threshold_sweep(scored: DataFrame, thresholds=(0.35, 0.5)) -> DataFrame:
    thresholds = [float(t) for t in thresholds]
    agg = scored.agg(
        F.count(F.lit(1)).cast("long").alias("evaluated"),
        *[F.sum(F.when(F.col("p") >= t, 1).otherwise(0)).cast("long").alias(f"t{i}") for i, t in enumerate(thresholds)],
    )
    rows = agg.select(
        "evaluated",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"t{i}").alias("flagged")) for i, t in enumerate(thresholds)])
        ).alias("_t"),
    )
    return rows.select(
        F.col("_t.threshold").alias("threshold"),
        F.coalesce(F.col("_t.flagged"), F.lit(0)).cast("long").alias("flagged"),
        "evaluated",
        F.when(F.col("evaluated") > 0, F.coalesce(F.col("_t.flagged"), F.lit(0)) / F.col("evaluated")).alias("share"),
    )


# ---- fitting and evaluation ------------------------------------------------


def outcome_labels(outcomes: DataFrame) -> DataFrame:
    """Label per student: dropped_out of the latest recorded outcome (copies once)."""
    return keep_latest(
        outcomes.select("student_id", "recorded_on", "dropped_out", "observed_period"),
        ["student_id"],
        ["recorded_on"],
    ).select("student_id", F.col("dropped_out").cast("double").alias("label"))


def holdout_flag(student_id) -> F.Column:
    """Deterministic split: student_id divisible by 5 is held out."""
    return (student_id % 5) == 0


@dataclass
class FittedDropoutModel:
    pipeline_model: object
    coefficients: dict[str, float]


def fit_dropout(feature_rows: DataFrame, outcomes: DataFrame, model_path: str | None = None, reg_param: float = 0.0) -> FittedDropoutModel:
    """Fit a logistic regression of the outcome on the 14 features (training split)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    labelled = feature_rows.join(outcome_labels(outcomes), "student_id")
    train = labelled.filter(~holdout_flag(F.col("student_id")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=reg_param),
        ]
    )
    fitted = pipeline.fit(train)
    lr = fitted.stages[-1]
    coefficients = {"intercept": float(lr.intercept)}
    coefficients.update({name: float(v) for name, v in zip(FEATURES, lr.coefficients.toArray())})
    if model_path:
        fitted.write().overwrite().save(model_path)
    return FittedDropoutModel(fitted, coefficients)


def coefficient_rows(spark, fitted: FittedDropoutModel) -> DataFrame:
    rows = [(name, fitted.coefficients[name]) for name in FEATURES + ["intercept"]]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def evaluate_dropout(fitted: FittedDropoutModel, feature_rows: DataFrame, outcomes: DataFrame, thresholds=(0.35, 0.5)) -> DataFrame:
    """AUC, recall and precision of the model on the held-out students."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    test = feature_rows.join(outcome_labels(outcomes), "student_id").filter(holdout_flag(F.col("student_id")))
    scored = fitted.pipeline_model.transform(test).withColumn("p", vector_to_array("probability").getItem(1))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC").evaluate(scored)
    thresholds = [float(t) for t in thresholds]
    agg = scored.agg(
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.sum(F.col("label")).cast("long").alias("positives"),
        *[F.sum(F.when(F.col("p") >= t, 1).otherwise(0)).alias(f"f{i}") for i, t in enumerate(thresholds)],
        *[F.sum(F.when((F.col("p") >= t) & (F.col("label") == 1), 1).otherwise(0)).alias(f"tp{i}") for i, t in enumerate(thresholds)],
    )
    rows = agg.select(
        "n_test",
        F.coalesce("positives", F.lit(0)).alias("positives"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(t).alias("threshold"), F.col(f"f{i}").alias("flagged"), F.col(f"tp{i}").alias("tp"))
                    for i, t in enumerate(thresholds)
                ]
            )
        ).alias("_t"),
    )
    return rows.select(
        F.col("_t.threshold").alias("threshold"),
        "n_test",
        F.col("positives").cast("long").alias("positives"),
        F.lit(float(auc)).alias("auc"),
        F.when(F.col("positives") > 0, F.col("_t.tp") / F.col("positives")).alias("recall"),
        F.when(F.col("_t.flagged") > 0, F.col("_t.tp") / F.col("_t.flagged")).alias("precision"),
    )
