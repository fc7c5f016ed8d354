"""Normalisation of the wide survey sheet into a star model with a long measure fact.

The model holds 17 tables: small dimensions numbered in name order, the student
and account tables, the two student subtypes, a nationality bridge, the
assessment fact (one row per accepted answer) and the measure fact (one row per
non-null metric cell of an accepted answer).

Everything is lazy. The cleaned answers are staged once as a table bucketed by
student (see stage_answers), so dimensions, the baseline and the numbering of the
facts all start from the same written data.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.rules import code_value
from cohortlens.operators.dims import number_distinct
from cohortlens.operators.moves import repartition_wide
from cohortlens.operators.positions import with_global_position
from cohortlens.plans import panel as P
from cohortlens.session import write_once
from cohortlens.sources.schemas import (
    CODE_MAPS,
    INDICATOR_YEAR,
    JOB_ROLES,
    METRIC_NAMES,
    METRICS,
    PANEL_COLUMNS,
    USER_ROLES,
)
from cohortlens.sources.versions import COMPRESSION

# Model table name -> attribute of SurveyModel holding it, in foreign-key order.
MODEL_TABLES: dict[str, str] = {
    "development_level": "dim_development_level",
    "country": "dim_country",
    "country_indicator": "dim_country_indicator",
    "university": "dim_university",
    "device_type": "dim_device",
    "academic_period": "dim_period",
    "field_of_study": "dim_field",
    "metric_definition": "metric_catalog",
    "user": "dim_user",
    "student": "dim_student",
    "adult_student": "sub_adult",
    "minor_student": "sub_minor",
    "nationality": "dim_nationality",
    "student_nationality": "bridge_nationality",
    "employee": "dim_employee",
    "student_assessment": "fact_assessment",
    "measure": "fact_measure",
}
# The deduplicated answers as they stood in the sheet, with the rules each breaks. A stored
# model keeps them, so that later deliveries can be compared with them.
SHEET = "survey_answer"


# Answers that one task sorts while they are staged: some 300 MB in memory.
ANSWERS_PER_BUCKET = 150_000

# Columns whose order numbers the dense assessment ids.
ID_COLUMNS = ["student_id", "survey_number"]


def id_order() -> list:
    return [F.col(c) for c in ID_COLUMNS]


def stage_answers(panel: DataFrame, buckets: int | None = None) -> DataFrame:
    """Clean the sheet once: the deduplicated answers with the names of the rules each
    breaks, written to the shared work folder as a table bucketed (and sorted) by
    student_id, by default into buckets small enough to be sorted in memory. The sheet
    is shuffled once, by student; removing repeated answers and writing keep that layout,
    and so do reads: grouping by student, windows per student and joins on student_id need
    no further shuffle."""
    import uuid

    from cohortlens.session import partitions_for, work_dir

    spark = panel.sparkSession
    n = buckets or partitions_for(panel, ANSWERS_PER_BUCKET)
    name = f"cohortlens_answers_{uuid.uuid4().hex[:12]}"
    (
        P.deduplicated_with_rules(repartition_wide(panel.select(*PANEL_COLUMNS), n, "student_id"))
        .write.bucketBy(n, "student_id")
        .sortBy("student_id", "survey_number")
        .option("path", work_dir(spark, "answers"))
        .option("compression", COMPRESSION)
        .saveAsTable(name)
    )
    return spark.table(name)


def student_offsets(accepted: DataFrame) -> DataFrame:
    """Per student, how many accepted answers come before its first one in id order.

    The prefix sum runs over one row per student (range partitions + offsets), never
    over a single task.
    """
    per_student = accepted.groupBy("student_id").agg(F.count(F.lit(1)).alias("_n"))
    cum = with_global_position(per_student, [F.col("student_id")], name="_end", weight=F.col("_n"))
    return cum.select("student_id", (F.col("_end") - F.col("_n")).alias("_start"))


def number_answers(accepted: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Dense ids 1..N in (student_id, survey_number) order: the student's offset plus the
    answer's rank within the student."""
    offsets = offsets if offsets is not None else student_offsets(accepted)
    within = F.row_number().over(Window.partitionBy("student_id").orderBy("survey_number"))
    return (
        accepted.join(offsets, "student_id")
        .withColumn("assessment_id", (F.col("_start") + within).cast("long"))
        .drop("_start")
    )


def metric_catalog(spark) -> DataFrame:
    """The 32 metrics with ids in catalog order."""
    rows = [(i + 1, name, category, unit) for i, (name, category, unit) in enumerate(METRICS)]
    return spark.createDataFrame(rows, "metric_id int, metric_name string, category string, unit string")


def period_parts(code) -> tuple:
    """period_year and period_term of a 'YYYY-T' code, as smallints."""
    return (
        F.split(code, "-").getItem(0).cast("smallint"),
        F.split(code, "-").getItem(1).cast("smallint"),
    )


def assessment_rows(numbered: DataFrame, devices: DataFrame, periods: DataFrame, fields: DataFrame) -> DataFrame:
    """The assessment fact of answers with an assessment_id. ``periods`` has the sheet's
    academic_period code or the year and term that make it up."""
    if "academic_period" not in periods.columns:
        periods = periods.withColumn("academic_period", F.concat_ws("-", "period_year", "period_term"))
    return (
        numbered.join(devices.withColumnRenamed("device_name", "device_access"), "device_access", "left")
        .join(periods.select("academic_period", "start_date", "end_date", "academic_period_id"), ["academic_period", "start_date", "end_date"], "left")
        .join(fields, "field_of_study", "left")
        .select(
            F.col("assessment_id").cast("long"),
            F.col("survey_number").cast("smallint"),
            "urban_rural",
            "education_level",
            "sent_date",
            "reception_date",
            "parents_divorced",
            F.col("age").cast("smallint"),
            "device_type_id",
            "academic_period_id",
            "field_of_study_id",
            "student_id",
        )
    )


def measure_rows(numbered: DataFrame) -> DataFrame:
    """Wide -> long: one (metric_id, assessment_id, metric_value) per non-null cell of answers
    with an assessment_id."""
    cells = [
        (code_value(m, F.col(m)) if m in CODE_MAPS else F.col(m).cast("decimal(12,2)")).alias(str(i + 1))
        for i, m in enumerate(METRIC_NAMES)
    ]
    wide = numbered.select(F.col("assessment_id").cast("long"), *cells)
    long = wide.unpivot(["assessment_id"], [str(i + 1) for i in range(len(METRIC_NAMES))], "metric_id", "metric_value")
    return long.filter(F.col("metric_value").isNotNull()).select(F.col("metric_id").cast("int"), "assessment_id", "metric_value")


class SurveyModel:
    """Lazy star model derived from the raw survey sheet, accounts and staff."""

    def __init__(
        self,
        panel: DataFrame,
        accounts: DataFrame | None = None,
        staff: DataFrame | None = None,
        materialize: bool = False,
        staged: DataFrame | None = None,
        offsets: DataFrame | None = None,
    ):
        """``materialize=True`` derives every table from the staged, numbered answers
        and writes the valid accounts once (right for jobs that build many tables); otherwise the dimensions stay lazy over
        the cleaned answers and only the facts need the numbering pass. ``staged`` is
        an already written staging table (see stage_answers) and ``offsets`` the
        students' id offsets (see student_offsets), to reuse."""
        self.materialize = materialize
        self._staged = staged
        self._offsets = offsets
        self.panel = panel
        self.accounts = accounts
        self.staff = staff
        self.spark = panel.sparkSession

    # ---- cleaned answers -------------------------------------------------
    @cached_property
    def staged(self) -> DataFrame:
        """Deduplicated answers with rule names, written once with their id range."""
        return self._staged if self._staged is not None else stage_answers(self.panel)

    @cached_property
    def accepted(self) -> DataFrame:
        if self._staged is not None:
            return P.accepted_from(self._staged)
        return P.accepted_answers(self.panel)

    @cached_property
    def rejected(self) -> DataFrame:
        """Deduplicated answers that break a rule, with the rule names."""
        return P.rejected_from(self.staged)

    @cached_property
    def accepted_with_ids(self) -> DataFrame:
        """Accepted answers numbered 1..N in (student_id, survey_number) order."""
        return number_answers(self.accepted, self._offsets)

    @cached_property
    def base(self) -> DataFrame:
        """The accepted answers with their ids; the fact tables derive from it."""
        return self.accepted_with_ids

    @cached_property
    def source(self) -> DataFrame:
        """Cleaned answers the dimensions are built from: the staged table when there is
        one, else the numbered answers when the model is materialised."""
        if self._staged is not None or not self.materialize:
            return self.accepted
        return self.base

    @cached_property
    def baseline(self) -> DataFrame:
        return P.baseline_full(self.source)

    def assessment_ids(self) -> DataFrame:
        return self.accepted_with_ids.select("student_id", "survey_number", F.col("assessment_id").cast("long"))

    # ---- dimensions ------------------------------------------------------
    @cached_property
    def dim_development_level(self) -> DataFrame:
        names = self.source.select(F.col("development_level").alias("development_level_name")).distinct()
        return number_distinct(names, ["development_level_name"], "development_level_id").select(
            "development_level_id", "development_level_name"
        )

    @cached_property
    def _countries(self) -> DataFrame:
        per_country = self.baseline.groupBy("country").agg(F.min("development_level").alias("_level"))
        return number_distinct(per_country, ["country"], "country_id")

    @cached_property
    def dim_country(self) -> DataFrame:
        levels = self.dim_development_level.withColumnRenamed("development_level_name", "_level")
        return (
            self._countries.join(levels, "_level", "left")
            .select("country_id", F.col("country").alias("country_name"), F.col("development_level_id").alias("development_id"))
        )

    @cached_property
    def dim_country_indicator(self) -> DataFrame:
        first = self.baseline.groupBy("country").agg(
            F.min(
                F.struct(
                    "student_id", "poverty_rate_percent", "internet_infrastructure_index", "average_internet_speed_mbps"
                )
            ).alias("_first")
        )
        return first.join(self._countries.select("country", "country_id"), "country").select(
            F.col("country_id").alias("country_indicator_id"),
            F.lit(INDICATOR_YEAR).cast("smallint").alias("indicator_year"),
            F.col("_first.poverty_rate_percent").alias("poverty_rate_percent"),
            F.col("_first.internet_infrastructure_index").alias("internet_infrastructure_index"),
            F.col("_first.average_internet_speed_mbps").alias("average_internet_speed_mbs"),
            "country_id",
        )

    @cached_property
    def _universities(self) -> DataFrame:
        pairs = self.baseline.select("country", "university").distinct()
        return number_distinct(pairs, ["country", "university"], "university_id")

    @cached_property
    def dim_university(self) -> DataFrame:
        return self._universities.join(self._countries.select("country", "country_id"), "country").select(
            "university_id",
            F.col("university").alias("university_name"),
            F.lit(None).cast("string").alias("university_type"),
            "country_id",
        )

    @cached_property
    def university_lookup(self) -> DataFrame:
        """university_id with its (country, university) natural key."""
        return self._universities.select("university_id", "country", "university")

    @cached_property
    def dim_device(self) -> DataFrame:
        names = self.source.select(F.col("device_access").alias("device_name")).distinct()
        return number_distinct(names, ["device_name"], "device_type_id").select("device_type_id", "device_name")

    @cached_property
    def dim_field(self) -> DataFrame:
        names = self.source.select("field_of_study").distinct()
        return number_distinct(names, ["field_of_study"], "field_of_study_id").select("field_of_study_id", "field_of_study")

    @cached_property
    def _periods(self) -> DataFrame:
        codes = self.source.select("academic_period", "start_date", "end_date").distinct()
        year, term = period_parts(F.col("academic_period"))
        codes = codes.withColumns({"period_year": year, "period_term": term})
        return number_distinct(
            codes, ["period_year", "period_term", "academic_period", "start_date", "end_date"], "academic_period_id"
        )

    @cached_property
    def dim_period(self) -> DataFrame:
        return self._periods.select("academic_period_id", "start_date", "period_year", "period_term", "end_date")

    @cached_property
    def dim_nationality(self) -> DataFrame:
        names = self.baseline.select(F.col("nationality").alias("nacionality_name")).distinct()
        return number_distinct(names, ["nacionality_name"], "nacionality_id").select("nacionality_id", "nacionality_name")

    @cached_property
    def bridge_nationality(self) -> DataFrame:
        nat = self.dim_nationality.withColumnRenamed("nacionality_name", "nationality")
        return self.baseline.join(nat, "nationality").select("nacionality_id", "student_id").distinct()

    @cached_property
    def metric_catalog(self) -> DataFrame:
        return metric_catalog(self.spark)

    # ---- accounts, students, staff --------------------------------------
    def _require(self, name: str) -> DataFrame:
        frame = getattr(self, name)
        if frame is None:
            raise ValueError(f"the model needs the {name} table for this output")
        return frame

    @cached_property
    def users_with_employee(self) -> DataFrame:
        """Valid accounts (known role, email and user_name held by no other account), with employee_id."""
        acc = self._require("accounts").select(
            "user_id", "email", "user_name", "created_at", "role", "employee_id"
        ).distinct()
        shared_email = (
            acc.groupBy("email").agg(F.countDistinct("user_id").alias("_n")).filter("_n > 1").select("email")
        )
        shared_name = (
            acc.groupBy("user_name").agg(F.countDistinct("user_id").alias("_n")).filter("_n > 1").select("user_name")
        )
        users = (
            acc.filter(F.col("role").isin(USER_ROLES))
            .join(shared_email, "email", "left_anti")
            .join(shared_name, "user_name", "left_anti")
            .select(
                "user_id",
                "email",
                "user_name",
                # Whole seconds without passing through the session's time zone.
                F.expr("created_at - make_dt_interval(0, 0, 0, extract(SECOND FROM created_at) % 1)").alias("created_at"),
                F.col("role").alias("user_role"),
                "employee_id",
            )
        )
        # Six tables and their checks start from these accounts.
        return write_once(users, "accounts") if self.materialize else users

    @cached_property
    def dim_user(self) -> DataFrame:
        return self.users_with_employee.drop("employee_id")

    @cached_property
    def dim_student(self) -> DataFrame:
        users = self.dim_user.select("user_id")
        return (
            self.baseline.join(users, "user_id", "left_semi")
            .join(self.university_lookup, ["country", "university"])
            .join(self._countries.select("country", "country_id"), "country")
            .select("student_id", "gender", "university_id", "country_id", F.col("user_id").alias("usuario_id"))
        )

    @cached_property
    def dim_employee(self) -> DataFrame:
        staff = self._require("staff").distinct().filter(F.col("job_role").isin(JOB_ROLES))
        carriers = (
            self.users_with_employee.filter(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("user_id").alias("user_id"))
            .filter("_n = 1")
            .drop("_n")
        )
        return staff.join(carriers, "employee_id").select(
            "employee_id", "first_name", "last_name", "hire_date", "job_role", "user_id"
        )

    def _subtype(self, adult: bool) -> DataFrame:
        cond = F.col("age") >= 18 if adult else F.col("age") < 18
        cols = ["financial_autonomy", "is_employed"] if adult else ["guardian_type", "guardian_consent"]
        id_col = "adult_student_id" if adult else "minor_student_id"
        rows = self.baseline.filter(cond).select("student_id", *cols)
        numbered = with_global_position(rows, [F.col("student_id")], name=id_col)
        return numbered.select(F.col(id_col).cast("int").alias(id_col), *cols, "student_id")

    @cached_property
    def sub_adult(self) -> DataFrame:
        return self._subtype(True)

    @cached_property
    def sub_minor(self) -> DataFrame:
        return self._subtype(False)

    # ---- facts -----------------------------------------------------------
    @cached_property
    def fact_assessment(self) -> DataFrame:
        return assessment_rows(self.accepted_with_ids, self.dim_device, self._periods, self.dim_field)

    @cached_property
    def fact_measure(self) -> DataFrame:
        return measure_rows(self.accepted_with_ids)

    def assessment_metrics(self, metrics) -> DataFrame:
        """(assessment_id, chosen metrics) for every assessment holding at least one of
        them; coded answers as numbers. Same rows as pivoting the measure fact."""
        cols = [(code_value(m, F.col(m)) if m in CODE_MAPS else F.col(m)).alias(m) for m in metrics]
        wide = self.accepted_with_ids.select(F.col("assessment_id").cast("long"), *cols)
        any_value = F.lit(False)
        for m in metrics:
            any_value = any_value | F.col(m).isNotNull()
        return wide.filter(any_value)

    def row_count(self, model_name: str) -> DataFrame:
        """One-row frame with the row count of a model table.

        The two facts are counted from the accepted answers (one assessment per
        answer, one measure per non-null cell), which avoids numbering and unpivoting.
        """
        if model_name == "student_assessment":
            return self.accepted.agg(F.count(F.lit(1)).cast("long").alias("rows"))
        if model_name == "measure":
            return count_non_null_cells(self.accepted).withColumnRenamed("cells", "rows")
        return self.table(model_name).agg(F.count(F.lit(1)).cast("long").alias("rows"))

    def table(self, model_name: str) -> DataFrame:
        return getattr(self, MODEL_TABLES[model_name])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in MODEL_TABLES}


def count_non_null_cells(accepted: DataFrame) -> DataFrame:
    """Number of non-null metric cells of the accepted answers (expected measure rows)."""
    total = F.lit(0).cast("long")
    for m in METRIC_NAMES:
        cell = code_value(m, F.col(m)) if m in CODE_MAPS else F.col(m)
        total = total + F.when(cell.isNotNull(), 1).otherwise(0)
    return accepted.agg(F.sum(total).cast("long").alias("cells"))


# ---- reference SQL (DuckDB) ----

def _sql_base() -> str:
    from cohortlens.plans.panel import ACCEPTED_ANSWERS_SQL

    return ACCEPTED_ANSWERS_SQL + """,
baseline AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY survey_number) AS _b FROM accepted) WHERE _b = 1)"""


_BASE_SQL = _sql_base()

DIM_DEVELOPMENT_LEVEL_SQL = f"""WITH {_BASE_SQL}
SELECT CAST(row_number() OVER (ORDER BY development_level) AS INTEGER) AS development_level_id,
  development_level AS development_level_name FROM (SELECT DISTINCT development_level FROM accepted)"""

DIM_COUNTRY_SQL = f"""WITH {_BASE_SQL},
lv AS (SELECT CAST(row_number() OVER (ORDER BY development_level) AS INTEGER) AS development_level_id, development_level
  FROM (SELECT DISTINCT development_level FROM accepted)),
c AS (SELECT country, min(development_level) AS development_level FROM baseline GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS country_id, country AS country_name,
  lv.development_level_id AS development_id FROM c LEFT JOIN lv USING (development_level)"""

DIM_DEVICE_SQL = f"""WITH {_BASE_SQL}
SELECT CAST(row_number() OVER (ORDER BY device_access) AS INTEGER) AS device_type_id, device_access AS device_name
FROM (SELECT DISTINCT device_access FROM accepted)"""

DIM_FIELD_SQL = f"""WITH {_BASE_SQL}
SELECT CAST(row_number() OVER (ORDER BY field_of_study) AS INTEGER) AS field_of_study_id, field_of_study
FROM (SELECT DISTINCT field_of_study FROM accepted)"""

DIM_NATIONALITY_SQL = f"""WITH {_BASE_SQL}
SELECT CAST(row_number() OVER (ORDER BY nationality) AS INTEGER) AS nacionality_id, nationality AS nacionality_name
FROM (SELECT DISTINCT nationality FROM baseline)"""

DIM_PERIOD_SQL = f"""WITH {_BASE_SQL},
p AS (SELECT DISTINCT academic_period, start_date, end_date,
  CAST(split_part(academic_period, '-', 1) AS SMALLINT) AS period_year,
  CAST(split_part(academic_period, '-', 2) AS SMALLINT) AS period_term FROM accepted)
SELECT CAST(row_number() OVER (ORDER BY period_year, period_term, academic_period, start_date, end_date) AS INTEGER)
  AS academic_period_id, start_date, period_year, period_term, end_date FROM p"""

DIM_UNIVERSITY_SQL = f"""WITH {_BASE_SQL},
c AS (SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS country_id, country
  FROM (SELECT DISTINCT country FROM baseline))
SELECT CAST(row_number() OVER (ORDER BY u.country, u.university) AS INTEGER) AS university_id,
  u.university AS university_name, CAST(NULL AS VARCHAR) AS university_type, c.country_id
FROM (SELECT DISTINCT country, university FROM baseline) u JOIN c USING (country)"""

ASSESSMENT_IDS_SQL = f"""WITH {_BASE_SQL}
SELECT student_id, survey_number, row_number() OVER (ORDER BY student_id, survey_number) AS assessment_id FROM accepted"""

SUB_ADULT_SQL = f"""WITH {_BASE_SQL}
SELECT CAST(row_number() OVER (ORDER BY student_id) AS INTEGER) AS adult_student_id, financial_autonomy, is_employed,
  student_id FROM baseline WHERE age >= 18"""

SUB_MINOR_SQL = f"""WITH {_BASE_SQL}
SELECT CAST(row_number() OVER (ORDER BY student_id) AS INTEGER) AS minor_student_id, guardian_type, guardian_consent,
  student_id FROM baseline WHERE age < 18"""

DIM_USER_SQL = """
SELECT user_id, email, user_name, CAST(date_trunc('second', created_at) AS TIMESTAMP) AS created_at, role AS user_role
FROM (SELECT DISTINCT user_id, email, user_name, created_at, role FROM accounts)
WHERE role IN ('estudiante', 'administrador')
  AND email NOT IN (SELECT email FROM accounts GROUP BY email HAVING count(DISTINCT user_id) > 1)
  AND user_name NOT IN (SELECT user_name FROM accounts GROUP BY user_name HAVING count(DISTINCT user_id) > 1)"""
