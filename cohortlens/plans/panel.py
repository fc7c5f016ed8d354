"""Cleaning of the wide survey sheet: collapse repeated answers, validate, quarantine.

Every answer is keyed by (student_id, survey_number). Exact copies count once; a
re-entered answer (same key, different content) is resolved in favour of the latest
reception_date (NULL earliest). The survivor is then checked against the domain
rules of the target model; a rejected survivor is never replaced by an older row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rules import code_unknown, code_value
from cohortlens.operators.dedup import keep_first, keep_latest, row_digest
from cohortlens.sources.schemas import (
    CODE_MAPS,
    CODED_METRICS,
    DEVICE_TYPES,
    EDUCATION_LEVELS,
    GENDERS,
    MAX_AGE,
    MAX_UNIVERSITY_NAME,
    MIN_AGE,
    PANEL_COLUMNS,
    SURVEYS_PER_PANEL,
    URBAN_RURAL,
    YES_NO,
)

ANSWER_KEY = ["student_id", "survey_number"]


def _outside(col: Column, allowed: list) -> Column:
    return F.coalesce(~col.isin(allowed), F.lit(True))


def domain_rules() -> list[tuple[str, Column]]:
    """(rule name, violation predicate) for every declared domain rule of an answer."""
    unknown_any = F.lit(False)
    for metric in CODED_METRICS:
        unknown_any = unknown_any | code_unknown(metric, F.col(metric))
    return [
        ("survey_range", F.coalesce(~F.col("survey_number").between(1, SURVEYS_PER_PANEL), F.lit(True))),
        ("age_range", F.coalesce(~F.col("age").between(MIN_AGE, MAX_AGE), F.lit(True))),
        ("reception_missing", F.col("reception_date").isNull()),
        ("date_order", F.coalesce(F.col("reception_date") < F.col("sent_date"), F.lit(False))),
        ("device_domain", _outside(F.col("device_access"), DEVICE_TYPES)),
        ("field_missing", F.col("field_of_study").isNull()),
        ("gender_domain", _outside(F.col("gender"), GENDERS)),
        ("urban_domain", _outside(F.col("urban_rural"), URBAN_RURAL)),
        ("education_domain", _outside(F.col("education_level"), EDUCATION_LEVELS)),
        ("parents_domain", _outside(F.col("parents_divorced"), YES_NO)),
        ("university_length", F.coalesce(F.length("university") > MAX_UNIVERSITY_NAME, F.lit(False))),
        ("unknown_code", unknown_any),
    ]


def any_violation() -> Column:
    expr = F.lit(False)
    for _, pred in domain_rules():
        expr = expr | pred
    return expr


def violated_rules() -> Column:
    """Sorted array of the names of the rules an answer breaks (empty when none)."""
    names = [F.when(pred, F.lit(name)) for name, pred in domain_rules()]
    return F.array_sort(F.array_compact(F.array(*names)))


def deduplicate_answers(panel: DataFrame) -> DataFrame:
    """Exact copies once, then the latest reception_date per (student_id, survey_number)."""
    return keep_latest(panel.select(*PANEL_COLUMNS), ANSWER_KEY, ["reception_date"], columns=PANEL_COLUMNS)


def deduplicated_with_rules(panel: DataFrame) -> DataFrame:
    """Deduplicated answers with the sorted names of the rules each breaks (empty = accepted)."""
    return deduplicate_answers(panel).withColumn("rules", violated_rules())


def accepted_from(checked: DataFrame) -> DataFrame:
    """Accepted answers of a frame made by deduplicated_with_rules."""
    return checked.filter(F.size("rules") == 0).drop("rules")


def rejected_from(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("rules") > 0)


def domain_counts_from(checked: DataFrame) -> DataFrame:
    """Violations per rule from the rule lists, every rule listed (0 when none)."""
    names = [name for name, _ in domain_rules()]
    sums = checked.agg(*[F.sum(F.when(F.array_contains("rules", n), 1).otherwise(0)).alias(n) for n in names])
    stacked = sums.unpivot([], names, "rule", "violations")
    return stacked.select("rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


def accepted_answers(panel: DataFrame) -> DataFrame:
    """Deduplicated answers that pass every domain rule: one row per key, panel columns unchanged."""
    return deduplicate_answers(panel).filter(~any_violation())


def rejected_answers(panel: DataFrame) -> DataFrame:
    """Deduplicated answers that break at least one rule, with the sorted rule names."""
    return (
        deduplicate_answers(panel)
        .withColumn("rules", violated_rules())
        .filter(F.size("rules") > 0)
    )


def violations(panel: DataFrame) -> DataFrame:
    return rejected_answers(panel).select("student_id", "survey_number", "rules")


def domain_counts(panel: DataFrame) -> DataFrame:
    """Violations per rule over the deduplicated answers, every rule listed (0 when none)."""
    rules = domain_rules()
    sums = deduplicate_answers(panel).agg(
        *[F.sum(F.when(pred, 1).otherwise(0)).alias(name) for name, pred in rules]
    )
    stacked = sums.unpivot([], [name for name, _ in rules], "rule", "violations")
    return stacked.select("rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


def panel_conflicts(panel: DataFrame) -> DataFrame:
    """Keys entered more than once with different contents, for review before loading.

    Contents are told apart by 128-bit digests, so that the wide rows needn't be shuffled."""
    rows = panel.select(*ANSWER_KEY, "reception_date", *row_digest(PANEL_COLUMNS))
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy(*ANSWER_KEY)
        .agg(
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("n_distinct"),
            F.min("reception_date").alias("first_reception"),
            F.max("reception_date").alias("last_reception"),
        )
        .filter(F.col("n_distinct") >= 2)
    )


BASELINE_COLUMNS = [
    "student_id", "survey_number", "gender", "country", "university", "nationality", "user_id",
    "development_level", "age",
]
BASELINE_EXTRA = [
    "poverty_rate_percent", "internet_infrastructure_index", "average_internet_speed_mbps",
    "financial_autonomy", "is_employed", "guardian_type", "guardian_consent",
]


def baseline_full(accepted: DataFrame) -> DataFrame:
    """First accepted answer per student (lowest survey_number), with the student-level attributes."""
    return keep_first(accepted, ["student_id"], ["survey_number"], columns=BASELINE_COLUMNS + BASELINE_EXTRA)


def baseline_rows(accepted: DataFrame) -> DataFrame:
    return baseline_full(accepted).select(*BASELINE_COLUMNS)


def encode_codes(panel: DataFrame) -> DataFrame:
    """Numeric codes of the four coded answers; answers with an unknown code are left out."""
    return encode_codes_from(deduplicate_answers(panel))


def encode_codes_from(dedup: DataFrame) -> DataFrame:
    unknown = F.lit(False)
    for m in CODED_METRICS:
        unknown = unknown | code_unknown(m, F.col(m))
    return dedup.filter(~unknown).select(
        *ANSWER_KEY, *[code_value(m, F.col(m)).alias(m) for m in CODED_METRICS]
    )


def code_quarantine(panel: DataFrame) -> DataFrame:
    """Every (answer, coded metric) whose trimmed value matches no code, with the raw value."""
    return code_quarantine_from(deduplicate_answers(panel))


def code_quarantine_from(dedup: DataFrame) -> DataFrame:
    dedup = dedup.select(*ANSWER_KEY, *CODED_METRICS)
    long = dedup.unpivot(ANSWER_KEY, CODED_METRICS, "metric_name", "raw_value")
    unknown = None
    for m in CODED_METRICS:
        cond = F.col("metric_name") == m
        test = code_unknown(m, F.col("raw_value"))
        unknown = F.when(cond, test) if unknown is None else unknown.when(cond, test)
    return long.filter(unknown.otherwise(F.lit(False)))


def coded_as_numbers(df: DataFrame) -> DataFrame:
    """Replace the four coded text columns by their numeric codes (NULL when unknown)."""
    return df.withColumns({m: code_value(m, F.col(m)) for m in CODE_MAPS})


# ---- reference SQL (DuckDB), used by the tests as an independent statement of the rules ----

def sql_mean_2dp(col: str) -> str:
    """DuckDB: exact mean of a non-negative decimal column, rounded half up to 2 digits."""
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL ELSE CAST(CAST((2 * CAST(sum({col}) * 100 AS HUGEINT) + count({col})) "
        f"// (2 * count({col})) AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) END"
    )


def sql_pct_2dp(part: str, whole: str) -> str:
    """DuckDB: 100 * part / whole rounded half up to 2 digits (non-negative counts)."""
    return (
        f"CASE WHEN {whole} = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * CAST({part} AS HUGEINT) + {whole}) "
        f"// (2 * {whole}) AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) END"
    )


# Ties on reception_date between different rows of one key are broken by the other
# columns in sheet order (largest first, NULL smallest), as the Spark job does.
_TIE_BREAK_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c in PANEL_COLUMNS if c not in ("student_id", "survey_number", "reception_date")
)

DEDUPLICATED_ANSWERS_SQL = f"""
dedup AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY student_id, survey_number ORDER BY reception_date DESC NULLS LAST, {_TIE_BREAK_SQL}) AS _rn
    FROM (SELECT DISTINCT * FROM survey_panel)
  ) WHERE _rn = 1
)"""

ACCEPTED_RULES_SQL = """
  survey_number BETWEEN 1 AND 6 AND age BETWEEN 16 AND 25 AND reception_date IS NOT NULL
  AND reception_date >= sent_date AND device_access IN ('Smartphone', 'Laptop', 'PC')
  AND field_of_study IS NOT NULL AND gender IN ('Female', 'Male', 'Other')
  AND urban_rural IN ('Urban', 'Rural') AND education_level IN ('Undergraduate', 'Postgraduate')
  AND parents_divorced IN ('Yes', 'No') AND length(university) <= 200
  AND (family_income_level IS NULL OR trim(family_income_level) IN ('LOW', 'MIDDLE', 'HIGH'))
  AND (late_night_usage IS NULL OR trim(late_night_usage) IN ('Never', 'Sometimes', 'Often', 'Always'))
  AND (cyberbullying_exposure IS NULL OR trim(cyberbullying_exposure) IN ('No', 'Yes'))
  AND (adult_content_exposure IS NULL OR trim(adult_content_exposure) IN ('No', 'Yes'))"""

ACCEPTED_ANSWERS_SQL = DEDUPLICATED_ANSWERS_SQL + f""",
accepted AS (SELECT * FROM dedup WHERE {ACCEPTED_RULES_SQL})"""

PANEL_SCAN_SQL = f"WITH {ACCEPTED_ANSWERS_SQL}\nSELECT * FROM accepted"

BASELINE_ROWS_SQL = f"""WITH {ACCEPTED_ANSWERS_SQL}
SELECT student_id, survey_number, gender, country, university, nationality, user_id, development_level, age
FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY survey_number) AS _rn FROM accepted)
WHERE _rn = 1"""

PANEL_CONFLICTS_SQL = """
SELECT student_id, survey_number, sum(_copies) AS n_rows, count(*) AS n_distinct,
       min(reception_date) AS first_reception, max(reception_date) AS last_reception
FROM (SELECT *, count(*) AS _copies FROM survey_panel GROUP BY ALL)
GROUP BY student_id, survey_number
HAVING count(*) >= 2"""

_CODE_CASES = {
    "family_income_level": "WHEN 'LOW' THEN 1 WHEN 'MIDDLE' THEN 2 WHEN 'HIGH' THEN 3",
    "late_night_usage": "WHEN 'Never' THEN 0 WHEN 'Sometimes' THEN 1 WHEN 'Often' THEN 2 WHEN 'Always' THEN 3",
    "cyberbullying_exposure": "WHEN 'No' THEN 0 WHEN 'Yes' THEN 1",
    "adult_content_exposure": "WHEN 'No' THEN 0 WHEN 'Yes' THEN 1",
}

ENCODE_CODES_SQL = f"""WITH {DEDUPLICATED_ANSWERS_SQL}
SELECT student_id, survey_number,
""" + ",\n".join(
    f"  CAST(CASE trim({m}) {cases} END AS DECIMAL(12,2)) AS {m}" for m, cases in _CODE_CASES.items()
) + """
FROM dedup
WHERE (family_income_level IS NULL OR trim(family_income_level) IN ('LOW', 'MIDDLE', 'HIGH'))
  AND (late_night_usage IS NULL OR trim(late_night_usage) IN ('Never', 'Sometimes', 'Often', 'Always'))
  AND (cyberbullying_exposure IS NULL OR trim(cyberbullying_exposure) IN ('No', 'Yes'))
  AND (adult_content_exposure IS NULL OR trim(adult_content_exposure) IN ('No', 'Yes'))"""

CODE_QUARANTINE_SQL = f"""WITH {DEDUPLICATED_ANSWERS_SQL}
SELECT student_id, survey_number, 'family_income_level' AS metric_name, family_income_level AS raw_value FROM dedup
  WHERE family_income_level IS NOT NULL AND trim(family_income_level) NOT IN ('LOW', 'MIDDLE', 'HIGH')
UNION ALL SELECT student_id, survey_number, 'late_night_usage', late_night_usage FROM dedup
  WHERE late_night_usage IS NOT NULL AND trim(late_night_usage) NOT IN ('Never', 'Sometimes', 'Often', 'Always')
UNION ALL SELECT student_id, survey_number, 'cyberbullying_exposure', cyberbullying_exposure FROM dedup
  WHERE cyberbullying_exposure IS NOT NULL AND trim(cyberbullying_exposure) NOT IN ('No', 'Yes')
UNION ALL SELECT student_id, survey_number, 'adult_content_exposure', adult_content_exposure FROM dedup
  WHERE adult_content_exposure IS NOT NULL AND trim(adult_content_exposure) NOT IN ('No', 'Yes')"""

_RULES_SQL = [
    ("survey_range", "survey_number IS NULL OR survey_number NOT BETWEEN 1 AND 6"),
    ("age_range", "age IS NULL OR age NOT BETWEEN 16 AND 25"),
    ("reception_missing", "reception_date IS NULL"),
    ("date_order", "reception_date < sent_date"),
    ("device_domain", "device_access IS NULL OR device_access NOT IN ('Smartphone', 'Laptop', 'PC')"),
    ("field_missing", "field_of_study IS NULL"),
    ("gender_domain", "gender IS NULL OR gender NOT IN ('Female', 'Male', 'Other')"),
    ("urban_domain", "urban_rural IS NULL OR urban_rural NOT IN ('Urban', 'Rural')"),
    ("education_domain", "education_level IS NULL OR education_level NOT IN ('Undergraduate', 'Postgraduate')"),
    ("parents_domain", "parents_divorced IS NULL OR parents_divorced NOT IN ('Yes', 'No')"),
    ("university_length", "length(university) > 200"),
    ("unknown_code", "NOT (" + " AND ".join([
        "(family_income_level IS NULL OR trim(family_income_level) IN ('LOW', 'MIDDLE', 'HIGH'))",
        "(late_night_usage IS NULL OR trim(late_night_usage) IN ('Never', 'Sometimes', 'Often', 'Always'))",
        "(cyberbullying_exposure IS NULL OR trim(cyberbullying_exposure) IN ('No', 'Yes'))",
        "(adult_content_exposure IS NULL OR trim(adult_content_exposure) IN ('No', 'Yes'))",
    ]) + ")"),
]

DQ_DOMAINS_SQL = f"WITH {DEDUPLICATED_ANSWERS_SQL}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE coalesce({pred}, false)) AS BIGINT) AS violations FROM dedup"
    for name, pred in _RULES_SQL
)

DQ_VIOLATIONS_SQL = f"""WITH {DEDUPLICATED_ANSWERS_SQL},
tagged AS (SELECT student_id, survey_number, list_sort(list_filter([
""" + ",\n".join(f"    CASE WHEN coalesce({pred}, false) THEN '{name}' END" for name, pred in _RULES_SQL) + """
  ], lambda x: x IS NOT NULL)) AS rules FROM dedup)
SELECT * FROM tagged WHERE len(rules) > 0"""
