"""Declared keys, uniqueness rules, references and domains as distributed checks.

Each check is a grouping or an anti join that returns counts, so it scales with
the data and never brings rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.dedup import row_digest
from cohortlens.plans.model import SurveyModel, count_non_null_cells
from cohortlens.plans.panel import baseline_full

INPUT_KEYS: list[tuple[str, list[str]]] = [
    ("survey_panel", ["student_id", "survey_number"]),
    ("accounts", ["user_id"]),
    ("staff", ["employee_id"]),
    ("submissions", ["submission_id"]),
    ("dropout_outcomes", ["student_id"]),
]


def check_key(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """rows (distinct), null_keys and repeated_keys of one declared key. Rows are told apart by
    128-bit digests, so that wide rows needn't be shuffled."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = (
        df.select(*keys, *row_digest(df.columns)).distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
    )
    return per_key.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(~F.col("_null") & (F.col("_n") >= 2), 1).otherwise(0)).alias("repeated_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(", ".join(keys)).alias("key_columns"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
    )


def dq_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return dq_keys_for(tables)


def dq_keys_for(tables: dict[str, DataFrame]) -> DataFrame:
    """Key checks of whichever declared inputs are present in ``tables``."""
    out = None
    for table, keys in INPUT_KEYS:
        if table not in tables:
            continue
        part = check_key(tables[table], table, keys)
        out = part if out is None else out.unionByName(part)
    return out


# Table, rule, key columns, and the columns of which a key may have one combination only.
UNIQUE_RULES: list[tuple[str, str, list[str], list[str]]] = [
    ("accounts", "email_unique", ["email"], ["user_id"]),
    ("accounts", "user_name_unique", ["user_name"], ["user_id"]),
    ("survey_panel", "student_account", ["student_id"], ["user_id"]),
    ("survey_panel", "account_student", ["user_id"], ["student_id"]),
    ("survey_panel", "country_level", ["country"], ["development_level"]),
    ("survey_panel", "country_indicators", ["country"], ["poverty_rate_percent", "internet_infrastructure_index", "average_internet_speed_mbps"]),
    ("survey_panel", "period_dates", ["academic_period"], ["start_date", "end_date"]),
    ("survey_panel", "student_attributes", ["student_id"], ["gender", "country", "university", "nationality"]),
]


def dq_unique(panel: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per rule, the number of keys that have more than one combination of values.

    Every table is read once: a row becomes one (rule, key, values) for each of its rules, and a
    key is in order when the smallest and the largest of its values are the same. Each task first
    reduces its rows to one for each key, so a common country or period is no large group. Keys
    and values are compared by 128-bit digests."""
    names = ["key_1", "key_2", "value_1", "value_2"]
    parts = []
    for table, df in (("accounts", accounts), ("survey_panel", panel)):
        of_row = [
            F.struct(F.lit(n).alias("rule"), *[c.alias(name) for c, name in zip(row_digest(keys) + row_digest(values), names)])
            for n, (owner, _, keys, values) in enumerate(UNIQUE_RULES) if owner == table
        ]
        parts.append(df.select(F.inline(F.array(*of_row))))
    ranges = [f(c) for c in names[2:] for f in (F.min, F.max)]
    per_key = parts[0].union(parts[1]).groupBy("rule", "key_1", "key_2").agg(*[r.alias(f"r{i}") for i, r in enumerate(ranges)])
    found = per_key.where("r0 <> r1 OR r2 <> r3").groupBy("rule").agg(F.count("*").alias("violations"))
    rules = panel.sparkSession.createDataFrame([(n, rule) for n, (_, rule, _, _) in enumerate(UNIQUE_RULES)], "n int, name string")
    return rules.join(found, F.col("n") == F.col("rule"), "left").select(
        F.col("name").alias("rule"), F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )


# Reference, the table and column that refer, and the table and column that must hold the value.
REFERENCES: list[tuple[str, str, str, str, str]] = [
    ("panel_user", "survey_panel", "user_id", "accounts", "user_id"),
    ("account_employee", "accounts", "employee_id", "staff", "employee_id"),
    ("submission_student", "submissions", "student_id", "survey_panel", "student_id"),
    ("outcome_student", "dropout_outcomes", "student_id", "survey_panel", "student_id"),
]


def dq_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference, the distinct values without a parent and the rows that carry them (NULL
    refers to nothing).

    Every table is read once: a row tells each of its references which value it refers to or
    holds. Both sides are counted by value, first within each task, and need no join."""
    parts = []
    for name, df in tables.items():
        sides = [
            F.struct(F.lit(n).alias("n"), F.col(column).cast("long").alias("value"), F.lit(refers).alias("refers"))
            for n, (_, child, child_column, parent, parent_column) in enumerate(REFERENCES)
            for owner, column, refers in ((child, child_column, 1), (parent, parent_column, 0)) if owner == name
        ]
        if sides:
            parts.append(df.select(F.inline(F.array(*sides))).where("value IS NOT NULL"))
    by_value = reduce(DataFrame.union, parts).groupBy("n", "value").agg(F.sum("refers").alias("rows"), F.min("refers").alias("orphan"))
    found = by_value.where("orphan = 1").groupBy("n").agg(F.count("*").alias("orphan_values"), F.sum("rows").alias("orphan_rows"))
    names = by_value.sparkSession.createDataFrame([(n, r[0]) for n, r in enumerate(REFERENCES)], "n int, reference string")
    return names.join(found, "n", "left").select(
        "reference", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orphan_values", "orphan_rows")]
    )


def fk_resolution(accepted: DataFrame, accounts: DataFrame, staff: DataFrame) -> DataFrame:
    """Broken references between students, accounts and staff, one row each."""
    base = baseline_full(accepted).select("student_id", "user_id")
    acc = accounts.select("user_id", "employee_id").distinct()
    staff_ids = staff.select("employee_id").distinct()
    students = base.join(acc.select("user_id").distinct(), "user_id", "left_anti").select(
        F.lit("student").alias("source"),
        F.col("student_id").alias("source_id"),
        F.lit("user_id").alias("missing"),
        F.col("user_id").alias("missing_value"),
    )
    accounts_out = (
        acc.filter(F.col("employee_id").isNotNull())
        .join(staff_ids, "employee_id", "left_anti")
        .select(
            F.lit("account").alias("source"),
            F.col("user_id").alias("source_id"),
            F.lit("employee_id").alias("missing"),
            F.col("employee_id").alias("missing_value"),
        )
    )
    carried = acc.filter(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    staff_out = staff_ids.join(carried, "employee_id", "left_anti").select(
        F.lit("staff").alias("source"),
        F.col("employee_id").alias("source_id"),
        F.lit("account").alias("missing"),
        F.lit(None).cast("long").alias("missing_value"),
    )
    return students.unionByName(accounts_out).unionByName(staff_out)


def dq_complete_panel(accepted: DataFrame, surveys: int = 6) -> DataFrame:
    per_student = accepted.groupBy("student_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_student.agg(
        F.count(F.lit(1)).cast("long").alias("students"),
        F.sum(F.when(F.col("_n") == surveys, 1).otherwise(0)).cast("long").alias("complete"),
        F.sum("_n").cast("long").alias("assessments"),
    ).select(
        F.coalesce("students", F.lit(0)).cast("long").alias("students"),
        F.coalesce("complete", F.lit(0)).cast("long").alias("complete"),
        (F.coalesce("students", F.lit(0)) - F.coalesce("complete", F.lit(0))).cast("long").alias("incomplete"),
        F.coalesce("assessments", F.lit(0)).cast("long").alias("assessments"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table in one job, one row per table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def dq_counts(model: SurveyModel) -> DataFrame:
    return table_counts(model.tables())


def expected_measure_cells(model: SurveyModel) -> DataFrame:
    return count_non_null_cells(model.accepted)


# ---- reference SQL (DuckDB) ----

def _accepted_sql() -> str:
    from cohortlens.plans.panel import ACCEPTED_ANSWERS_SQL

    return ACCEPTED_ANSWERS_SQL


DQ_COMPLETE_PANEL_SQL = f"""WITH {_accepted_sql()},
s AS (SELECT student_id, count(*) AS n FROM accepted GROUP BY student_id)
SELECT count(*) AS students, count(*) FILTER (WHERE n = 6) AS complete,
  count(*) - count(*) FILTER (WHERE n = 6) AS incomplete, coalesce(sum(n), 0)::BIGINT AS assessments FROM s"""


def _key_sql(table: str, keys: list[str]) -> str:
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, '{', '.join(keys)}' AS key_columns,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {null}) AS null_keys,
  (SELECT count(*) FROM (SELECT {cols} FROM (SELECT DISTINCT * FROM {table}) WHERE NOT ({null})
     GROUP BY {cols} HAVING count(*) >= 2)) AS repeated_keys"""


DQ_KEYS_SQL = "\nUNION ALL ".join(_key_sql(t, k) for t, k in INPUT_KEYS)


def _fk_sql(name: str, child: str, col: str, parent: str, pcol: str) -> str:
    return f"""SELECT '{name}' AS reference, count(DISTINCT c.{col}) AS orphan_values, count(*) AS orphan_rows
FROM {child} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"""


DQ_FOREIGN_KEYS_SQL = "\nUNION ALL ".join([
    _fk_sql("panel_user", "survey_panel", "user_id", "accounts", "user_id"),
    _fk_sql("account_employee", "accounts", "employee_id", "staff", "employee_id"),
    _fk_sql("submission_student", "submissions", "student_id", "survey_panel", "student_id"),
    _fk_sql("outcome_student", "dropout_outcomes", "student_id", "survey_panel", "student_id"),
])


def _unique_sql(rule: str, table: str, key: list[str], values: list[str]) -> str:
    return f"""SELECT '{rule}' AS rule, count(*) AS violations FROM (
  SELECT {', '.join(key)} FROM (SELECT DISTINCT {', '.join(key + values)} FROM {table})
  GROUP BY {', '.join(key)} HAVING count(*) > 1)"""


DQ_UNIQUE_SQL = "\nUNION ALL ".join([
    _unique_sql("email_unique", "accounts", ["email"], ["user_id"]),
    _unique_sql("user_name_unique", "accounts", ["user_name"], ["user_id"]),
    _unique_sql("student_account", "survey_panel", ["student_id"], ["user_id"]),
    _unique_sql("account_student", "survey_panel", ["user_id"], ["student_id"]),
    _unique_sql("country_level", "survey_panel", ["country"], ["development_level"]),
    _unique_sql("country_indicators", "survey_panel", ["country"],
                ["poverty_rate_percent", "internet_infrastructure_index", "average_internet_speed_mbps"]),
    _unique_sql("period_dates", "survey_panel", ["academic_period"], ["start_date", "end_date"]),
    _unique_sql("student_attributes", "survey_panel", ["student_id"], ["gender", "country", "university", "nationality"]),
])
