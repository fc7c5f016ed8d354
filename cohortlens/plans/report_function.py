"""The report on one country and term as a SQL function, so that a query can join it to a table of
countries and terms instead of being run once for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.periods import EXECUTIVE_VIEW, register_views

REPORT_FUNCTION = "institution_report"

_REPORT_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {REPORT_FUNCTION}(of_country STRING, of_year INT, of_term INT, least_attendance DECIMAL(12,2))
RETURNS TABLE (university STRING, answers BIGINT, attendance DECIMAL(12,2), productivity DECIMAL(12,2), wellbeing DECIMAL(12,2), addiction DECIMAL(12,2))
RETURN SELECT university, answers, attendance, productivity, wellbeing, addiction FROM {EXECUTIVE_VIEW}
WHERE country = of_country AND period_year = of_year AND period_term = of_term AND attendance >= least_attendance
"""

_REPORTS_SQL = f"""
SELECT asked.country, asked.period_year, asked.period_term, report.*
FROM {{asked}} AS asked, LATERAL {REPORT_FUNCTION}(asked.country, asked.period_year, asked.period_term, asked.min_attendance) AS report
"""


def register_report_function(accepted: DataFrame) -> str:
    """Register the function for SQL users of this session; returns its name."""
    register_views(accepted)
    accepted.sparkSession.sql(_REPORT_FUNCTION_SQL)
    return REPORT_FUNCTION


def reports_for(accepted: DataFrame, asked: DataFrame) -> DataFrame:
    """The reports on all rows (country, period_year, period_term, min_attendance) of ``asked``,
    in one plan. A repeated row repeats its report; one without answers has none."""
    register_report_function(accepted)
    return accepted.sparkSession.sql(_REPORTS_SQL, asked=asked.select(
        "country", F.col("period_year").cast("int"), F.col("period_term").cast("int"), F.col("min_attendance").cast("decimal(12,2)")
    ))
