"""Columns of typed names, and reports on a table of countries and terms: the same as one by one.
All institutions and answers are made up."""

from decimal import Decimal

from cohortlens.plans import panel as P
from cohortlens.plans.names import resolve_names
from cohortlens.plans.periods import parametric_report, register_views
from cohortlens.plans.profile import resolve_entity
from cohortlens.plans.report_function import reports_for

from .panel_rows import answer, panel_frame

INSTITUTIONS = [
    (1, "Universidad de Ávila", "B"), (2, "Universidad de Ávila", "A"), (3, "universidad", "A"), (4, "Tech 100%", "A"),
    (5, "Tech_1", "A"), (6, "X", "A"), (7, "Escuela  Norte", "A"), (8, None, "A"),
]
TYPED = ["Universidad de Ávila", "UNIVERSIDAD", "universidad", "ávila", "100%", "%", "_", "x", "X", "h 1", "  ", " ", "de", "Oxford", "universidad de ávila y más"]


def test_a_column_of_names_resolves_like_single_names(spark):
    universities = spark.createDataFrame(INSTITUTIONS, "university_id int, university_name string, country string")
    typed = spark.createDataFrame([(t,) for t in [*TYPED, *TYPED, None, ""]], "text string")
    found = {r.text: tuple(r)[1:] for r in resolve_names(universities, typed).collect()}
    assert found == {text: tuple(resolve_entity(universities, text).first() or (None, None, None)) for text in TYPED}


def test_reports_on_a_table_equal_single_reports(spark):
    rows = [
        answer(n, 1 + n % 2, country=f"C{n % 3}", university=f"U{n % 7}", academic_period=f"2024-{1 + n % 2}", class_attendance_rate=Decimal(60 + n))
        for n in range(40)
    ]
    accepted = P.accepted_answers(panel_frame(spark, rows))
    asked = [(f"C{c}", 2024, term, Decimal("75.50")) for c in range(4) for term in (1, 2)]
    found = reports_for(accepted, spark.createDataFrame(asked, "country string, period_year int, period_term int, min_attendance decimal(12,2)"))
    register_views(accepted)
    single = [(*key[:3], *row) for key in asked for row in parametric_report(spark, *key).collect()]
    assert single and sorted(map(tuple, found.collect())) == sorted(single)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()
