"""Business rules as native Column expressions.

Every rule here is a plain Spark expression, so it runs inside whole-stage
codegen and is optimised together with the query that uses it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.sources.schemas import CODE_MAPS

HIGH, MEDIUM, LOW = "Alto", "Medio", "Bajo"

# Alert thresholds and priority-score weights of the dashboard rules.
ADDICTION_ALERT = Decimal("25")
WELLBEING_ALERT = Decimal("45")
ATTENDANCE_ALERT = Decimal("80")
STRESS_ALERT = Decimal("7")
SCORE_WEIGHTS = {
    "addiction": Decimal("1.30"),
    "stress": Decimal("7.00"),
    "wellbeing_gap": Decimal("0.90"),
    "attendance_gap": Decimal("0.80"),
}

PERIOD_SURVEYS = {"2025-1": (1, 3), "2025-2": (4, 6)}
ALL = "Todos"


def dec(value) -> Column:
    """A decimal literal (never a double), so decimal arithmetic stays exact."""
    return F.lit(Decimal(str(value)))


def _true(cond: Column) -> Column:
    """Treat an unknown (NULL) comparison as not met."""
    return F.coalesce(cond, F.lit(False))


def alert_conditions(addiction: Column, wellbeing: Column, attendance: Column, stress: Column) -> list[Column]:
    """The four alert conditions; a NULL metric meets none."""
    return [
        _true(addiction >= dec(ADDICTION_ALERT)),
        _true(wellbeing < dec(WELLBEING_ALERT)),
        _true(attendance < dec(ATTENDANCE_ALERT)),
        _true(stress >= dec(STRESS_ALERT)),
    ]


def alert_flag(addiction: Column, wellbeing: Column, attendance: Column, stress: Column) -> Column:
    a, w, t, s = alert_conditions(addiction, wellbeing, attendance, stress)
    return F.when(a | w | t | s, F.lit(1)).otherwise(F.lit(0))


def alert_count(addiction: Column, wellbeing: Column, attendance: Column, stress: Column) -> Column:
    conds = alert_conditions(addiction, wellbeing, attendance, stress)
    total = F.lit(0)
    for c in conds:
        total = total + F.when(c, F.lit(1)).otherwise(F.lit(0))
    return total


def priority_score(addiction: Column, wellbeing: Column, attendance: Column, stress: Column) -> Column:
    """1.30*addiction + 7.00*stress + 0.90*(100-wellbeing) + 0.80*(100-attendance), exact decimal."""
    w = SCORE_WEIGHTS
    expr = (
        dec(w["addiction"]) * addiction
        + dec(w["stress"]) * stress
        + dec(w["wellbeing_gap"]) * (dec(100) - wellbeing)
        + dec(w["attendance_gap"]) * (dec(100) - attendance)
    )
    return expr.cast("decimal(18,4)")


def rate_level(rate: Column) -> Column:
    """Alert-rate level: >= 58 Alto, >= 50 Medio, else Bajo (NULL gives Bajo)."""
    return F.when(_true(rate >= dec(58)), HIGH).when(_true(rate >= dec(50)), MEDIUM).otherwise(LOW)


def institution_zone(x: Column, y: Column) -> Column:
    hot, low = _true(x >= dec(55)), _true(y < dec(50))
    return F.when(hot & low, "critical").when(hot | low, "prevention").otherwise("monitoring")


def student_zone(score: Column, wellbeing: Column, attendance: Column) -> Column:
    critical = _true(score >= dec(85)) & (_true(wellbeing < dec(50)) | _true(attendance < dec(80)))
    prevention = _true(score >= dec(70)) | _true(wellbeing < dec(55))
    return F.when(critical, "critical").when(prevention, "prevention").otherwise("monitoring")


def zone_risk(zone: Column) -> Column:
    return F.when(zone == "critical", HIGH).when(zone == "prevention", MEDIUM).otherwise(LOW)


RECOMMENDATIONS = {
    HIGH: "Derivar a seguimiento academico y bienestar universitario.",
    MEDIUM: "Programar monitoreo preventivo y revisar asistencia/motivacion.",
    LOW: "Mantener seguimiento regular en el proximo periodo.",
}


def dropout_level(p: Column) -> Column:
    return F.when(p >= F.lit(0.70), HIGH).when(p >= F.lit(0.35), MEDIUM).otherwise(LOW)


def recommendation(level: Column) -> Column:
    return (
        F.when(level == HIGH, RECOMMENDATIONS[HIGH])
        .when(level == MEDIUM, RECOMMENDATIONS[MEDIUM])
        .otherwise(RECOMMENDATIONS[LOW])
    )


def round_half_up(value: Column, scale: int = 2, precision: int = 12) -> Column:
    """Decimal rounding, half away from zero, to a fixed decimal type."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def mean_2dp(col: Column) -> Column:
    """Exact mean of a decimal column rounded half up to 2 digits (NULL when no values).

    sum / count is a decimal division at high scale, so no double rounding
    through an intermediate average type can occur.
    """
    return round_half_up(F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)")))


def pct_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 digits, computed in decimal."""
    return round_half_up(F.try_divide(dec("100.0") * part.cast("decimal(20,0)"), whole.cast("decimal(20,0)")))


def code_value(metric: str, raw: Column) -> Column:
    """Numeric code of a coded answer after trimming spaces; NULL when unknown or NULL."""
    trimmed = F.trim(raw)
    expr = None
    for text, code in CODE_MAPS[metric].items():
        expr = (F.when(trimmed == text, dec(code)) if expr is None else expr.when(trimmed == text, dec(code)))
    return expr.otherwise(F.lit(None)).cast("decimal(12,2)")


def code_unknown(metric: str, raw: Column) -> Column:
    """True when a coded answer is present but matches no code after trimming."""
    return _true(raw.isNotNull() & ~F.trim(raw).isin(list(CODE_MAPS[metric])))


def survey_period_filter(survey: Column, period: str) -> Column:
    """Dashboard period by survey number: 2025-1 = surveys 1-3, 2025-2 = 4-6, Todos = all."""
    if period == ALL:
        return F.lit(True)
    if period not in PERIOD_SURVEYS:
        raise ValueError(f"period must be one of {sorted(PERIOD_SURVEYS) + [ALL]}, got {period!r}")
    lo, hi = PERIOD_SURVEYS[period]
    return survey.between(lo, hi)


def pseudonym(student_id: Column) -> Column:
    """'EST-' plus the last five characters of '00000' || id (the last digits, not the first)."""
    padded = F.concat(F.lit("00000"), student_id.cast("string"))
    return F.concat(F.lit("EST-"), F.substring(padded, -5, 5))


def check_choice(name: str, value, allowed) -> None:
    if value not in allowed:
        raise ValueError(f"{name} must be one of {list(allowed)}, got {value!r}")


def check_range(name: str, value: int, lo: int, hi: int) -> None:
    if not (lo <= value <= hi):
        raise ValueError(f"{name} must be within {lo}..{hi}, got {value!r}")
