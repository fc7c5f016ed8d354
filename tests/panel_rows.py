"""Builders of small hand-made survey sheets (made-up students and answers for tests)."""

import datetime
from decimal import Decimal

from cohortlens.sources.schemas import CODE_MAPS, METRIC_NAMES, PANEL_SCHEMA


def answer(student_id, survey_number, **overrides):
    """One valid answer; every field can be overridden."""
    row = {
        "student_id": student_id,
        "survey_number": survey_number,
        "gender": "Female",
        "country": "Aland",
        "university": "Uni A",
        "nationality": "Aland",
        "user_id": 1000 + student_id,
        "development_level": "Developed",
        "poverty_rate_percent": Decimal("10.00"),
        "internet_infrastructure_index": Decimal("80.00"),
        "average_internet_speed_mbps": Decimal("50.00"),
        "academic_period": "2024-1",
        "start_date": datetime.date(2024, 1, 1),
        "end_date": datetime.date(2024, 6, 30),
        "device_access": "Laptop",
        "field_of_study": "Law",
        "urban_rural": "Urban",
        "education_level": "Undergraduate",
        "parents_divorced": "No",
        "sent_date": datetime.date(2024, 3, 1),
        "reception_date": datetime.date(2024, 3, 2 + survey_number),
        "age": 19,
        "financial_autonomy": "Yes",
        "is_employed": "No",
        "guardian_type": None,
        "guardian_consent": None,
    }
    for m in METRIC_NAMES:
        row[m] = None if m in CODE_MAPS else Decimal("10.00")
    row.update({"family_income_level": "LOW", "late_night_usage": "Never", "cyberbullying_exposure": "No", "adult_content_exposure": "No"})
    row.update({"digital_addiction_score": Decimal("10.00"), "wellbeing_percent": Decimal("60.00"),
                "class_attendance_rate": Decimal("90.00"), "stress_level": Decimal("3.00")})
    row.update(overrides)
    return row


def panel_frame(spark, rows):
    names = [f.name for f in PANEL_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], PANEL_SCHEMA)
