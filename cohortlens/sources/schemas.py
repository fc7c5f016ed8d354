"""Declared schemas of the raw inputs and the fixed metric catalog.

Inputs are always read with these StructTypes (never inferred), so a file whose
types drift fails at read time instead of producing silently different numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC_5_2 = T.DecimalType(5, 2)
DEC_8_2 = T.DecimalType(8, 2)
DEC_12_2 = T.DecimalType(12, 2)

# The 32 survey metrics as (name, category, unit); the metric id is the 1-based
# position in this list, which is also the column order of the wide survey sheet.
METRICS: list[tuple[str, str, str]] = [
    ("family_income_level", "socioeconomic", "coded_category"),
    ("internet_access_hours", "digital_access", "hours_per_day"),
    ("academic_motivation", "academic", "score_1_10"),
    ("social_media_hours", "digital_behavior", "hours_per_day"),
    ("sessions_per_day", "digital_behavior", "count_per_day"),
    ("average_session_length_minutes", "digital_behavior", "minutes"),
    ("late_night_usage", "digital_behavior", "coded_category"),
    ("education_content_hours", "content", "hours_per_day"),
    ("short_video_hours", "content", "hours_per_day"),
    ("entertainment_content_hours", "content", "hours_per_day"),
    ("news_content_hours", "content", "hours_per_day"),
    ("likes_given_per_day", "interaction", "count_per_day"),
    ("comments_written_per_day", "interaction", "count_per_day"),
    ("posts_created_per_week", "interaction", "count_per_week"),
    ("brain_rot_level", "wellbeing", "percent"),
    ("attention_span_minutes", "academic", "minutes"),
    ("study_hours_per_week", "academic", "hours_per_week"),
    ("class_attendance_rate", "academic", "percent"),
    ("productivity_score", "wellbeing", "score_0_10"),
    ("sleep_hours", "health", "hours_per_night"),
    ("stress_level", "health", "score_0_10"),
    ("anxiety_score", "health", "score_0_10"),
    ("depression_score", "health", "score_0_10"),
    ("ads_viewed_per_day", "advertising", "count_per_day"),
    ("ads_clicked_per_week", "advertising", "count_per_week"),
    ("impulse_purchase_scale", "spending", "score_0_10"),
    ("digital_spending_per_month", "spending", "money_per_month"),
    ("cyberbullying_exposure", "risk", "coded_boolean"),
    ("adult_content_exposure", "risk", "coded_boolean"),
    ("digital_addiction_score", "wellbeing", "score_0_100"),
    ("wellbeing_percent", "wellbeing", "percent"),
    ("perceived_financial_impact", "spending", "percent"),
]

METRIC_NAMES: list[str] = [name for name, _, _ in METRICS]
METRIC_IDS: dict[str, int] = {name: i + 1 for i, name in enumerate(METRIC_NAMES)}

# Numeric codes of the four coded answers; matching is exact (case matters)
# after surrounding spaces are trimmed.
CODE_MAPS: dict[str, dict[str, int]] = {
    "family_income_level": {"LOW": 1, "MIDDLE": 2, "HIGH": 3},
    "late_night_usage": {"Never": 0, "Sometimes": 1, "Often": 2, "Always": 3},
    "cyberbullying_exposure": {"No": 0, "Yes": 1},
    "adult_content_exposure": {"No": 0, "Yes": 1},
}
CODED_METRICS: list[str] = list(CODE_MAPS)
NUMERIC_METRICS: list[str] = [m for m in METRIC_NAMES if m not in CODE_MAPS]

# The four metrics behind the alert rule and the priority score.
ALERT_METRICS = {
    "addiction": "digital_addiction_score",
    "wellbeing": "wellbeing_percent",
    "attendance": "class_attendance_rate",
    "stress": "stress_level",
}

_PANEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("student_id", T.LongType()),
    ("survey_number", T.IntegerType()),
    ("gender", T.StringType()),
    ("country", T.StringType()),
    ("university", T.StringType()),
    ("nationality", T.StringType()),
    ("user_id", T.LongType()),
    ("development_level", T.StringType()),
    ("poverty_rate_percent", DEC_5_2),
    ("internet_infrastructure_index", DEC_5_2),
    ("average_internet_speed_mbps", DEC_8_2),
    ("academic_period", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("device_access", T.StringType()),
    ("field_of_study", T.StringType()),
    ("urban_rural", T.StringType()),
    ("education_level", T.StringType()),
    ("parents_divorced", T.StringType()),
    ("sent_date", T.DateType()),
    ("reception_date", T.DateType()),
    ("age", T.IntegerType()),
    ("financial_autonomy", T.StringType()),
    ("is_employed", T.StringType()),
    ("guardian_type", T.StringType()),
    ("guardian_consent", T.StringType()),
] + [(m, T.StringType() if m in CODE_MAPS else DEC_12_2) for m in METRIC_NAMES]

PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _PANEL_FIELDS])
PANEL_COLUMNS: list[str] = [n for n, _ in _PANEL_FIELDS]

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("user_name", T.StringType(), True),
        T.StructField("password", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("role", T.StringType(), True),
        T.StructField("employee_id", T.LongType(), True),
    ]
)

STAFF_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("hire_date", T.DateType(), True),
        T.StructField("job_role", T.StringType(), True),
    ]
)

ANSWER_ENTRY = T.StructType(
    [
        T.StructField("metric_name", T.StringType(), True),
        T.StructField("metric_value", T.StringType(), True),
    ]
)

SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), True),
        T.StructField("student_id", T.LongType(), True),
        T.StructField("survey_number", T.IntegerType(), True),
        T.StructField("submitted_at", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("answers", T.ArrayType(ANSWER_ENTRY, True), True),
    ]
)

OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("student_id", T.LongType(), True),
        T.StructField("observed_period", T.StringType(), True),
        T.StructField("dropped_out", T.IntegerType(), True),
        T.StructField("recorded_on", T.DateType(), True),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "survey_panel": PANEL_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "staff": STAFF_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "dropout_outcomes": OUTCOMES_SCHEMA,
}

# Allowed values of the text domains the target model declares.
DEVICE_TYPES = ["Smartphone", "Laptop", "PC"]
GENDERS = ["Female", "Male", "Other"]
URBAN_RURAL = ["Urban", "Rural"]
EDUCATION_LEVELS = ["Undergraduate", "Postgraduate"]
YES_NO = ["Yes", "No"]
USER_ROLES = ["estudiante", "administrador"]
JOB_ROLES = ["Academic Coordinator", "Data Analyst", "System Administrator"]
MAX_UNIVERSITY_NAME = 200
MIN_AGE, MAX_AGE = 16, 25
SURVEYS_PER_PANEL = 6
INDICATOR_YEAR = 2025
