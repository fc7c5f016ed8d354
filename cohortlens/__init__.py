"""Longitudinal survey analytics on Spark.

Turns a wide panel survey (one row per student and survey) into a checked star
model with a long measure fact, and answers latest-state, alert-rate,
priority, trend, period-to-date, segmentation and dropout-risk questions over
it with DataFrames and SQL.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
