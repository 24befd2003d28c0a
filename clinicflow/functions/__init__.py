"""Shared Column expressions."""

from clinicflow.functions.columns import (
    completed_years,
    date_text,
    datetime_text,
    day_period,
    distinct_bills,
    distinct_medications,
    duration_centiminutes,
    duration_minutes,
    full_name,
    ratio_half_away,
    seconds_between,
)

__all__ = [
    "completed_years",
    "date_text",
    "datetime_text",
    "day_period",
    "distinct_bills",
    "distinct_medications",
    "duration_centiminutes",
    "duration_minutes",
    "full_name",
    "ratio_half_away",
    "seconds_between",
]
