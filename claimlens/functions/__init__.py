"""Column expressions shared by the jobs (dates, ratios, keys, conditions)."""

from claimlens.functions.columns import (
    age_years,
    condition_count,
    days_between,
    died_in_year,
    exact_key,
    joined_key,
    label_code,
    parse_flexible_date,
    rounded_ratio,
    safe_ratio,
    total_charge,
    week_index,
    weekday_index,
    whole_age,
)

__all__ = [
    "age_years", "condition_count", "days_between", "died_in_year", "exact_key", "joined_key",
    "label_code", "parse_flexible_date", "rounded_ratio", "safe_ratio", "total_charge",
    "week_index", "weekday_index", "whole_age",
]
