"""Scalar column functions and exact aggregate expressions."""

from farebox.functions.columns import (
    business_date, date_of, duration_minutes, duration_seconds, exact_mean, exact_ratio,
    exact_sum, hour_of, json_field, json_field_or, month_of, parse_date, to_micros, year_of,
)
