"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from sitecover.functions.stats import rolling_ratio, wilson_lower_bound
from sitecover.functions.text import (
    before_first, decimal_text_to_double, decimal_text_to_int, flag_to_boolean, hms_to_seconds,
    strict_date, trailing_digits_id, twelve_hour_to_seconds,
)

__all__ = [
    "before_first", "decimal_text_to_double", "decimal_text_to_int", "flag_to_boolean",
    "hms_to_seconds", "rolling_ratio", "strict_date", "trailing_digits_id",
    "twelve_hour_to_seconds", "wilson_lower_bound",
]
