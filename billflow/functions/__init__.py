"""Column expressions shared by the operators."""

from billflow.functions.dates import (
    age_in_days,
    as_of_date,
    late_flag,
    parse_day_first_date,
    parse_issue_date,
    utc_date,
)

__all__ = [
    "age_in_days",
    "as_of_date",
    "late_flag",
    "parse_day_first_date",
    "parse_issue_date",
    "utc_date",
]
