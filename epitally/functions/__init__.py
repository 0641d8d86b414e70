"""Column expressions: cleaning rules and time-zone independent date arithmetic."""

from epitally.functions.cleaning import (
    clean_records,
    cleaned_record_columns,
    normalized_code,
    normalized_month,
    null_if_blank,
    zero_if_null,
)
from epitally.functions.dates import (
    day_number,
    days_between,
    month_start,
    seconds_between,
    utc_date,
)

__all__ = [
    "clean_records",
    "cleaned_record_columns",
    "day_number",
    "days_between",
    "month_start",
    "normalized_code",
    "normalized_month",
    "null_if_blank",
    "seconds_between",
    "utc_date",
    "zero_if_null",
]
