"""Column expressions shared by the operators: rounding, dates and goals."""

from trendmark.functions.dates import (
    day_number,
    iso_date,
    local_date,
    parse_iso_date,
    utc_timestamp_from_naive,
)
from trendmark.functions.numeric import (
    goal_value,
    is_finite,
    nan_to_null,
    normal_cdf,
    one_decimal_label,
    round_decimal,
)

__all__ = [
    "day_number",
    "goal_value",
    "is_finite",
    "iso_date",
    "local_date",
    "nan_to_null",
    "normal_cdf",
    "one_decimal_label",
    "parse_iso_date",
    "round_decimal",
    "utc_timestamp_from_naive",
]
