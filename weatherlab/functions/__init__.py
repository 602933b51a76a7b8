"""Column expressions shared by the sources and operators."""

from weatherlab.functions.dates import (
    mdy_text_parts,
    month_name,
    parse_mdy,
    season,
    utc_calendar_date,
    week_of_month,
    year_month,
)
from weatherlab.functions.numbers import (
    div_half_up,
    hundredths,
    mean_2dp,
    nan_to_null,
    percentage,
    percentage_2dp,
    to_double,
    to_int,
    to_long,
    total_2dp,
)
from weatherlab.functions.text import clean_line, is_blank, split_fields, strip_ws

__all__ = [
    "clean_line",
    "div_half_up",
    "hundredths",
    "is_blank",
    "mdy_text_parts",
    "mean_2dp",
    "month_name",
    "nan_to_null",
    "parse_mdy",
    "percentage",
    "percentage_2dp",
    "season",
    "split_fields",
    "strip_ws",
    "to_double",
    "to_int",
    "to_long",
    "total_2dp",
    "utc_calendar_date",
    "week_of_month",
    "year_month",
]
