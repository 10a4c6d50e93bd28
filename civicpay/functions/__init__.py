"""Column expressions used by the cleaning and reporting queries."""

from civicpay.functions.amounts import plain_decimal, range_midpoint, truncate_to_int, whole_amount
from civicpay.functions.dates import four_digit_year, leading_us_date, parse_version_time, year_of, year_start
from civicpay.functions.report import format_line
from civicpay.functions.text import clean_text, trim_ascii

__all__ = [
    "clean_text",
    "trim_ascii",
    "whole_amount",
    "plain_decimal",
    "range_midpoint",
    "truncate_to_int",
    "leading_us_date",
    "year_of",
    "four_digit_year",
    "year_start",
    "parse_version_time",
    "format_line",
]
