"""Scalar column functions: text, numbers read from text, calendar labels."""

from dosemart.functions.dates import (day_name, day_number_text, is_week_day,
                                      iso_day_of_week, iso_week, month_label,
                                      month_text, utc_date, utc_text,
                                      week_start, year_text)
from dosemart.functions.numbers import (decimal_or_null, fails_as_int,
                                        int_or_fail, int_or_null,
                                        narrow_to_int, ratio, whole_or_null)
from dosemart.functions.text import (as_decimal_text, concat_skip_nulls,
                                     first_part, flag_when, left_prefix,
                                     mentions, strip_spaces, vaccine_key)

__all__ = [
    "as_decimal_text", "concat_skip_nulls", "day_name", "day_number_text",
    "decimal_or_null", "fails_as_int", "first_part", "flag_when", "int_or_fail", "int_or_null",
    "is_week_day", "iso_day_of_week", "iso_week", "left_prefix", "mentions",
    "month_label", "month_text", "narrow_to_int", "ratio", "strip_spaces",
    "utc_date", "utc_text", "vaccine_key", "week_start", "whole_or_null",
    "year_text",
]
