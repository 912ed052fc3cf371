"""Column expressions: calendar parts, exact arithmetic and report text forms."""

from walletscope.functions.arithmetic import exact_mean, int_div, integer_mean, ratio
from walletscope.functions.calendar import (
    before_date, day_diff, epoch_day, epoch_micros, in_years, month_index, month_diff, month_key, month_start, sunday_week,
    us_date_text)
from walletscope.functions.text import like_pattern_regex, percent_text

__all__ = [
    "before_date", "day_diff", "epoch_day", "epoch_micros", "month_index", "exact_mean", "in_years", "int_div", "integer_mean",
    "like_pattern_regex", "month_diff", "month_key", "month_start", "percent_text",
    "ratio", "sunday_week", "us_date_text",
]
