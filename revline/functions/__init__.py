"""Column expressions: date parsing, money rounding and formatting, NULL-strict sums."""

from revline.functions.dates import lookback_date, month_start, parse_day_month_year
from revline.functions.money import (
    cents,
    euro_label,
    plain_amount,
    strict_sum,
)

__all__ = [
    "cents",
    "euro_label",
    "lookback_date",
    "month_start",
    "parse_day_month_year",
    "plain_amount",
    "strict_sum",
]
