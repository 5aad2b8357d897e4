"""Column expressions shared by the operators: text, dates, money and geography."""

from auric.functions.dates import is_valid_timestamp_text, parse_timestamp
from auric.functions.money import exact, exact_sum, round_money, rounded_sum
from auric.functions.text import WHITESPACE, strip_ws

__all__ = [
    "WHITESPACE",
    "exact",
    "exact_sum",
    "is_valid_timestamp_text",
    "parse_timestamp",
    "round_money",
    "rounded_sum",
    "strip_ws",
]
