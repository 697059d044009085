"""Column-level parsing rules shared by every cleaner."""

from paddock.functions.rules import (
    NULL_TOKENS,
    date_rule,
    integer_rule,
    lap_clock,
    lap_duration,
    number_rule,
    time_rule,
)

__all__ = [
    "NULL_TOKENS",
    "date_rule",
    "integer_rule",
    "lap_clock",
    "lap_duration",
    "number_rule",
    "time_rule",
]
