"""Column expressions shared by the jobs: time parsing, rounding, formatting, natural order."""

from caseflow.functions.expressions import (
    parse_day_first,
    hours_between,
    round_half_even,
    format_fixed,
    natural_key,
    natural_sorted,
    count_at_most,
)

__all__ = [
    "parse_day_first",
    "hours_between",
    "round_half_even",
    "format_fixed",
    "natural_key",
    "natural_sorted",
    "count_at_most",
]
