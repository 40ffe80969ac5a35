"""Built-in Spark expressions for the scalar rules of the jobs.

All of these stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first audit-log time: day/month/four-digit year, a space, hour:minute,
# where day, month, hour and minute have one or two digits.  There is no year 0000.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}):(\d{1,2})\z"


def parse_day_first(col: Column) -> Column:
    """Parse ``d/M/yyyy H:m`` text into ``timestamp_ntz``; anything else is null.

    Impossible dates and times (31/11, 24:00) are null too, through
    ``try_make_timestamp_ntz``, so the result does not depend on the session
    time zone or on ANSI mode.  The pattern is the only regular expression: the
    parts of a text that matches are cut out at its separators, which is faster.
    """
    date, time = F.substring_index(col, " ", 1), F.substring_index(col, " ", -1)
    day, month, year = F.substring_index(date, "/", 1), F.substring_index(F.substring_index(date, "/", 2), "/", -1), F.substring_index(date, "/", -1)
    hour, minute = F.substring_index(time, ":", 1), F.substring_index(time, ":", -1)
    return F.when(
        col.rlike(DAY_FIRST_PATTERN),
        F.try_make_timestamp_ntz(*[part.cast("int") for part in (year, month, day, hour, minute)], F.lit(0)),
    )


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (null when either is null)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)


def round_half_even(col: Column, places: int) -> Column:
    """Round to ``places`` decimals with ties to even, as NumPy rounds floats."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def format_fixed(col: Column, places: int, suffix: str = "") -> Column:
    """Fixed-point text with ties to even (``62.5`` with 0 places is ``62``); null stays null."""
    rounded = round_half_even(col, places)
    if places == 0:
        text = F.format_string("%d" + suffix.replace("%", "%%"), rounded.cast("long"))
    else:
        text = F.format_string(f"%.{places}f" + suffix.replace("%", "%%"), rounded)
    return F.when(col.isNotNull(), text)


def natural_key(col: Column) -> Column:
    """Sort key for natural order: digit runs compare as numbers, text case-insensitively.

    The text is split into alternating runs of digits and of other
    characters.  A leading ``a`` makes the first run always text, so runs at
    the same position are always of the same kind.  Digit runs become their
    length (without leading zeros) followed by the digits, which orders them
    numerically; other runs are lowercased.  Arrays compare element by
    element, shorter first on a tie, like Python lists.
    """
    runs = F.regexp_extract_all(F.concat(F.lit("a"), col), F.lit(r"(\d+|\D+)"), 1)

    def run_key(run: Column) -> Column:
        digits = F.regexp_replace(run, r"^0+(?=\d)", "")
        return F.when(
            run.rlike(r"^\d"),
            F.concat(F.lpad(F.length(digits).cast("string"), 4, "0"), digits),
        ).otherwise(F.lower(run))

    return F.transform(runs, run_key)


def natural_sorted(arr: Column) -> Column:
    """Sort an array of strings in natural order, ties by plain text; nulls kept as null."""
    keyed = F.transform(arr, lambda x: F.struct(natural_key(x).alias("k"), x.alias("v")))
    return F.transform(F.array_sort(keyed), lambda s: s["v"])


def count_at_most(value: Column, bounds: Column) -> Column:
    """How many entries of the sorted array ``bounds`` are at most ``value``, by binary search (0 for null)."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(24))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= value, at + step).otherwise(at))
