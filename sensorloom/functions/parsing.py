"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first sensor time: day, month, hour and minute with one or two digits,
# a four-digit year, nothing before or after ("7-6-2026 2:15", "07-06-2026 02:15").
DAY_FIRST_TIME = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Spreadsheet missing-value tokens that mean "no reading" (the default NA
# strings of the pandas CSV reader); the empty string is handled with them.
MISSING_VALUE_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(text: Column | str) -> Column:
    """``d-M-yyyy H:m`` text to TIMESTAMP_NTZ; anything else, or an impossible
    date or time (31-02, 24:00, day 00), gives NULL.

    The fields are put into the order year, month, day, which Spark casts without a
    time zone, so the result does not depend on the session's and never fails the job.
    """
    t = _col(text)
    year_first = F.regexp_replace(t, DAY_FIRST_TIME, "$3-$2-$1 $4:$5")
    return F.when(t.rlike(DAY_FIRST_TIME), year_first.try_cast("timestamp_ntz"))


def is_missing_token(text: Column | str) -> Column:
    """True when the text is empty or a missing-value token (NULL stays NULL)."""
    t = _col(text)
    return (t == "") | t.isin(*MISSING_VALUE_TOKENS)


def parse_decimal(text: Column | str) -> Column:
    """Decimal text to DOUBLE.  NULL, empty text, missing-value tokens and any
    text that is not a plain decimal number give NULL, never NaN."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def is_bad_number(text: Column | str) -> Column:
    """True when the text is present but neither a number nor a missing token."""
    t = _col(text)
    return t.isNotNull() & ~is_missing_token(t) & ~t.rlike(DECIMAL_NUMBER)


def side_of(out_in: Column | str) -> Column:
    """'in' or 'out' when the lower-cased text is exactly that, else 'other'.

    No trimming: ' In' is not indoor.  NULL is 'other'."""
    low = F.lower(_col(out_in))
    return F.when(low == "in", "in").when(low == "out", "out").otherwise("other")


def equals_ignoring_case(text: Column | str, value: str) -> Column:
    """True when the lower-cased text equals ``value`` exactly (no trimming);
    NULL gives False."""
    return F.coalesce(F.lower(_col(text)) == value.lower(), F.lit(False))


def is_indoor(out_in: Column | str) -> Column:
    """Indoor when the lower-cased text equals exactly 'in'; NULL is not indoor."""
    return equals_ignoring_case(out_in, "in")


# White space trimmed from names: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def normalise_name(text: Column | str) -> Column:
    """Surrounding white space removed and lower-cased: the identity of a room
    or species that was typed in several ways."""
    return F.lower(F.btrim(_col(text), F.lit(WHITE_SPACE)))


def stored_length(text: Column | str) -> Column:
    """Length in code points with trailing spaces not counted, as a
    ``VARCHAR(n)`` column measures it."""
    return F.length(F.rtrim(_col(text)))


def wall_clock(value) -> Column:
    """A date-time as a TIMESTAMP_NTZ literal, built from its text so neither
    the Python process's nor the session's time zone can shift it."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
