"""Rules that turn raw log text into usable values.

Every rule is a native column expression, so it stays inside whole-stage
code generation and filters next to it still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns (\A and \z anchor the whole string, not a line).
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DIGITS_ONLY = r"\A[0-9]+\z"

# Text that stands for a missing dimension value; compared in lower case.
MISSING_MARKERS = ["", "-", "null"]

# Label given to a missing dimension value.
OTHER = "other"

# Far-future time written in place of an unreadable one.
TIME_SENTINEL = "2222-02-02 00:00:00"

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_number(c) -> Column:
    """True when the text is an optional sign and digits, nothing else."""
    return col_of(c).rlike(WHOLE_NUMBER)


def whole_number(c, type_name: str = "bigint") -> Column:
    """Text read as a whole number of the given width; NULL when not one or out of range."""
    c = col_of(c)
    return F.when(is_whole_number(c), c.try_cast(type_name))


def trimmed_whole_number(c, type_name: str = "bigint") -> Column:
    """As :func:`whole_number`, with surrounding spaces allowed."""
    return whole_number(F.trim(col_of(c)), type_name)


def amount(c) -> Column:
    """An amount written as digits with optional decimals; any other text, or none, is 0."""
    c = col_of(c)
    return F.when(c.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), c.try_cast("double")).otherwise(0.0)


def coerce_number(c, type_name: str, default) -> Column:
    """Whole number of the given width, or ``default`` when the text is not one."""
    return F.coalesce(whole_number(c, type_name), F.lit(default).cast(type_name))


def digits_id(c) -> Column:
    """An id written as digits alone (no sign, space or point) as bigint, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DIGITS_ONLY), c.try_cast("bigint"))


def is_empty(c) -> Column:
    """NULL or zero-length text."""
    return F.coalesce(F.length(col_of(c)), F.lit(0)) == 0


def fits_integer(c, bits: int = 32) -> Column:
    """Text is exactly a whole number that fits a signed integer of ``bits``; NULL text is false."""
    type_name = {32: "int", 64: "bigint"}[bits]
    return F.coalesce(whole_number(c, type_name).isNotNull(), F.lit(False))


def is_missing(c, reject_comma: bool = False) -> Column:
    """NULL, empty, '-' or 'null' in any case; optionally any text holding a comma."""
    c = col_of(c)
    missing = c.isNull() | F.lower(c).isin(*MISSING_MARKERS)
    if reject_comma:
        missing = missing | c.contains(",")
    return missing


def clean_dimension(c, reject_comma: bool = False, other: str = OTHER) -> Column:
    """Replace a missing dimension value by ``other``; keep every other text as written."""
    c = col_of(c)
    return F.when(is_missing(c, reject_comma), F.lit(other)).otherwise(c)


def bound_length(c, max_len: int) -> Column:
    """NULL or text over ``max_len`` code points becomes empty text; shorter text is unchanged."""
    c = col_of(c)
    return F.when(F.length(c) <= max_len, c).otherwise(F.lit(""))


def parse_time_prefix(c, fmt: str = TIME_FORMAT, cut: int | None = 19) -> Column:
    """Read the first ``cut`` characters (all of them when ``cut`` is None) as a time; NULL when they are not one."""
    text = col_of(c) if cut is None else F.substring(col_of(c), 1, cut)
    return F.try_to_timestamp(text, F.lit(fmt))


def clean_time(c, fmt: str = TIME_FORMAT, sentinel: str = TIME_SENTINEL, cut: int | None = 19) -> Column:
    """Normalise timestamp text; anything unreadable becomes the far-future sentinel.

    By default the text is cut to ``yyyy-MM-dd HH:mm:ss`` length first, so a
    trailing fraction or zone is ignored; pass ``cut=None`` with a format that
    reads the whole text (for example one with a zone offset).
    """
    return F.coalesce(parse_time_prefix(c, fmt, cut), F.lit(sentinel).cast("timestamp"))


def event_time(c, fmt: str = TIME_FORMAT, sentinel: str = TIME_SENTINEL) -> Column:
    """Mixed event-time text: digits are epoch milliseconds, else a formatted time, else the sentinel."""
    c = col_of(c)
    # Timestamps hold microseconds in 64 bits; larger values are outside their range.
    number = c.try_cast("bigint")
    millis = F.when(c.rlike(DIGITS_ONLY) & (number <= (2**63 - 1) // 1000), F.timestamp_millis(number))
    return F.coalesce(millis, parse_time_prefix(c, fmt), F.lit(sentinel).cast("timestamp"))


def has_real_time(c, fmt: str = TIME_FORMAT) -> Column:
    """Digits only (epoch ms) or text that starts with a real formatted time."""
    c = col_of(c)
    return F.coalesce(c.rlike(DIGITS_ONLY) | parse_time_prefix(c, fmt).isNotNull(), F.lit(False))
