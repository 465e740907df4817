"""Cell-level cleaning of export text: null tokens, dates, numbers, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the export writes for a missing value; an exact match becomes null.
NULL_TOKENS = ("N/A", "NULL", "#N/A", "null", "NaN", "n/a", "None", "")

# Accepted date layouts: M/D/YYYY, M-D-YYYY or YYYY-MM-DD (leading zeros optional),
# optionally followed by a blank and a time of day H:MM or H:MM:SS, which is dropped.
# There is no year 0000.
_TIME = r"(?: \d{1,2}:\d{2}(?::\d{2})?)?"
DATE_REGEX = (
    r"^(?:(\d{1,2})/(\d{1,2})/((?!0000)\d{4})|(\d{1,2})-(\d{1,2})-((?!0000)\d{4})|((?!0000)\d{4})-(\d{1,2})-(\d{1,2}))"
    + _TIME + "$"
)

# A plain decimal: optional sign, digits, at most one point.
PLAIN_DECIMAL_REGEX = r"^[+-]?(?:\d+\.?\d*|\.\d+)$"


def null_if_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """The cell, or null when it is exactly one of the missing-value tokens.

    The tokens, which hold no comma, are looked up in one text: ``isin`` compares them one by
    one in generated code, which for all cells of a line is more than the JVM compiles.
    """
    return F.when(F.find_in_set(c, F.lit(",".join(tokens))) == 0, c)


def parse_export_date(c: Column) -> Column:
    """Date of an export cell in one of the accepted layouts, null when unreadable.

    The text is trimmed; a layout match that names no real day (2/30/2013) is null.
    One regex rewrites the three layouts to year-month-day; groups of the
    layouts that did not match add nothing to the rewritten text.
    """
    text = F.trim(c)
    iso = F.regexp_replace(text, DATE_REGEX, "$3$6$7-$1$4$8-$2$5$9")
    return F.when(text.rlike(DATE_REGEX), iso.try_cast("date"))


def parse_plain_number(c: Column, default: float) -> Column:
    """Value of a trimmed plain decimal as a double, else ``default``."""
    text = F.trim(c)
    return F.when(text.rlike(PLAIN_DECIMAL_REGEX), text.cast("double")).otherwise(F.lit(default))


def parse_quantity(c: Column) -> Column:
    """A plain decimal truncated toward zero, else 1 (also when out of int range)."""
    text = F.trim(c)
    value = F.when(text.rlike(PLAIN_DECIMAL_REGEX), text.cast("double"))
    return F.coalesce(value.try_cast("int"), F.lit(1))


def first_word(c: Column) -> Column:
    """First run of non-white-space characters; Unicode blanks such as the
    no-break space separate words. Null when there is none."""
    return F.nullif(F.regexp_extract(c, r"(?U)(\S+)", 1), F.lit(""))
