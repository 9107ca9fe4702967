"""Missing-value detection and numeric parsing for raw string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers that spreadsheet and dataframe tools write to CSV files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts also accept 'inf', '1d' and tabs, so validate with a regex first. Unlike $, \z
# rejects a trailing newline.
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_missing(text: Column) -> Column:
    """Return true if the value is null or exactly matches a missing-value marker."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def is_integer_text(text: Column) -> Column:
    """Return true for ASCII digits with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def is_decimal_text(text: Column) -> Column:
    """Return true for an ASCII decimal with optional sign, point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if it is invalid."""
    return F.when(is_decimal_text(text), text).cast("double")


def parse_int(text: Column) -> Column:
    """Parse a decimal string and truncate toward zero. Return null if invalid or out of int32 range."""
    return parse_number(text).try_cast("int")


def truncate_to_int(number: Column) -> Column:
    """Truncate toward zero, returning null for NaN and values out of int32 range.

    NaN is common in numeric feeds, and `try_cast` would throw and catch an exception for each one.
    """
    return F.when((number > -(2**31) - 1) & (number < 2**31), number).cast("int")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. The result is exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))
