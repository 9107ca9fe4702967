"""Cancellation flags, cancellation reasons and human-readable delay labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.functions.numbers import is_missing, parse_number

# Cancellation codes used in on-time performance data, mapped to their descriptions.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}
NOT_CANCELLED = "No Cancellation"
UNKNOWN_REASON = "Unknown Reason"


def is_flag_set(flag: Column) -> Column:
    """Return true if the flag is non-null and non-zero."""
    return flag.isNotNull() & (flag != 0)


def normalise_flag(flag: Column) -> Column:
    """Map any non-zero flag to 1, leaving 0 and null unchanged."""
    return (flag != 0).cast("int")


def decode_cancellation_reason(flag: Column, letter: Column) -> Column:
    """Map a cancellation code to its description. Only a flag of exactly 0 means not cancelled."""
    reason = F.when(flag == 0, NOT_CANCELLED)
    for code, description in CANCELLATION_REASONS.items():
        reason = reason.when(letter == code, description)
    return reason.otherwise(UNKNOWN_REASON)


def delay_label(text: Column) -> Column:
    """Format a delay as 'N minutes early', 'N minutes late', 'On time' or 'Unknown'.

    A missing delay counts as on time. The sign is checked before N is truncated to whole minutes,
    so -0.5 becomes '0 minutes early'.
    """
    delay = parse_number(text)
    minutes = F.when(F.abs(delay) < 2.0**63, F.abs(delay)).cast("long").cast("string")
    suffix = F.when(delay < 0, " minutes early").when(delay > 0, " minutes late")
    return F.coalesce(
        F.concat(minutes, suffix),
        F.when(is_missing(text) | (delay == 0), "On time").otherwise("Unknown"),
    )
