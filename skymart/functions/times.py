"""Times of day, stored as strings: HH:mm:ss in staging and HH:mm:ss.SSS in the warehouse."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.functions.numbers import integer_divide

# Inclusive hour range for each period of the day. Night covers the remaining hours and spans
# midnight.
DAYTIME_HOURS = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 20)}
NIGHT = "Night"
NIGHT_HOURS = ((21, 23), (0, 4))

_TIME_FORMAT_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_VALID_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def format_time(hour: Column, minute: Column, second: Column) -> Column:
    """Format a time as HH:mm:ss, or return null if any part is null."""
    hh, mm, ss = (
        F.lpad(part.cast("string"), 2, "0") for part in (hour, minute, second)
    )
    return F.concat(hh, F.lit(":"), mm, F.lit(":"), ss)


def hhmm_to_time(hhmm: Column) -> Column:
    """Convert an HHmm integer such as 930 to '09:30:00'. Null is treated as midnight.

    Hours wrap at 24 and minutes at 60 without a carry, so 1275 becomes '12:15:00'.
    """
    value = F.coalesce(hhmm, F.lit(0))
    return format_time(
        F.pmod(integer_divide(value, 100), 24), F.abs(value % 100) % 60, F.lit(0)
    )


def hhmm_overflows(hhmm: Column) -> Column:
    """Return true if `hhmm_to_time` would wrap the hour or the minute."""
    return ~hhmm.between(0, 2399) | (hhmm % 100 >= 60)


def shaped_time(text: Column) -> Column:
    """Return the string if it matches NN:NN:NN, otherwise null. Ranges are not validated."""
    return F.when(text.rlike(rf"^{_TIME_FORMAT_PATTERN}\z"), text)


def is_clock_time(text: Column) -> Column:
    """Return true for a valid HH:mm:ss time from 00:00:00 to 23:59:59."""
    return text.rlike(rf"^{_VALID_TIME_PATTERN}\z")


def is_out_of_range(text: Column) -> Column:
    """Return true for a string that matches NN:NN:NN but is not a valid time, such as 99:99:99."""
    return text.isNotNull() & text.rlike(
        rf"^(?!{_VALID_TIME_PATTERN}){_TIME_FORMAT_PATTERN}\z"
    )


def is_storable_time(text: Column) -> Column:
    """Return true for NN:NN:NN with up to seven optional fractional digits, and false for null."""
    return text.isNotNull() & text.rlike(
        rf"^{_TIME_FORMAT_PATTERN}(?:\.[0-9]{{1,7}})?\z"
    )


def time_to_millis(text: Column) -> Column:
    """Truncate or pad a time to millisecond precision. Return null if it fails `is_storable_time`."""
    millis = F.rpad(F.substring(text, 10, 3), 3, "0")
    return F.when(
        is_storable_time(text), F.concat(F.substring(text, 1, 8), F.lit("."), millis)
    )


def minute_of_day(text: Column) -> Column:
    """Return minutes since midnight, or null if the string does not start with a valid time."""
    hour, minute = (F.substring(text, start, 2).try_cast("int") for start in (1, 4))
    return F.when(text.rlike(f"^{_VALID_TIME_PATTERN}"), hour * 60 + minute)


def day_period(hour: Column) -> Column:
    """Map an hour to its period of the day, or 'Unknown' for null."""
    period = F.when(hour.isNull(), "Unknown")
    for name, (first_hour, last_hour) in DAYTIME_HOURS.items():
        period = period.when(hour.between(first_hour, last_hour), name)
    return period.otherwise(NIGHT)
