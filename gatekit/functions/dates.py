"""Date and duration expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatekit.functions.numbers import cast_if_matches

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return cast_if_matches(text, ISO_DATE, "date")


def _units_since_epoch(instant: Column, unit_micros: int) -> Column:
    micros = F.unix_micros(instant)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(unit_micros)), F.lit(unit_micros)
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        _units_since_epoch(instant, MICROS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        _units_since_epoch(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_text(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS+00:00``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
    # Casting preserves the wall-clock time, whereas formatting would use the session time zone.
    text = utc_ntz.cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(F.substring(text, 1, 19), F.lit("."), fraction, F.lit("+00:00"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or none if ``end < start``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))
