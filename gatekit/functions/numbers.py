"""Parse numbers from raw strings. Parsers return null for invalid input and never fail a job.

Spark's built-in casts are too permissive (``12d`` casts to a double), so each parser validates its
input against an explicit pattern.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatekit.functions.text import matches

# Accepted numeric formats, from strictest to most lenient.
ORDER_NUMBER_PATTERN = r"-?[0-9]{1,18}"
INTEGER_PATTERN = r"[+-]?[0-9]++"
PLAIN = r"[0-9]++\.?[0-9]*+"
SIGNED_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
LENIENT_NUMBER_PATTERN = rf"\s*+(?:{DECIMAL_PATTERN}|[+-]?(?i:inf|infinity))\s*+"
# The subset of SIGNED_NUMBER_PATTERN that matches zero and negative numbers.
NON_POSITIVE_PATTERN = r"-[0-9]++(?:\.[0-9]++)?|0++(?:\.0++)?"


def cast_if_matches(value: Column, pattern: str, data_type: str) -> Column:
    """Cast to ``data_type`` if the value fully matches ``pattern`` and fits the type, else null."""
    text = value.cast("string")
    return F.when(matches(text, pattern), text.try_cast(data_type))


def lenient_number(text: Column) -> Column:
    """Parse a double, allowing a sign, exponent, padding and infinity, but not ``nan``."""
    return cast_if_matches(text, LENIENT_NUMBER_PATTERN, "double")


def plain_number(text: Column) -> Column:
    """Parse digits with an optional decimal point, the only format used in model calculations."""
    return cast_if_matches(text, PLAIN, "double")


def signed_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part."""
    return cast_if_matches(text, SIGNED_NUMBER_PATTERN, "double")


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer within the range of ``data_type``."""
    return cast_if_matches(text, INTEGER_PATTERN, data_type)


def order_number(order_id: Column) -> Column:
    """Parse an order id as a bigint for watermarks; as strings, ``100`` sorts before ``99``."""
    return cast_if_matches(order_id, ORDER_NUMBER_PATTERN, "bigint")


def keep_if_plain_number(text: Column) -> Column:
    """Return the text unchanged if it is an unsigned decimal matching ``PLAIN``, else null."""
    return F.when(matches(text, PLAIN), text)


def is_not_positive(value: Column) -> Column:
    """Return whether the value is numeric and at most zero, using a regex to avoid rounding."""
    return value.isNotNull() & matches(value.cast("string"), NON_POSITIVE_PATTERN)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Rounds half to even at one decimal place. Rounding is done in tenths of a percent because 0.5
    is exactly representable in binary floating point and 0.05 is not.
    """
    return F.rint(F.try_divide(part * 1000.0, total)) / 10


def sum_or_zero(value: Column) -> Column:
    """Sum the values, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def count_rows(weight: str | None = None, where: Column | None = None) -> Column:
    """Count the rows matching ``where``, optionally weighted by the ``weight`` column."""
    row_weight = F.lit(1) if weight is None else F.col(weight)
    filtered_weight = row_weight if where is None else F.when(where, row_weight)
    return F.count(filtered_weight) if weight is None else sum_or_zero(filtered_weight)
