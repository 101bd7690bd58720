"""Arithmetic on raw amounts. Operands can be string columns, numeric columns or constants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatekit.functions.numbers import plain_number

TAX_RATE_PERCENT = 10


def _to_numeric_column(value: Column | float) -> Column:
    return plain_number(value) if isinstance(value, Column) else F.lit(float(value))


def tax(
    price: Column | float, quantity: Column | float, rate: float = TAX_RATE_PERCENT
) -> Column:
    """Compute ``rate`` percent of price times quantity.

    Returns null if :func:`plain_number` cannot parse a column operand.
    """
    return _to_numeric_column(price) * _to_numeric_column(quantity) * rate / 100


def percentage(numerator: Column | float, denominator: Column | float) -> Column:
    """Compute ``numerator`` as a percentage of ``denominator``.

    Returns null if :func:`plain_number` cannot parse a column operand or the denominator column is
    zero. A constant denominator of zero disables the calculation and returns 0.
    """
    if not isinstance(denominator, Column) and denominator == 0:
        return F.lit(0.0)
    return (
        F.try_divide(_to_numeric_column(numerator), _to_numeric_column(denominator))
        * 100
    )
