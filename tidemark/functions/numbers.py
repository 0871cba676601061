"""Numeric helpers: relative volatility, number-text checks and plain decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer text: optional sign and digits.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
# How a double outside the plain range is printed: sign, digit, fraction, power of ten.
_SCIENTIFIC_PATTERN = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"


def relative_volatility(price_stddev: Column, avg_price: Column) -> Column:
    """Sample deviation over mean price when the mean is positive, else 0.0.

    A one-trade bar has a NULL deviation and keeps a NULL volatility.
    """
    return F.when(avg_price > 0, price_stddev / avg_price).otherwise(F.lit(0.0))


def numeric_text(text: Column) -> Column:
    """True when the text is a decimal number."""
    return F.coalesce(text.rlike(NUMERIC_TEXT_PATTERN), F.lit(False))


def integer_text(text: Column) -> Column:
    """True when the text is an integer that fits a bigint."""
    return F.coalesce(text.rlike(INTEGER_TEXT_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))


def plain_decimal_text(value: Column) -> Column:
    """A double as plain decimal text ('4.33', '159321.0', '25000000.0').

    Spark prints doubles outside [1e-3, 1e7) as a digit, a fraction and a power
    of ten. The point is moved within those digits, so none is lost and the text
    reads back as the same double.
    """
    text = value.cast("string")
    sign, first, fraction, power = (F.regexp_extract(text, _SCIENTIFIC_PATTERN, i) for i in range(1, 5))
    digits = F.concat(first, F.when(fraction == "0", F.lit("")).otherwise(fraction))
    shift = power.try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    whole = F.rpad(F.substr(digits, F.lit(1), shift + 1), shift + 1, F.lit("0"))
    rest = F.substr(digits, shift + 2)
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(~text.rlike(_SCIENTIFIC_PATTERN), text).when(shift < 0, small).otherwise(large)
