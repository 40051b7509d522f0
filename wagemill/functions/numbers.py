"""Conversion between string and numeric types. Values that cannot be converted become null.

Spark's casts accept formats that should be invalid in a data file (``50d``, ``Infinity``,
hexadecimal floats), so strings are validated against a regex first.
"""

import math
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    rint,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from wagemill.schemas import DOUBLE, LONG

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_FIXED_POINT_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]*+)? *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_NUMBER_FORMATTING_PATTERN = r"\A\$|%\z|(?<=[0-9]),(?=[0-9]{3}(?![0-9]))"
_FRACTION_PATTERN = r"\.[0-9]++\z"


class FractionPolicy(Enum):
    """How to handle a fractional value such as 99.5 when casting to an integer type."""

    REFUSE = "refuse"
    CUT_OFF = "cut off"
    NEAREST = "nearest, halves away from zero"


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is infinite or NaN (Spark orders NaN above infinity)."""
    return when(F.abs(number) < math.inf, number)


def parse_integer(text: Column, target: DataType = LONG) -> Column:
    """Parse an integer that fits ``target``, allowing a sign and surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(target))


def parse_truncated_integer(text: Column, target: DataType = LONG) -> Column:
    """Parse like ``parse_integer``, but accept and truncate a fractional part."""
    return when(
        text.rlike(_FIXED_POINT_PATTERN), substring_index(text, ".", 1).try_cast(target)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing a sign, exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(DOUBLE)))


def clean_numeric_string(text: Column, target: DataType) -> Column:
    """Strip the dollar sign, percent sign and thousands separators. Blank strings become null.

    Also truncate the fraction for an integer ``target``. Other formats like ``120k`` are unchanged.
    """
    cleaned = regexp_replace(
        nullif(trim(text), lit("")), _NUMBER_FORMATTING_PATTERN, ""
    )
    return (
        regexp_replace(cleaned, _FRACTION_PATTERN, "")
        if isinstance(target, IntegralType)
        else cleaned
    )


def convert(
    value: Column, source: DataType, target: DataType, fractions: FractionPolicy
) -> Column:
    """Convert ``value`` from type ``source`` to type ``target``."""
    if source == target:
        return value
    if isinstance(target, IntegralType):
        if isinstance(source, StringType):
            return _text_to_integer(value, target, fractions)
        if isinstance(source, FractionalType):
            return _fraction_to_integer(value, target, fractions)
    if isinstance(target, FractionalType) and isinstance(source, StringType):
        value = parse_decimal(value)
    return value.try_cast(target)


def _text_to_integer(
    text: Column, target: DataType, fractions: FractionPolicy
) -> Column:
    if fractions is FractionPolicy.REFUSE:
        return parse_integer(text, target)
    if fractions is FractionPolicy.CUT_OFF:
        return parse_truncated_integer(text, target)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(target)).otherwise(
        _fraction_to_integer(parse_decimal(text), target, fractions)
    )


def _fraction_to_integer(
    number: Column, target: DataType, fractions: FractionPolicy
) -> Column:
    if fractions is FractionPolicy.CUT_OFF:
        return number.try_cast(target)
    integral_value = when(number == rint(number), number)
    if fractions is FractionPolicy.NEAREST:
        # F.round converts to BigDecimal, so skip it for values that are already integral.
        integral_value = integral_value.otherwise(F.round(number))
    return integral_value.try_cast(target)
