"""Numbers sent as text.

The counter API sends numbers as text, and not always cleanly (` 7`, `7.5`,
`1e2`, `NaN`, `abc`). These helpers decide what counts as a number and turn
it into an exact decimal, without a Python UDF and without ANSI cast errors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schemas import DECIMAL

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# After trimming spaces: optional sign, digits with an optional fraction, and an
# optional exponent. Nothing may follow, not even a line feed.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# After trimming spaces: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def is_number_text(text: Column) -> Column:
    """True when the text is a number; NULL when the text is NULL."""
    return _trimmed(text).rlike(NUMBER_TEXT)


def is_integer_text(text: Column) -> Column:
    """True when the text is a whole number; NULL when the text is NULL."""
    return _trimmed(text).rlike(INTEGER_TEXT)


def number_value(text: Column, dtype=DECIMAL) -> Column:
    """The value of a number text, NULL when it is not a number or too large (|x| >= 1e20).

    The text is cast to the decimal type; a number the decimal cast refuses
    although it fits (an exponent such as `0e43`) goes through a double.
    """
    trimmed = _trimmed(text)
    approx = trimmed.try_cast("double")
    fallback = F.when(approx.isNotNull() & (F.abs(approx) < F.lit(1e20)), approx.cast(dtype))
    return F.when(is_number_text(text), F.coalesce(trimmed.try_cast(dtype), fallback))


def integer_value(text: Column, dtype="bigint") -> Column:
    """The value of a whole-number text, NULL when it is not one or out of range."""
    return F.when(is_integer_text(text), _trimmed(text).try_cast(dtype))


def round_half_away(value: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(value, 0)


def fits_int(value: Column) -> Column:
    return value.between(F.lit(INT_MIN), F.lit(INT_MAX))
