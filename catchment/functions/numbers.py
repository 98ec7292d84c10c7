"""Number parsing expressions for listing text such as '42,519' or '$31,200'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchment.functions.text import strip_space

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: Column) -> Column:
    """Read text as a double after trimming; anything that is not a plain decimal number is null."""
    s = strip_space(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def parse_grouped_number(c: Column) -> Column:
    """Remove ',' group separators, then read as a double ('42,519' is 42519.0)."""
    return parse_decimal(F.translate(c, ",", ""))


def parse_currency(c: Column) -> Column:
    """Remove '$' and ',', then read as a double ('$1,234,567' is 1234567.0)."""
    return parse_decimal(F.translate(c, "$,", ""))


def parse_whole_number(c: Column) -> Column:
    """Read text as a number, then as a whole number: '1901' and '1901.0' give 1901, '1901*' null."""
    value = parse_decimal(c)
    return F.when(value == F.floor(value), value.try_cast("int"))


def price_tier(c: Column) -> Column:
    """Number of characters of a price text such as '$$'; null stays null."""
    return F.length(c)
