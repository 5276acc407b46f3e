"""Text keys and tokens: white-space tokens, letter-only sort keys, weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, carriage
# return, form feed and vertical tab. No other character separates tokens.
ASCII_SPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"

# A decimal number with an optional exponent, such as 2, -0.5, .5 or 1e-3.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def whitespace_tokens(text: Column) -> Column:
    """Tokens of a text split at runs of ASCII white space, empties dropped."""
    return F.filter(F.split(text, ASCII_SPACE_RUN), lambda t: t != "")


def alpha_sort_key(value: Column) -> Column:
    """Lower-case the value and keep only the letters a to z.

    Trimming first changes nothing, since white space is dropped anyway.
    """
    return F.regexp_replace(F.lower(value), "[^a-z]", "")


def finite_decimal(text: Column) -> Column:
    """A decimal or exponent number as DOUBLE; null unless it is finite."""
    as_double = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf"))), as_double)
