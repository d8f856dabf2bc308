"""Strict text-to-number parsing as built-in column expressions.

A plain cast is too lenient for an export typed by hand: Spark's cast trims
tabs and line breaks, and its float cast accepts ``4.5f`` and hexadecimal
``0x1p3``. The expressions here first check the text against the accepted
grammar and only then cast, so everything stays inside whole-stage codegen
and no Python runs per row.

* Id text: optional surrounding spaces, an optional ``+`` or ``-``, ASCII
  digits; the value must fit a signed 32-bit integer (leading zeros are
  fine). ``'4.5'``, ``'12.0'``, ``''`` and ``'99999999999'`` are not ids.
* Rating text: optional surrounding spaces around a decimal numeral (sign,
  digits, optional fraction, optional exponent) or a spelled NaN or
  Infinity; the value is the nearest 32-bit float. ``'4,5'`` and
  ``'five stars'`` are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns use \A and \z so that a trailing line break never matches.
INT_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spelled special values accepted in rating text, compared lower-cased.
NAN_WORDS = ("nan", "+nan", "-nan")
POSITIVE_INFINITY_WORDS = ("inf", "+inf", "infinity", "+infinity")
NEGATIVE_INFINITY_WORDS = ("-inf", "-infinity")


def as_column(c: Column | str) -> Column:
    """A column for a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def int32_or_null(text: Column | str) -> Column:
    """The id value of ``text``, or NULL when it is not a valid 32-bit id."""
    t = F.trim(as_column(text))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def float_or_null(text: Column | str) -> Column:
    """The rating value of ``text`` as a float, or NULL when it is not a number."""
    t = F.trim(as_column(text))
    word = F.lower(t)
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast("float"))
        .when(word.isin(*NAN_WORDS), F.lit(float("nan")).cast("float"))
        .when(word.isin(*POSITIVE_INFINITY_WORDS), F.lit(float("inf")).cast("float"))
        .when(word.isin(*NEGATIVE_INFINITY_WORDS), F.lit(float("-inf")).cast("float"))
    )


def digits_only(text: Column | str) -> Column:
    """True when ``text`` is non-NULL and has no character outside ASCII 0-9.

    The empty text passes; spaces, signs and points fail.
    """
    c = as_column(text)
    return c.isNotNull() & ~c.rlike("[^0-9]")


def has_non_digit(text: Column | str) -> Column:
    """True when ``text`` is non-NULL and has a character outside ASCII 0-9."""
    c = as_column(text)
    return c.isNotNull() & c.rlike("[^0-9]")
