"""Strict parsing of numbers held in text, without ANSI-mode exceptions.

The patterns are anchored with ``\\z`` rather than ``$`` because the JVM's ``$``
also matches before a final line terminator, which would accept ``"12\\r"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits only.
INT_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c, bits: int = 32) -> Column:
    """True when the text is a base-10 integer that fits the signed ``bits`` range."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.coalesce(c.rlike(INT_TEXT) & c.try_cast(target).isNotNull(), F.lit(False))


def strict_int(c, bits: int = 32) -> Column:
    """The integer value of the text, or null when it is not a strict base-10 integer."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(c.rlike(INT_TEXT), c.try_cast(target))


def is_decimal_text(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_TEXT) & c.try_cast("double").isNotNull(), F.lit(False))


def decimal_text(c) -> Column:
    """The double value of a plain decimal number in text, or null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
