"""Strict integer parsing for text cells and JSON fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional blanks, optional sign, ASCII digits, optional blanks.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Optional sign and ASCII digits only.
BARE_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
INT_MIN = -2147483648
INT_MAX = 2147483647


def strict_long(c: Column, blanks: bool = True) -> Column:
    """Text to bigint when it is a plain integer literal, else NULL."""
    pattern = INTEGER_TEXT if blanks else BARE_INTEGER_TEXT
    return F.when(c.rlike(pattern), F.btrim(c, F.lit(" ")).try_cast("bigint"))


def strict_int(c: Column, blanks: bool = True) -> Column:
    """Text to int when it is a plain integer literal within 32-bit range.

    ``try_cast`` to int is NULL on overflow, so one regex test and one cast
    decide both the shape and the range.
    """
    pattern = INTEGER_TEXT if blanks else BARE_INTEGER_TEXT
    return F.when(c.rlike(pattern), F.btrim(c, F.lit(" ")).try_cast("int"))


def whole_int(c: Column) -> Column:
    """As ``strict_int``, and also integers written with a point and zeros: ``12.0`` is 12."""
    return strict_int(F.regexp_replace(c, r"(?<=[0-9])\.0+( *)\z", "$1"))


def is_strict_int(c: Column) -> Column:
    return strict_int(c).isNotNull()
