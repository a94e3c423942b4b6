"""Reading numbers that devices send as text.

Every field of the scan table is a string.  A field counts as a number only
when, trimmed, it is an optional sign, digits and at most one decimal point;
blank, ``NaN`` and other text are missing, never an error.  All helpers return
built-in column expressions, so they stay inside whole-stage code generation
and never depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
UNSIGNED_PATTERN = r"^[0-9]+\z"
# Java regex white space: space, tab, LF, VT, FF, CR.
_OUTER_WS = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def decimal_of(c: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """The text as an exact decimal, or NULL when it is not a plain number."""
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(T.DecimalType(precision, scale)))


def double_of(c: Column | str) -> Column:
    """The text as a double, or NULL when it is not a plain number."""
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(T.DoubleType()))


def truncated(c: Column | str, to: T.DataType = T.LongType()) -> Column:
    """The number truncated toward zero (12.75 -> 12, -3.9 -> -3); NULL if unreadable
    or out of range of ``to``."""
    return decimal_of(c).try_cast(to)


def integer_of(c: Column | str, to: T.DataType = T.LongType()) -> Column:
    """Text that is an optional '-' and ASCII digits, as an integer; else NULL."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(to))


def trimmed_integer_of(c: Column | str, to: T.DataType = T.LongType()) -> Column:
    """As :func:`integer_of`, ignoring surrounding white space."""
    return integer_of(strip_ws(c), to)


def is_number(c: Column | str) -> Column:
    return strip_ws(c).rlike(NUMBER_PATTERN)
